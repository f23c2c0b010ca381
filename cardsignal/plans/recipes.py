"""Training recipes and compute budgets for the models in the ensemble."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import Any

from cardsignal.features.table import CARD_CATEGORY_PREFIX
from cardsignal.models.boosting import BoostedTrees
from cardsignal.models.fit_saves import CHECKPOINT_INTERVAL
from cardsignal.models.forest import Forest
from cardsignal.models.network import DenseNetwork
from cardsignal.models.validation import Learner
from cardsignal.operators.sampling import FOLDS, STRATIFIED_FOLDS, GradientRates


@dataclass(frozen=True)
class Recipe:
    """Model and cross-validation configuration for a training run.

    Attributes:
        learner: The model type and its hyperparameters.
        label: The label column, either ``target`` or the binary ``outliers``.
        folds: The number of cross-validation folds.
        stratified: Whether to stratify the folds by the outlier flag.
        metrics: Metrics reported per fold and pooled. The first is used in the run directory name.
        without_outliers: Whether to remove outliers before assigning folds.
        dropped_prefixes: Name prefixes of features to exclude from the model inputs.
        relative_importance: Whether to report a feature's gain as a fraction of the model's total.
        shards: The number of parallel training tasks. The default depends on the number of cards,
            never on cluster size. It affects the results of networks but not of boosted trees.
        save_every: The checkpoint interval in rounds or epochs, or None to disable checkpointing.
            It does not affect results.
    """

    learner: Learner
    label: str = "target"
    folds: int = FOLDS
    stratified: bool = False
    metrics: tuple[str, ...] = ("rmse",)
    without_outliers: bool = False
    dropped_prefixes: tuple[str, ...] = ()
    relative_importance: bool = False
    shards: int | None = None
    save_every: int | None = field(default=CHECKPOINT_INTERVAL, compare=False)

    def with_settings(self, **settings: Any) -> "Recipe":
        """Return a copy of the recipe with the given learner settings overridden."""
        return replace(self, learner=replace(self.learner, **settings))


RECIPES = {
    "trees": Recipe(BoostedTrees()),
    "subsampled_trees": Recipe(
        BoostedTrees(min_data_in_leaf=40, subsample=0.9855, seed=131),
        relative_importance=True,
    ),
    "trees_without_outliers": Recipe(BoostedTrees(), without_outliers=True),
    "gradient_sampled_trees": Recipe(BoostedTrees(gradient_rates=GradientRates())),
    "quartic_trees": Recipe(
        BoostedTrees(objective="quartic", min_data_in_leaf=21),
        metrics=("rmse", "quartic_loss"),
    ),
    "outlier_classifier": Recipe(
        BoostedTrees(objective="logistic", min_data_in_leaf=21),
        label="outliers",
        folds=STRATIFIED_FOLDS,
        stratified=True,
        metrics=("log_loss", "auc"),
        dropped_prefixes=(CARD_CATEGORY_PREFIX,),
    ),
    "dense_net": Recipe(DenseNetwork(), metrics=("rmse", "mae")),
}


@dataclass(frozen=True)
class Budget:
    """Limits on training length and the number of models. All cards are always used.

    Attributes:
        boosting: Hyperparameter overrides for boosted trees.
        network: Hyperparameter overrides for the dense network.
        forest: The forest used to compute feature importance.
        null_runs: The number of forests fitted to shuffled targets.
        trials: The number of hyperparameter search trials.
        shards: The ``Recipe.shards`` value for all models. It also affects forest results.
        save_every: The ``Recipe.save_every`` value for all models.
    """

    boosting: Mapping[str, Any] = field(default_factory=dict)
    network: Mapping[str, Any] = field(default_factory=dict)
    forest: Forest = Forest()
    null_runs: int = 100
    trials: int = 200
    shards: int | None = None
    save_every: int | None = field(default=CHECKPOINT_INTERVAL, compare=False)

    def recipe(self, name: str) -> Recipe:
        """Return the named recipe with this budget's overrides applied."""
        recipe = replace(RECIPES[name], shards=self.shards, save_every=self.save_every)
        is_network = isinstance(recipe.learner, DenseNetwork)
        return recipe.with_settings(**(self.network if is_network else self.boosting))


FULL_BUDGET = Budget()

# A few iterations at a high learning rate give preliminary results in seconds.
QUICK_BUDGET = Budget(
    boosting={"learning_rate": 0.5, "max_iterations": 5, "patience": 2},
    network={
        "learning_rate": 0.002,
        "batch_size": 32,
        "max_iterations": 12,
        "patience": 4,
    },
    forest=Forest(trees=10),
    null_runs=3,
    trials=3,
    save_every=None,
)

BUDGETS = {"full": FULL_BUDGET, "quick": QUICK_BUDGET}
