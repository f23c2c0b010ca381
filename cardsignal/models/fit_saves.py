"""Checkpointing of models and loss curves, so that interrupted training can resume."""

import io
import logging
import math
import uuid
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from itertools import islice
from typing import Any

import numpy as np
from pyspark.sql import SparkSession

from cardsignal.models.ensembles import Tree, load_trees, save_trees
from cardsignal.models.validation import (
    FoldModel,
    LossCurve,
    get_loss_curves,
    count_completed_rounds,
)
from cardsignal.session import run_concurrently
from cardsignal.sources import files
from cardsignal.sources.stages import digest

CHECKPOINT_INTERVAL = 50

Curves = Mapping[int, LossCurve]
Arrays = Mapping[str, np.ndarray]

logger = logging.getLogger(__name__)


class FitPaused(Exception):
    """Raised once a fit has trained and checkpointed ``pause_after`` rounds. Rerun it to resume."""


@dataclass(frozen=True)
class FitSaves:
    """Writes and restores training checkpoints.

    A round is one tree or one epoch in every fold. Each checkpoint holds either the trees added
    since the previous one or a snapshot of the networks, plus a manifest of the new losses, named
    after the previous checkpoint's round. The manifest is committed last, which makes checkpoints
    atomic. Files are never overwritten.

    Attributes:
        folder: Checkpoint directory. Fits with different data or settings use separate subfolders.
        every: Checkpoint interval in rounds. A checkpoint is also written when training ends.
        pause_after: If set, raise ``FitPaused`` after training this many rounds in a single run.
    """

    spark: SparkSession
    folder: str
    every: int = CHECKPOINT_INTERVAL
    pause_after: int | None = None

    def __post_init__(self):
        if self.every < 1 or (self.pause_after is not None and self.pause_after < 1):
            raise ValueError("saves and pauses must be at least one round apart")

    def of(self, fit_key: Any) -> "FitSaves":
        """Return a copy scoped to one fit. ``fit_key`` must cover all that its models depend on."""
        return replace(self, folder=f"{self.folder}/{digest(fit_key)}")

    def stretches(self, curves: Curves) -> Iterator[tuple[int, int]]:
        """Yield ``(saved rounds, next checkpoint round)`` until all ``curves`` have stopped."""
        pause_round = count_completed_rounds(curves) + (self.pause_after or math.inf)
        while not all(curve.has_stopped for curve in curves.values()):
            if (saved_rounds := count_completed_rounds(curves)) == pause_round:
                raise FitPaused(
                    f"paused after round {saved_rounds}, which is saved in {self.folder}"
                )
            yield saved_rounds, min(saved_rounds + self.every, pause_round)

    def restore_trees(self, models: Mapping[int, FoldModel]) -> dict[int, FoldModel]:
        """Restore checkpointed trees and losses into the untrained ``models``."""
        manifests = self._replay(get_loss_curves(models))
        tree_batches = run_concurrently(self.spark, self._trees_of, manifests)
        for manifest, trees in zip(manifests, map(iter, tree_batches), strict=True):
            for fold, losses in manifest["losses"]:
                models[fold].trees.extend(islice(trees, len(losses)))
        return {
            fold: model._replace(reused=len(model.trees))
            for fold, model in models.items()
        }

    def add_trees(self, models: Mapping[int, FoldModel], saved_rounds: int) -> None:
        """Checkpoint the trees and losses added to ``models`` after ``saved_rounds``."""
        dirname = f"trees-{uuid.uuid4().hex}"
        new_trees = [
            tree for model in models.values() for tree in model.trees[saved_rounds:]
        ]
        save_trees(self.spark, new_trees, f"{self.folder}/{dirname}")
        self._commit({"trees": dirname}, get_loss_curves(models), saved_rounds)

    def restore_arrays(self, curves: Curves) -> Arrays:
        """Restore losses into the empty ``curves`` and return the latest saved arrays, if any."""
        if not (manifests := self._replay(curves)):
            return {}
        content = files.read_bytes(
            self.spark, f"{self.folder}/{manifests[-1]['arrays']}"
        )
        return dict(np.load(io.BytesIO(content)))

    def add_arrays(self, arrays: Arrays, curves: Curves, saved_rounds: int) -> None:
        """Checkpoint the full training state and the losses recorded after ``saved_rounds``."""
        filename = f"arrays-{uuid.uuid4().hex}.npz"
        buffer = io.BytesIO()
        np.savez(buffer, **arrays)
        files.write_bytes(self.spark, f"{self.folder}/{filename}", buffer.getvalue())
        self._commit({"arrays": filename}, curves, saved_rounds)

    def _replay(self, curves: Curves) -> list[dict]:
        """Replay the losses of all committed manifests into ``curves`` and return the manifests."""
        manifests = []
        while files.exists(
            self.spark, path := self._record_after(count_completed_rounds(curves))
        ):
            manifests.append(files.read_json(self.spark, path))
            for fold, losses in manifests[-1]["losses"]:
                for train_loss, valid_loss in losses:
                    curves[fold].record(train_loss, valid_loss)
        return manifests

    def _commit(
        self, artifacts: dict[str, str], curves: Curves, saved_rounds: int
    ) -> None:
        losses = [
            (fold, list(zip(curve.train, curve.valid, strict=True))[saved_rounds:])
            for fold, curve in curves.items()
        ]
        manifest = {**artifacts, "losses": losses}
        files.commit_json(self.spark, self._record_after(saved_rounds), manifest)
        logger.info("saved round %d in %s", count_completed_rounds(curves), self.folder)

    def _record_after(self, saved_rounds: int) -> str:
        return f"{self.folder}/after-{saved_rounds}.json"

    def _trees_of(self, manifest: dict) -> list[Tree]:
        return load_trees(self.spark, f"{self.folder}/{manifest['trees']}")
