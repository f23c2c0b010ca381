"""Trust and distrust propagation over the host link graph using personalised PageRank.

A random walk follows one of a host's outlinks and continues at each step with probability
``damping``. A host's trust is how often walks from the trusted seeds visit it (Gyöngyi et al.,
2004). Its distrust is how often walks from the host visit blocked seeds, computed by propagating
from those seeds along reversed edges (Andersen et al., 2007). A host is therefore penalised for the
fraction of its outlinks that lead to blocked hosts, regardless of how many other hosts also link
there, and never for its inlinks.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, expr, zeroifnull

from cardsignal.llm.intermediates import IntermediateStore
from cardsignal.operators.lookup import Lookup
from cardsignal.session import SHUFFLE_PARTITIONS_KEY
from cardsignal.sources.scratch import cached

TRUST, DISTRUST = "trust", "distrust"

# Links per salt bucket (lane). Salting the join key keeps a hub host from skewing a single task.
LINKS_PER_LANE = 100_000

_SENDER_KEY = ["kind", "host"]
_LANE_KEY = [*_SENDER_KEY, "lane"]


def propagate_trust(
    links: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Return ``host``, ``trust``, ``distrust`` and ``is_blocked`` for every seed and linked host.

    ``links`` has ``source`` and ``target`` hosts; duplicates, self-loops and nulls are ignored.
    ``seeds`` has a ``host`` and its ``kind`` (trust or distrust), with an initial score of 1. Both
    kinds are computed in the same Spark jobs. Iteration stops once the residual trust is at most
    ``tolerance`` per seed and no host's distrust has increased by more than ``tolerance``.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError("damping must lie in [0, 1) and tolerance must be positive")
    n_partitions = int(links.sparkSession.conf.get(SHUFFLE_PARTITIONS_KEY))
    with IntermediateStore() as store, ExitStack() as exit_stack:

        def materialize(scores: DataFrame) -> tuple[DataFrame, dict[str, float]]:
            """Write the scores, observing residuals during the write, and drop the previous ones."""
            observation = Observation()
            metrics = [
                expr(
                    f"zeroifnull({agg_func}(if(kind = '{kind}' AND lanes > 0, mass, 0))) AS {kind}"
                )
                for kind, agg_func in ((TRUST, "sum"), (DISTRUST, "max"))
            ]
            with exit_stack.pop_all():
                iteration_store = exit_stack.enter_context(IntermediateStore())
                return (
                    iteration_store.table(scores.observe(observation, *metrics)),
                    observation.get,
                )

        edges = store.table(
            links.select("source", "target").filter("source <> target").distinct()
        )
        weighted, salt_counts = _build_weighted_edges(edges)
        seed_df = store.table(seeds.select(_SENDER_KEY).dropna().distinct())
        scores, residuals = materialize(
            _accumulate_scores(
                salt_counts, seed_df.selectExpr("*", "1D mass", "1D total")
            )
        )
        n_trusted = seed_df.filter(seed_df.kind == TRUST).count()
        limits = {TRUST: tolerance * n_trusted, DISTRUST: tolerance}

        # Shuffle and sort the edges only once. Lost partitions are recomputed from the stored table.
        presorted = (
            store.table(weighted)
            .repartition(n_partitions, *_LANE_KEY)
            .sortWithinPartitions(_LANE_KEY)
        )
        with cached(presorted):
            while any(residuals[kind] > limit for kind, limit in limits.items()):
                contributions = _passed_on(scores, presorted, damping)
                scores, residuals = materialize(
                    _accumulate_scores(scores.drop("mass"), contributions)
                )

        totals = (
            expr(f"sum(if(kind = '{kind}', total, 0)) AS {kind}") for kind in limits
        )
        seed_flags = seed_df.selectExpr(
            "*", "0D AS total", f"kind = '{DISTRUST}' AS is_blocked"
        )
        by_host = scores.unionByName(seed_flags, allowMissingColumns=True).groupBy(
            "host"
        )
        return store.result(
            by_host.agg(*totals, expr("count_if(is_blocked) > 0 AS is_blocked"))
        )


def _build_weighted_edges(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the salted, weighted edges and the number of salt buckets per sender.

    Each link appears once per kind: forward for trust and reversed for distrust. In both
    directions, its ``weight`` is the reciprocal of its source's out-degree.
    """
    directions = f"stack(2, '{TRUST}', source, target, '{DISTRUST}', target, source)"
    directed = edges.selectExpr("source", f"{directions} AS (kind, host, receiver)")
    n_salts = ceil(count("*") / LINKS_PER_LANE).cast("int").alias("lanes")
    salt_counts = Lookup.of(directed.groupBy(_SENDER_KEY).agg(n_salts))
    weights = Lookup.of(edges.groupBy("source").agg((1 / count("*")).alias("weight")))
    weighted = salt_counts.attach_to(
        weights.attach_to(directed, ["source"]), _SENDER_KEY
    )
    salt = "pmod(hash(receiver), lanes) AS lane"
    return (
        weighted.selectExpr(*_SENDER_KEY, salt, "receiver", "weight"),
        salt_counts.table,
    )


def _passed_on(
    scores: DataFrame, weighted_edges: DataFrame, damping: float
) -> DataFrame:
    senders = scores.filter("mass > 0 AND lanes > 0")
    salted = senders.selectExpr(
        *_SENDER_KEY, "mass", "explode(sequence(0, lanes - 1)) AS lane"
    )
    mass = damping * col("weight") * col("mass")
    return salted.join(weighted_edges.hint("merge"), _LANE_KEY).select(
        "kind", col("receiver").alias("host"), mass.alias("mass"), mass.alias("total")
    )


def _accumulate_scores(scores: DataFrame, contributions: DataFrame) -> DataFrame:
    """Aggregate ``lanes``, newly received ``mass`` and the running ``total`` per kind and host."""
    sums = (zeroifnull(F.sum(name)).alias(name) for name in ("mass", "total"))
    combined = scores.unionByName(contributions, allowMissingColumns=True)
    return combined.groupBy(_SENDER_KEY).agg(F.max("lanes").alias("lanes"), *sums)
