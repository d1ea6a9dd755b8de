"""Iterative graph algorithms, checkpointed to shared storage after every pass."""

from collections.abc import Sequence
from contextlib import AbstractContextManager
from itertools import combinations_with_replacement, count

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr

from tillstream.operators.skew import HotKeys, get_min_hot_rows
from tillstream.scratch import (
    IterationCheckpointer,
    materialize,
    materialize_with_metrics,
)
from tillstream.session import (
    SHUFFLE_PARTITIONS,
    create_isolated_session,
    estimate_shuffle_partitions,
)

_STEPS_PER_PASS = 6
_ACCELERATION_HISTORY_SIZE = 5
_DECAYED_WEIGHT_THRESHOLD = 0.1
_ROUNDING_TOLERANCE = 1e-13


def solve_linear_system(
    nodes: DataFrame, edges: DataFrame, tolerance: float
) -> DataFrame:
    """Solve divisor * value = constant + sum(weight * source's value) for each node's `value`.

    Args:
        nodes: One row per `node`, with its `constant`, its `divisor` and an initial `guess`, which
            must be 0 wherever the exact value is 0.
        edges: (`node`, `source`, `weight`) rows. Constants and weights must be non-negative.
        tolerance: Maximum relative error of each value. Zeros are exact.

    Each pass runs several Jacobi steps. The next pass starts from the combination of recent
    results that minimizes the residual (Anderson acceleration). This speeds up convergence on
    nearly closed cycles, which would otherwise need as many steps as a path spends in them.

    Running the same steps from zero without acceleration gives each node a lower bound, `floor`.
    If pass k changes no node by more than `tolerance` / k times its floor, then every node is
    within `tolerance`.
    """
    spark = nodes.sparkSession
    # Store each node's own terms on a self-loop, which keeps it in the output of every step.
    self_loops = nodes.selectExpr(
        "node", "node AS source", "0D AS weight", "constant", "divisor", "guess"
    )
    terms, metrics = materialize_with_metrics(
        edges.unionByName(self_loops, allowMissingColumns=True),
        F.count("*").alias("edges"),
    )
    terms = materialize(terms, _create_fixed_plan_session(spark, metrics["edges"]))
    estimates = terms.filter("guess IS NOT NULL").selectExpr(
        "node", "guess AS value", "0D AS floor"
    )
    checkpointer = IterationCheckpointer()
    with _JacobiSolver(terms) as solver:
        for pass_num in count(1):
            recent_passes = range(
                max(pass_num - _ACCELERATION_HISTORY_SIZE, 0) + 1, pass_num + 1
            )
            estimates = _apply_anderson_acceleration(
                solver.run_pass(estimates), estimates, recent_passes, checkpointer
            )
            max_change = tolerance / pass_num * col(
                "floor"
            ) + _ROUNDING_TOLERANCE * F.abs("value")
            if not estimates.filter(F.abs("change") > max_change).count():
                return materialize(
                    estimates.selectExpr("node", "abs(value) AS value"), spark
                )


def contract_chains(nodes: DataFrame, edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return equivalent nodes and edges for `solve_linear_system` with chains contracted.

    A node with a single edge equals a constant plus a multiple of its source. While that source
    also has a single edge, its equation is substituted in (pointer jumping). Each step doubles the
    hops covered, so a chain of n nodes takes log n steps. On a closed cycle, the weight decays.
    """
    single_edges = (
        edges.groupBy("node")
        .agg(F.count("*"), F.max("source"), F.sum("weight"))
        .toDF("node", "edges", "source", "weight")
        .filter("edges = 1")
    )
    links = materialize(
        nodes.join(single_edges, "node").selectExpr(
            "node",
            "guess",
            "constant / divisor constant",
            "weight / divisor weight",
            "source",
        )
    )
    chain_sources = links.selectExpr("node AS source", "true AS goes_on")
    checkpointer, hops = IterationCheckpointer(), 1
    pending_aggs = expr("count_if(goes_on) nodes"), expr(
        "max(if(goes_on, weight, 0)) weight"
    )
    links, pending = checkpointer.store(
        links.join(chain_sources, "source", "left"), *pending_aggs
    )
    # Once the hop count reaches the number of pending nodes, those nodes have traversed a cycle.
    while pending["nodes"] and (
        hops < pending["nodes"] or pending["weight"] > _DECAYED_WEIGHT_THRESHOLD
    ):
        links, pending = checkpointer.store(_pointer_jump(links), *pending_aggs)
        hops *= 2
    return (
        nodes.join(links, "node", "left_anti")
        .select("node", "constant", "divisor", "guess")
        .union(links.selectExpr("node", "constant", "1", "guess")),
        edges.join(links, "node", "left_anti").unionByName(
            links.filter("weight > 0").select("node", "source", "weight")
        ),
    )


def _pointer_jump(links: DataFrame) -> DataFrame:
    next_links = links.selectExpr("node AS source", "struct(*) AS next")
    joined = links.filter("goes_on").join(next_links, "source")
    return joined.selectExpr(
        "node",
        "guess",
        "constant + weight * next.constant AS constant",
        "weight * next.weight AS weight",
        "next.source AS source",
        "next.goes_on AND weight * next.weight > 0 AS goes_on",
    ).unionByName(links.filter("goes_on IS NOT TRUE"))


class _JacobiSolver(AbstractContextManager):
    """Runs Jacobi steps, caching terms partitioned by source so that only values are shuffled."""

    def __init__(self, terms: DataFrame) -> None:
        self._hubs = HotKeys.find(terms, ["source"])
        self._keys = ["source", "_salt"] if self._hubs else ["source"]
        salted_terms = self._hubs.deal_out(terms) if self._hubs else terms
        self._terms = salted_terms.repartition(*self._keys).persist()

    def __exit__(self, *_: object) -> None:
        self._terms.unpersist()

    def run_pass(self, nodes: DataFrame) -> DataFrame:
        """Return each node's `value` and `floor` after `_STEPS_PER_PASS` Jacobi steps."""
        update_exprs = [
            expr(f"(sum(constant) + sum(weight * {name})) / sum(divisor) AS {name}")
            for name in ("value", "floor")
        ]
        for _ in range(_STEPS_PER_PASS):
            sources = nodes.selectExpr("node AS source", "value", "floor")
            if self._hubs:
                sources = self._hubs.copy_to_all(sources)
            contributions = self._terms.join(sources.hint("shuffle_hash"), self._keys)
            nodes = contributions.groupBy("node").agg(*update_exprs)
        return nodes


def _apply_anderson_acceleration(
    results: DataFrame,
    estimates: DataFrame,
    recent_passes: Sequence[int],
    checkpointer: IterationCheckpointer,
) -> DataFrame:
    """Checkpoint the `results` of a pass started from `estimates`, and return the next estimates.

    Columns `value_<n>` and `change_<n>` hold the result and residual of each recent pass. `value`
    and `change` are their weighted combination that minimizes the squared relative residuals.
    """
    *earlier_passes, latest_pass = recent_passes
    history = results.join(
        estimates.withColumnRenamed("value", "guess").drop("floor"), "node"
    )
    history = history.selectExpr(
        "node",
        "floor",
        f"value AS value_{latest_pass}",
        f"value - guess AS change_{latest_pass}",
        *(
            f"{name}_{pass_num}"
            for pass_num in earlier_passes
            for name in ("value", "change")
        ),
    )
    dot_product_exprs = [
        expr(
            f"sum(try_divide(change_{a}, floor) * try_divide(change_{b}, floor)) AS by_{a}_{b}"
        )
        for a, b in combinations_with_replacement(recent_passes, 2)
    ]
    history, dot_products = checkpointer.store(history, *dot_product_exprs)
    gram = [
        [dot_products[f"by_{min(a, b)}_{max(a, b)}"] or 0.0 for b in recent_passes]
        for a in recent_passes
    ]
    weights = _solve_mixing_weights(np.array(gram))

    def weighted_sum(name: str) -> Column:
        return expr(
            " + ".join(
                f"{weight}D * {name}_{n}" for weight, n in zip(weights, recent_passes)
            )
        )

    return history.withColumns(
        {"value": weighted_sum("value"), "change": weighted_sum("change")}
    )


def _solve_mixing_weights(gram: np.ndarray) -> np.ndarray:
    """Return the weights, summing to 1, of the minimum-norm combination for this Gram matrix."""
    norms = np.sqrt(np.diag(gram)).clip(min=1e-100)
    cosines = gram / np.outer(norms, norms) + 1e-12 * np.eye(len(gram))
    weights = np.linalg.solve(cosines, 1 / norms) / norms
    return weights / weights.sum()


def connected_components(links: DataFrame) -> DataFrame:
    """Label each `node` with its `component`, identified by the component's minimum node.

    `links` holds (`high`, `low`) rows with high > low. The minimum nodes themselves are omitted
    from the output. This alternates the large-star and small-star steps of Kiveris et al. (2014),
    so a chain of n nodes takes about log n passes rather than n.
    """
    spark = links.sparkSession
    checkpointer = IterationCheckpointer()
    edges, initial_metrics = checkpointer.store(
        links.select("high", "low").distinct(), F.count("*").alias("edges")
    )
    while True:
        hot_keys = HotKeys(["node"])
        # Neither step adds edges, so the initial count remains an upper bound.
        if initial_metrics["edges"] >= get_min_hot_rows(spark):
            hot_keys = HotKeys.find(
                edges.selectExpr("explode(array(high, low)) node"), ["node"]
            )
        edges, pass_metrics = checkpointer.store(
            _small_star(_large_star(edges, hot_keys), hot_keys),
            count_if("moved").alias("moved"),
        )
        if not pass_metrics["moved"]:
            return edges.selectExpr("high AS node", "low AS component")


def _large_star(edges: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Replace each edge's `low` endpoint with that node's minimum lower neighbour, if any."""
    return hot_keys.join(
        edges.selectExpr("low AS node", "high"), _find_min_neighbours(edges), "left"
    ).selectExpr("high", "coalesce(least, node) AS low", "least IS NOT NULL AS moved")


def _small_star(edges: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Connect each node and its other lower neighbours to its minimum neighbour."""
    return (
        hot_keys.join(
            edges.withColumnRenamed("high", "node"), _find_min_neighbours(edges)
        )
        .groupBy(expr("if(low = least, node, low) AS high"), "least")
        .agg(expr("any(moved OR low != least) AS moved"))
        .withColumnRenamed("least", "low")
    )


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy(col("high").alias("node")).agg(F.min("low").alias("least"))


def _create_fixed_plan_session(spark: SparkSession, num_edges: int) -> SparkSession:
    """Create a session with fixed shuffle partitions and no AQE, so each pass runs as one job."""
    return create_isolated_session(
        spark,
        {
            SHUFFLE_PARTITIONS: str(estimate_shuffle_partitions(spark, num_edges)),
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            # Let all steps reuse the same generated code instead of recompiling it.
            "spark.sql.codegen.useIdInClassName": "false",
        },
    )
