"""Graph analysis of click paths between product pages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr

from tillstream.functions.measures import IS_CLICK, IS_PURCHASE
from tillstream.operators.graphs import contract_chains, solve_linear_system
from tillstream.operators.ordered import last_before, with_lookbacks, max_before
from tillstream.scratch import materialize


def count_click_transitions(events: DataFrame) -> DataFrame:
    """Count `clicks` per (`from_product`, `to_product`) transition within a session.

    `from_product` is null for a session's first click. `buying_clicks` counts the clicks whose
    session has a purchase at any time.
    """
    actions = (
        events.filter(f"{IS_CLICK} OR {IS_PURCHASE}")
        .withColumn("is_click", expr(IS_CLICK))
        .select("session_id", "product_id", "is_click", "event_time", "arrival_id")
        .dropna()
    )
    # Sort purchases before clicks within a session, so they fall in every click's window frame.
    enriched_actions = with_lookbacks(
        actions,
        ["session_id"],
        ["is_click", "event_time", "arrival_id"],
        from_product=last_before("if(is_click, product_id, NULL)"),
        session_buys=max_before("NOT is_click"),
    )
    return (
        enriched_actions.filter("is_click")
        .groupBy("from_product", col("product_id").alias("to_product"))
        .agg(
            count("*").alias("clicks"), count_if("session_buys").alias("buying_clicks")
        )
    )


def compute_pagerank(
    events: DataFrame, damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """Compute the weighted PageRank `score` of each clicked product, to a relative `tolerance`.

    Visits solve x = 1 + damping * inflow; normalizing them to sum to 1 accounts for dangling nodes.
    The unknown is a product's visits per unit of outgoing weight, so edges need no normalization.
    """
    transitions = materialize(
        count_click_transitions(events.filter(IS_CLICK)).drop("buying_clicks")
    )
    non_self_transitions = transitions.filter("from_product != to_product")
    products = (
        transitions.selectExpr("to_product AS node", "0 AS outgoing")
        .union(non_self_transitions.select("from_product", "clicks"))
        .groupBy("node")
        .agg(expr("greatest(sum(outgoing), 1) AS divisor"))
        .selectExpr("*", "1 AS constant", "1 / divisor AS guess")
    )
    edges = non_self_transitions.selectExpr(
        "to_product AS node", "from_product AS source", f"{damping}D * clicks AS weight"
    )
    # Tighten the tolerance: the total is also approximate, so dividing by it may double the error.
    solution = solve_linear_system(products, edges, tolerance / (2 + tolerance))
    visits = materialize(
        products.join(solution, "node").selectExpr(
            "node AS product_id", "value * divisor AS visits"
        )
    )
    total_visits = visits.select(F.sum("visits")).scalar()
    return visits.select("product_id", (col("visits") / total_visits).alias("score"))


def purchase_probability(events: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Compute the probability that a path from each clicked product ends in a purchasing session.

    Observed transitions are modelled as a Markov chain. A product's probability is the mean over
    its exits: the next product's probability or, after a session's last click, 1 if the session
    bought anything and 0 otherwise. The initial guess is the fraction of the product's visits in
    purchasing sessions, which is exact for pages visited only by a crawler.
    """
    transitions = materialize(count_click_transitions(events))
    # Exclude self-loops, which only delay the next transition to another product.
    non_self_transitions = transitions.filter("from_product != to_product")
    incoming = transitions.selectExpr(
        "to_product AS node",
        "clicks",
        "if(from_product = to_product, 0, clicks) AS stays",
        "if(from_product = to_product, 0, buying_clicks) AS buying_stays",
    )
    outgoing = non_self_transitions.selectExpr(
        "from_product AS node", "buying_clicks AS buying_departures"
    )
    # Each visit has exactly one exit: a transition or the end of the session's clicks.
    products = materialize(
        incoming.unionByName(outgoing, allowMissingColumns=True)
        .groupBy("node")
        .agg(
            expr("sum(clicks) AS clicks"),
            expr("sum(stays) AS divisor"),
            expr("sum(buying_stays) - coalesce(sum(buying_departures), 0) AS constant"),
            expr("sum(buying_stays) / sum(stays) AS guess"),
        )
    )
    edges = non_self_transitions.selectExpr(
        "from_product AS node", "to_product AS source", "clicks AS weight"
    )
    probabilities = solve_linear_system(*contract_chains(products, edges), tolerance)
    return products.join(probabilities, "node").selectExpr(
        "node AS product_id", "clicks", "least(value, 1) AS purchase_probability"
    )
