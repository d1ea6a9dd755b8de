"""Identity resolution: grouping guest and account ids by shopper or household."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tillstream.operators.graphs import connected_components
from tillstream.operators.skew import salted_join
from tillstream.scratch import materialize


def resolve_identities(events: DataFrame) -> DataFrame:
    """Group user ids connected by shared sessions, using the minimum user id as `group_id`."""
    user_sessions = materialize(
        events.filter("user_id != ''").select("session_id", "user_id").distinct()
    )
    valid_sessions = user_sessions.filter("session_id != ''")
    # Linking each user to the session's minimum id gives the same components as linking all pairs.
    min_user_ids = valid_sessions.groupBy("session_id").agg(
        F.min("user_id").alias("low")
    )
    links = salted_join(valid_sessions, min_user_ids, ["session_id"]).filter(
        "user_id != low"
    )
    members = connected_components(links.withColumnRenamed("user_id", "high")).toDF(
        "user_id", "group_id"
    )
    group_sizes = members.groupBy("group_id").agg(expr("count(*) + 1 AS group_size"))
    roots = (
        user_sessions.select("user_id")
        .distinct()
        .join(members, "user_id", "left_anti")
        .withColumn("group_id", col("user_id"))
        .join(group_sizes, "group_id", "left")
    )
    return (
        salted_join(members, group_sizes, ["group_id"])
        .unionByName(roots)
        .selectExpr("user_id", "group_id", "coalesce(group_size, 1) AS group_size")
    )
