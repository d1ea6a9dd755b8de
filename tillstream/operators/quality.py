"""Data quality checks for silently dropped records and event schema violations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    from_json,
    isnotnull,
    isnull,
    lit,
    max_by,
    posexplode,
    regexp_replace,
    replace,
    when,
)

from tillstream.functions.clock import parse_utc_timestamp, utc_day
from tillstream.functions.measures import IS_SHOPPING, count_where
from tillstream.operators.trends import INTERACTION_FIELDS
from tillstream.operators.wire import EVENT_FIELDS, parse_lines

# Event schema: the fields required for all events, and the additional ones required per type.
ALWAYS_REQUIRED = ("event_id", "event_type", "event_time", "user_id", "session_id")
REQUIRED_BY_TYPE = {
    "click": ("product_id", "category"),
    "add_to_cart": ("product_id", "category", "quantity", "unit_price"),
    "purchase": ("product_id", "category", "quantity", "unit_price", "order_id"),
    "shipment_update": ("order_id", "shipping_status"),
}
NUMERIC_FIELDS = ("quantity", "unit_price")


def count_daily_lines(lines: DataFrame) -> DataFrame:
    """Count total lines, parseable events and events with a product ID per ingest day."""
    return (
        parse_lines(lines, ["product_id"])
        .groupBy(utc_day("ingest_time").alias("ingest_date"))
        .agg(
            count("*").alias("lines"),
            count_if("readable").alias("valid_events"),
            count("product_id").alias("product_events"),
        )
    )


def with_rejection_reason(lines: DataFrame) -> DataFrame:
    """Add each line's first rejection `reason`, if any, and a `counted_in_metrics` flag."""
    has_missing_field = isnull("event_id") | isnull("event_type") | isnull("event_time")
    reason = (
        when(col("line").rlike(r"\A[ \t]*\z"), "blank")
        .when(~col("readable"), "malformed")
        .when(has_missing_field, "missing_field")
        .when(parse_utc_timestamp("event_time").isNull(), "bad_time")
    )
    return parse_lines(lines, INTERACTION_FIELDS).select(
        *lines.columns,
        reason.alias("reason"),
        isnotnull("product_id").alias("counted_in_metrics"),
    )


def with_violations(events: DataFrame) -> DataFrame:
    """Add a `violations` array with a (`field`, `problem`) struct per failed validation rule."""
    problem_cols = {
        f"_{field}_problem": expr(_violation_sql(field)) for field in EVENT_FIELDS
    }
    violation_arrays = [
        f"nvl2({col_name}, array(struct('{field}' AS field, {col_name} AS problem)), array())"
        for field, col_name in zip(EVENT_FIELDS, problem_cols)
    ]
    return events.withColumns(problem_cols).selectExpr(
        *events.columns, f"concat({', '.join(violation_arrays)}) AS violations"
    )


def _violation_sql(field: str) -> str:
    event_types = [name for name, fields in REQUIRED_BY_TYPE.items() if field in fields]
    is_required = (
        "true" if field in ALWAYS_REQUIRED else _in_list_sql("event_type", event_types)
    )
    cases = [f"WHEN {field} IS NULL THEN 'missing'"]
    if field not in (*NUMERIC_FIELDS, "event_time"):
        cases.append(f"WHEN {field} = '' THEN 'empty'")
    if field == "event_type":
        cases.append(
            f"WHEN NOT {_in_list_sql(field, list(REQUIRED_BY_TYPE))} THEN 'unknown'"
        )
    return f"if({is_required}, CASE {' '.join(cases)} END, NULL)"


def _in_list_sql(column: str, values: list[str]) -> str:
    return f"{column} IN ({', '.join(map(repr, values))})"


def profile_fields(lines: DataFrame) -> DataFrame:
    """Count lines per ingest day, top-level key and JSON type, and flag schema conformance."""
    # Shortening the values leaves few distinct lines, so count those and parse each only once.
    shape_counts = lines.groupBy(
        utc_day("ingest_time").alias("ingest_date"),
        _shorten_json_values("line").alias("line"),
    ).count()
    json_map = from_json(_pad_json_strings("line"), "MAP<STRING, STRING>")
    # If a line has duplicate keys, keep the last value.
    json_fields = (
        parse_lines(shape_counts, fields=())
        .filter("readable")
        .select("*", posexplode(json_map))
        .groupBy(*shape_counts.columns, "key")
        .agg(max_by("value", "pos").alias("text"))
    )
    value_text = col("text")
    json_type = (
        when(value_text.isNull(), "null")
        .when(value_text.endswith(" "), "string")
        .when(value_text.startswith("{"), "object")
        .when(value_text.startswith("["), "array")
        .when(value_text.isin("true", "false"), "boolean")
        .otherwise("number")
    )
    unpadded_key = expr("left(key, length(key) - 1)")
    return (
        json_fields.groupBy(
            "ingest_date", unpadded_key.alias("field"), json_type.alias("json_type")
        )
        .agg(F.sum("count").alias("lines"))
        .withColumn("expected", _is_expected_field_type())
    )


def _shorten_json_values(json_col: str) -> Column:
    """Empty most JSON string values and truncate most numbers to their first digit.

    In valid JSON, a letter followed by a quote and a colon can only be the end of a key, so keys,
    value types and validity are all preserved.
    """
    string_pattern = r'([a-z]":")[^"\\\x00-\x1f]++'
    number_pattern = r'([a-z]":[1-9])\d*+(?:\.\d++)?(?=[,}])'
    return regexp_replace(
        regexp_replace(json_col, string_pattern, "$1"), number_pattern, "$1"
    )


def _pad_json_strings(json_col: str) -> Column:
    """Insert a space before each quote in the JSON text.

    When parsed as strings, 3 and "3" are indistinguishable. After padding, only JSON strings end
    in a space. Escaped backslashes and quotes are first converted to Unicode escapes so that the
    padding does not affect them.
    """
    text = col(json_col)
    for char in ("\\", '"'):
        text = replace(text, lit("\\" + char), lit("\\" + f"u{ord(char):04x}"))
    return replace(text, lit('"'), lit(' "'))


def _is_expected_field_type() -> Column:
    field = col("field")
    json_type = col("json_type")
    return (
        when(field.isin(*ALWAYS_REQUIRED), json_type == "string")
        .when(field.isin(*NUMERIC_FIELDS), json_type.isin("number", "null"))
        .otherwise(field.isin(*EVENT_FIELDS) & json_type.isin("string", "null"))
    )


def reconcile_jobs(lines: DataFrame) -> DataFrame:
    """Count the metrics job's events by outcome in the trends job, per ingest day and product."""
    outcome = (
        when(expr(f"({IS_SHOPPING}) IS NOT TRUE"), "other_type")
        .when(isnull("event_id"), "no_event_id")
        .when(parse_utc_timestamp("event_time").isNull(), "bad_time")
        .otherwise("stream_events")
    )
    outcome_names = ("other_type", "no_event_id", "bad_time", "stream_events")
    return (
        parse_lines(lines, INTERACTION_FIELDS)
        .filter("product_id IS NOT NULL")
        .withColumn("fate", outcome)
        .groupBy(utc_day("ingest_time").alias("ingest_date"), "product_id")
        .agg(
            count("*").alias("batch_events"),
            *(count_where(f"fate = '{name}'").alias(name) for name in outcome_names),
        )
    )
