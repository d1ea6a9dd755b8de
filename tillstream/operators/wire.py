"""Encode and decode the JSON Lines wire format, for both batch and streaming DataFrames."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    explode,
    expr,
    from_json,
    struct,
    to_json,
    xxhash64,
)

from tillstream.functions.numbers import finite_number, whole_number

# Event fields, in serialization order.
EVENT_FIELDS = (
    "event_id",
    "event_type",
    "event_time",
    "user_id",
    "session_id",
    "product_id",
    "category",
    "quantity",
    "unit_price",
    "order_id",
    "shipping_status",
)

_NUMERIC_PARSERS = {"quantity": whole_number, "unit_price": finite_number}
_CLOSING_BRACE_PATTERN = r"\}[ \t\r\n]*\z"
_JSON_READ_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_broken",
}
_JSON_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'",
}


def parse_lines(lines: DataFrame, fields: Sequence[str] = EVENT_FIELDS) -> DataFrame:
    """Parse `fields` from `line` as strings and add a `readable` flag, keeping every row.

    A line is readable if it is exactly one valid JSON object. `from_json` ignores anything after
    the first value, so a sentinel member is inserted before the line's final brace and must appear
    in the parsed result. The sentinel's value is the line's hash, so the input cannot spoof it.
    """
    schema = ", ".join(f"{field} STRING" for field in (*fields, "_seal", "_broken"))
    parsed = from_json(
        _append_json_member("line", "_seal", "_hash"), schema, _JSON_READ_OPTIONS
    )
    is_valid = "(_event._seal = _hash AND _event._broken IS NULL) IS TRUE"
    return (
        lines.withColumn("_hash", xxhash64("line").cast("string"))
        # `explode` blocks predicate pushdown, which would repeat the JSON parsing in each filter.
        .withColumn("_event", explode(array(parsed)))
        .withColumn("readable", expr(is_valid))
        .selectExpr(
            *lines.columns,
            "readable",
            *(f"if(readable, _event.{field}, NULL) AS {field}" for field in fields),
        )
    )


def _append_json_member(json_col: str, key: str, value_col: str) -> Column:
    """Insert a member before the closing brace of `json_col`; null if it does not end in one."""
    # Fast path for the common case: dropping the last byte is much cheaper than a regex match.
    unclosed_json = f"""CASE
        WHEN endswith({json_col}, '}}') THEN string(left(binary({json_col}), octet_length({json_col}) - 1))
        WHEN {json_col} RLIKE r'{_CLOSING_BRACE_PATTERN}' THEN regexp_replace({json_col}, r'{_CLOSING_BRACE_PATTERN}', '') END"""
    separator = f"""if(contains({json_col}, '"'), ',', '')"""
    return expr(
        f"""concat({unclosed_json}, {separator}, '"{key}":"', {value_col}, '"}}')"""
    )


def decode_events(
    lines: DataFrame, fields: Sequence[str] = EVENT_FIELDS, *, strict: bool = False
) -> DataFrame:
    """Decode `line` into `fields`, dropping lines that are not exactly one JSON object.

    Quantity and price are parsed as numbers, even when quoted. Non-numeric values become null, or
    fail the job if `strict` (except for empty strings). `event_time` remains a string.
    """
    numeric_columns = {
        field: (
            require_parsed(parse(field), field, f"{field} != ''")
            if strict
            else parse(field)
        )
        for field, parse in _NUMERIC_PARSERS.items()
        if field in fields
    }
    events = parse_lines(lines, fields).filter("readable").drop("line", "readable")
    return events.withColumns(numeric_columns)


def require_parsed(parsed: Column, field: str, required_when: str) -> Column:
    """Return `parsed`, failing with the raw `field` value if null where `required_when` holds."""
    error = expr(
        f"if({required_when}, raise_error('unreadable {field}: ' || {field}), NULL)"
    )
    return coalesce(parsed, error)


def encode_events(events: DataFrame) -> DataFrame:
    """Replace the event fields with `line`: compact JSON with explicit nulls and UTC timestamps."""
    line = to_json(struct(*EVENT_FIELDS), _JSON_WRITE_OPTIONS)
    return events.withColumn("line", line).drop(*EVENT_FIELDS)
