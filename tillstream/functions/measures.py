"""Core shop metrics: event counts, units sold, monetary amounts and conversion rates.

String arguments are column names or SQL expressions.
"""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    raise_error,
    struct,
    try_sum,
    when,
    zeroifnull,
)

IS_CLICK = "event_type = 'click'"
IS_CART = "event_type = 'add_to_cart'"
IS_PURCHASE = "event_type = 'purchase'"
IS_SHIPMENT = "event_type = 'shipment_update'"
IS_SHOPPING = "event_type IN ('click', 'add_to_cart', 'purchase')"

# Money is summed as decimals so that totals do not depend on row order. Amounts large enough to
# overflow the decimal type have no cent precision anyway and are summed separately as doubles.
MONEY_TYPE = "STRUCT<exact: DECIMAL(38, 9), huge: DOUBLE>"
_DECIMAL_OVERFLOW_THRESHOLD = 1e18


def category_or_unknown(category: str = "category") -> Column:
    """Return the category, or 'unknown' if it is null or empty."""
    return expr(f"coalesce(nullif({category}, ''), 'unknown')")


def count_where(condition: str) -> Column:
    """Count the rows in a group that match the condition."""
    return expr(f"count_if({condition})")


def event_type_counts() -> list[Column]:
    """Return the `clicks`, `add_to_cart` and `purchases` count aggregates."""
    return [
        count_where(IS_CLICK).alias("clicks"),
        count_where(IS_CART).alias("add_to_cart"),
        count_where(IS_PURCHASE).alias("purchases"),
    ]


def to_money(value: Column) -> Column:
    """Convert a double to `MONEY_TYPE`. Nulls are ignored in totals."""
    may_overflow = F.abs(value) >= _DECIMAL_OVERFLOW_THRESHOLD
    return _make_money_struct(
        when(~may_overflow, value).cast("DECIMAL(28, 9)"), when(may_overflow, value)
    )


def line_amount(price: str = "unit_price") -> Column:
    """Return quantity times price as `MONEY_TYPE`."""
    return to_money(expr(f"quantity * ({price})"))


def purchase_amount() -> Column:
    """Return the line amount for purchases only, although cart events also have prices."""
    return line_amount(f"if({IS_PURCHASE}, unit_price, NULL)")


def total(amounts: Column | str, over: WindowSpec | None = None) -> Column:
    """Sum money amounts or subtotals within a group, or `over` a window."""
    sums = (F.sum(field) for field in _unpack_money_struct(amounts))
    return _make_money_struct(
        *(zeroifnull(field_sum.over(over) if over else field_sum) for field_sum in sums)
    )


def difference(left: Column | str, right: Column | str) -> Column:
    """Subtract the money total `right` from `left`."""
    return _make_money_struct(
        *(
            a - b
            for a, b in zip(_unpack_money_struct(left), _unpack_money_struct(right))
        )
    )


def round_to_cents(amounts: Column | str) -> Column:
    """Convert a total to a double for reporting, rounded half up to 2 decimals; 0 if null."""
    decimal_part, overflow_part = _unpack_money_struct(amounts)
    return zeroifnull(F.round(decimal_part, 2).cast("double")) + zeroifnull(
        overflow_part
    )


def units_sold() -> Column:
    """Return the purchase quantity, or 0 for null quantities and non-purchase events."""
    return expr(f"if({IS_PURCHASE}, coalesce(quantity, 0), 0)")


def sum_units(units: Column | str) -> Column:
    """Aggregate: the sum of quantities, with null as 0. One beyond BIGINT fails the job."""
    overflow_error = raise_error("a sum of quantities is beyond the range of BIGINT")
    return coalesce(try_sum(zeroifnull(units)), overflow_error)


def percentage(numerator: str, denominator: str) -> Column:
    """Return the ratio of two counts as a percentage, or 0 if `denominator` is 0.

    Rounds half up to 2 decimals using integer arithmetic to avoid floating-point error: as a
    double, 201 out of 20,000 is slightly below 1.005 percent.
    """
    return expr(
        f"if({denominator} > 0, ({numerator} * 20000 + {denominator}) div (2 * {denominator}), 0) / 100"
    )


def _make_money_struct(decimal_part: Column, overflow_part: Column) -> Column:
    return struct(decimal_part.alias("exact"), overflow_part.alias("huge"))


def _unpack_money_struct(amounts: Column | str) -> tuple[Column, Column]:
    column = col(amounts) if isinstance(amounts, str) else amounts
    return column["exact"], column["huge"]
