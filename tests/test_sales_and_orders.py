"""Sales and order tests with manually calculated expected results."""

import pytest

from tests.support import DAY, HOUR, time_at, make_event, events, make_df, collect_rows
from tillstream.functions.numbers import whole_number
from tillstream.operators.orders import delivery_curves
from tillstream.operators.sales import category_leaders


def test_category_leaders_avoids_join_skew_on_hot_category(spark, join_shares):
    purchases = [
        make_event(
            "purchase",
            product_id=f"p{n:03d}",
            category=f"c{n % 60}" if n % 3 else "hot",
            quantity=1,
            unit_price=1000.0 + (n if week else -n),
            ingest_time=time_at(7 * DAY * week),
        )
        for week in (0, 1)
        for n in range(900)
    ]
    leaders_df = category_leaders(events(spark, purchases)).filter("category = 'hot'")
    assert sorted(
        collect_rows(leaders_df, "product_id", "position", "previous_position")
    ) == [
        ("p000", 1, None),
        ("p003", 2, None),
        ("p006", 3, None),
        ("p891", 3, 298),
        ("p894", 2, 299),
        ("p897", 1, 300),
    ]
    assert join_shares["week_start category"] < 0.25


def test_delivery_curves_right_censor_open_orders(spark):
    def make_order_events(order_id, placed_hour, delivered_hour=None):
        yield make_event("purchase", placed_hour * HOUR, order_id=order_id)
        if delivered_hour:
            delivery_fields = {
                "shipping_status": "delivered",
                "ingest_time": time_at(10 * HOUR),
            }
            yield make_event(
                "shipment_update",
                delivered_hour * HOUR,
                order_id=order_id,
                **delivery_fields,
            )

    rows = [
        *make_order_events("quick", 0, 1.5),
        *make_order_events("young", 7),
        *make_order_events("slow", 0, 5),
        *make_order_events("open", 0),
    ]
    assert sorted(collect_rows(delivery_curves(events(spark, rows)))) == [
        ("c", 1, 4, 1, pytest.approx(1 / 4)),
        ("c", 5, 2, 1, pytest.approx(1 - 3 / 4 * 1 / 2)),
    ]


def test_whole_number_truncates_toward_zero(spark):
    cases = [
        ("2.99999999999999999", 2),
        (" -0.99999999999999999999 ", 0),
        ("29.9999999999999999e-1", 2),
        ("9223372036854775807.9", 2**63 - 1),
        ("-9223372036854775808.9", -(2**63)),
        ("9223372036854775808.0", None),
        ("+.00012E5", 12),
        ("12.e2", 1200),
        ("0e99999999999999999999", 0),
        ("1e-99999999999999999999", 0),
        ("1e19", None),
        (None, None),
    ]
    input_df = make_df(spark, "text STRING", cases)
    assert collect_rows(input_df.withColumn("number", whole_number("text"))) == cases
