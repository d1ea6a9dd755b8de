"""Small synthetic tables covering edge cases: boundaries, ties, nulls, duplicates and unusual text.

All IDs, malformed lines and malformed values are synthetic test data.
"""

import json
import random
from datetime import UTC, date, datetime, timedelta

import pyarrow.parquet as pq

from tests.support import make_arrow_table
from tillstream.operators.wire import EVENT_FIELDS
from tillstream.sources.tables import SCHEMAS

PRODUCT_IDS = ["hot"] * 6 + [
    "",
    "a-1",
    "a-1 ",
    'q"\\',
    "B",
    "é",
    "e\N{COMBINING ACUTE ACCENT}",
]
# These two IDs sort in opposite order in UTF-8 and UTF-16.
PRODUCT_IDS += ["Ｘ", "🎁"]
CATEGORIES = ["toys"] * 4 + ["Toys", "", " ", "unknown", "café"]
EVENT_TYPES = (
    ["click"] * 5 + ["add_to_cart"] * 3 + ["purchase"] * 3 + ["shipment_update"] * 3
)
EVENT_TYPES += ["CLICK", ""]
SHIPMENT_STATUSES = [
    "processing",
    "shipped",
    "shipped",
    "delayed",
    "delivered",
    "DELAYED",
    "",
]
# Offsets from midnight that fall on, just before and just after window and interval boundaries.
MIDNIGHT_OFFSETS_SECONDS = [-1800, -620, -600, -25, -20, -5, -1e-6, 0, 0]
MIDNIGHT_OFFSETS_SECONDS += [4.9995, 5, 15, 20, 25, 60, 605, 1800, 1800.001]
INGEST_LAGS_SECONDS = [0, 0, 0, 1, 5, 5.001, 60, 60.000001, 4000, 90_000, -0.0005]
CLOCK_SKEWS_SECONDS = [0] * 20 + [5, 5.000001, 25, 30, 3000]

MALFORMED_LINES = [
    "",
    " \t",
    "null",
    "42",
    '"text"',
    "{}",
    '[{"product_id":"x"}]',
    '{"product_id":"x"',
    '{"product_id":"x"} more',
    '{"product_id":"x"}{"product_id":"y"}',
    "{'product_id':'x'}",
    '{"product_id":"x","product_id":null}',
    '{"product_id":null,"Product_id":"x","more":{"product_id":"y","product_id":[1]}}',
    ' {"product_id" : 7, "quantity":"3 ", "quantity":2.5, "a \\"key\\"\\\\":true, "":[]} ',
]


def write_edge_case_tables(output_dir):
    """Write all source tables to `output_dir` as Parquet, using a fixed random seed."""
    rng = random.Random(11)
    tables = {
        "shop_events": _generate_shop_events(rng),
        "event_log": [(i, *_generate_log_line(rng)) for i in range(700)],
        "history_lines": [
            (
                i,
                rng.randrange(3) if i % 2 else 0,
                date(2025, 4, rng.choice([1, 2, 4, 5])),
                rng.choice([0, 7]),
                rng.choice(["a.jsonl", "A.jsonl", "", "x/y=é %41+~41"]),
                _generate_log_line(rng)[1],
            )
            for i in range(250)
        ],
        "handoff_files": [
            (
                i,
                rng.choice(["one", "One", ""]) if i else "alone",
                f"file-{i % 9}",
                _random_time_near_midnight(rng, 4, [6]).replace(
                    second=0, microsecond=0
                ),
                "\n".join(_generate_log_line(rng)[1] for _ in range(rng.randrange(9)))
                + rng.choice(["", "\n"]),
            )
            for i in range(70)
        ],
        "alert_puts": _generate_alert_puts(rng),
        "price_list": [
            (
                product_id,
                rng.choice([*CATEGORIES, None]),
                rng.choice([None, 10.0, 19.99, 19.99]),
            )
            for product_id in ["hot", "", "a-1", "é", "🎁", "B", "never sold"]
        ],
    }
    tables["promo_events"] = [
        {
            **row,
            "ingest_time": row["ingest_time"]
            - timedelta(seconds=rng.choice(CLOCK_SKEWS_SECONDS)),
        }
        for row in tables["shop_events"]
    ]
    tables["session_labels"] = [
        (n, f"s{n % 20}", [True, False, None][n % 3]) for n in range(30)
    ]
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(SCHEMAS[name], rows), output_dir / f"{name}.parquet"
        )


def _random_time_near_midnight(rng, month, days):
    midnight = datetime(2025, month, rng.choice(days), tzinfo=UTC)
    return midnight + timedelta(seconds=rng.choice(MIDNIGHT_OFFSETS_SECONDS))


def _random_skewed_id(rng, prefix, cardinality):
    """Return one of `cardinality` IDs, with about a third of draws going to a single hot key."""
    return rng.choice(
        [f"{prefix}0", *(f"{prefix}{rng.randrange(cardinality)}" for _ in range(2))]
    )


def _generate_event(rng, event_time):
    session_index = rng.choice([0, rng.randrange(90), rng.randrange(90)])
    fields = {
        "event_id": _random_skewed_id(rng, "e", 2000),
        "event_type": rng.choice(EVENT_TYPES),
        "event_time": event_time,
        "user_id": f"u{session_index + (rng.random() < 0.08)}",
        "session_id": f"s{session_index}",
        "product_id": rng.choice(PRODUCT_IDS),
        "category": rng.choice(CATEGORIES),
        "quantity": rng.choice([1, 1, 2, 3, 0, -1]),
        "unit_price": rng.choice([10.0, 10.0, 19.99, 0.0, 1.005, 0.1]),
        "order_id": _random_skewed_id(rng, "o", 80),
        "shipping_status": rng.choice(SHIPMENT_STATUSES),
    }
    for name in fields:
        if rng.random() < 0.04:
            fields[name] = "" if name.endswith("_id") and rng.random() < 0.3 else None
    return fields


def _generate_shop_events(rng):
    rows = []
    for arrival_id in rng.sample(range(10_000), 1500):
        event_time = _random_time_near_midnight(rng, 3, [9, 13, 17, 17, 18, 24])
        ingest_time = event_time + timedelta(seconds=rng.choice(INGEST_LAGS_SECONDS))
        row = {"ingest_time": ingest_time, **_generate_event(rng, event_time)}
        is_duplicate = rows and rng.random() < 0.1
        rows.append(
            {**(rng.choice(rows) if is_duplicate else row), "arrival_id": arrival_id}
        )
    return rows


def _generate_log_line(rng):
    """Return a random (ingest time, raw log line) pair."""
    event_time = _random_time_near_midnight(rng, 4, [4, 5])
    ingest_time = event_time + timedelta(seconds=rng.choice(INGEST_LAGS_SECONDS))
    if rng.random() < 0.15:
        return ingest_time, rng.choice(MALFORMED_LINES)
    iso_time = event_time.isoformat().replace("+00:00", "Z")
    edge_case_times = [
        iso_time[:-1],
        iso_time[:10],
        f" {iso_time}",
        event_time.isoformat(),
        "2025-02-30T00:00:00Z",
    ]
    fields = _generate_event(rng, rng.choice([iso_time] * 30 + edge_case_times))
    if rng.random() < 0.2:
        edge_case_number = rng.choice(["3", " 2.75 ", -2.5, "", "1,5"])
        fields[rng.choice(["quantity", "unit_price"])] = edge_case_number
    payload = {name: fields[name] for name in EVENT_FIELDS if rng.random() > 0.02}
    return ingest_time, json.dumps(payload, ensure_ascii=rng.random() < 0.5)


def _generate_alert_puts(rng):
    recomputed_window_end_ms = int(
        datetime(2025, 3, 17, 0, 0, 5, tzinfo=UTC).timestamp() * 1000
    )
    row_keys = [
        f"{product_id}-{recomputed_window_end_ms}"
        for product_id in sorted(set(PRODUCT_IDS))
    ]
    row_keys += [
        "",
        "plain",
        "123",
        "a-",
        "a-12x",
        "a-123456789012345",
        "a-b-007",
        "a--5",
    ]
    values_by_column = {
        "info:product_id": ["hot", ""],
        "info:count": ["3", "007", "-1", " 4", "4\n", "1" * 19, ""],
        "info:window_start": [
            "2025-03-01T00:00:00Z",
            "2025-03-01T00:00:00.000Z",
            "soon",
        ],
        "info:window_end": [
            "2025-03-01T00:00:20Z",
            "2025-02-29T00:00:20Z",
            "2025-03-01T24:00:00Z",
        ],
        "INFO:count": ["9"],
    }
    rows = []
    for put_id in rng.sample(range(1000), 120):
        column = rng.choice(list(values_by_column))
        written_at = datetime(2025, 3, rng.choice([1, 2]), tzinfo=UTC)
        rows.append(
            (
                put_id,
                written_at,
                rng.choice(row_keys),
                column,
                rng.choice(values_by_column[column]),
            )
        )
    return rows + rows[:10]
