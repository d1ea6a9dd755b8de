"""DuckDB SQL fragments shared by the other `_sql` modules. Assumes a UTC session time zone."""

IS_SHOPPING = "event_type IN ('click', 'add_to_cart', 'purchase')"
CATEGORY = "coalesce(nullif(category, ''), 'unknown')"
AMOUNT = "coalesce(quantity * unit_price::DECIMAL(18, 6), 0)"
PURCHASE_AMOUNT = f"CASE WHEN event_type = 'purchase' THEN {AMOUNT} ELSE 0 END"
INGEST_DAY = "strftime(ingest_time, '%Y-%m-%d')"


def round_to_cents(total: str) -> str:
    """Round a decimal total to two places and cast it to double, treating null as zero."""
    return f"round(coalesce({total}, 0), 2)::DOUBLE"


def percent(numerator: str, denominator: str) -> str:
    """Compute a percentage from two counts, rounded half up to two decimal places."""
    return f"if({denominator} > 0, ({numerator} * 20000 + {denominator}) // (2 * {denominator}) / 100, 0)"


def count_if(condition: str) -> str:
    """Count the rows that match a condition."""
    return f"count(*) FILTER ({condition})"


def parse_timestamp(expr: str) -> str:
    """Parse a wire-format timestamp string, returning null if it is invalid."""
    pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,9})?Z"
    return f"""CASE WHEN regexp_full_match({expr}, '{pattern}')
               THEN try_cast(left(rtrim({expr}, 'Z'), 23) AS TIMESTAMP)::TIMESTAMPTZ END"""


def parse_json_members(lines_sql: str) -> str:
    """Keep rows whose line is a JSON object and add `members`, a map of each key's last value."""
    return f"""
        SELECT * FROM ({lines_sql}) JOIN (
            SELECT line, map_from_entries(list((key, value)) FILTER (key IS NOT NULL)) AS members
            FROM (
                SELECT line, member.key, arg_max_null(member.value, member.id) AS value
                FROM (SELECT DISTINCT line FROM ({lines_sql})
                      WHERE CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' END)
                LEFT JOIN json_each(line) member ON true
                GROUP BY line, member.key)
            GROUP BY line) USING (line)"""


def decode_lines(lines_sql: str) -> str:
    """Decode lines into event fields, dropping lines that are not a JSON object."""

    def get_string(field: str) -> str:
        return f"(members['{field}'] ->> '$')"

    def get_number(field: str) -> str:
        pattern = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"
        value = f"try_cast({get_string(field)} AS DOUBLE)"
        return f"""CASE WHEN regexp_full_match({get_string(field)}, '{pattern}') AND isfinite({value})
                   THEN {value} END"""

    return f"""
        SELECT * EXCLUDE (line, members),
            {get_string("event_id")} AS event_id, {get_string("event_type")} AS event_type,
            {get_string("event_time")} AS event_time, {get_string("user_id")} AS user_id,
            {get_string("session_id")} AS session_id, {get_string("product_id")} AS product_id,
            {get_string("category")} AS category,
            try_cast(trunc({get_number("quantity")}) AS BIGINT) AS quantity,
            {get_number("unit_price")} AS unit_price,
            {get_string("order_id")} AS order_id, {get_string("shipping_status")} AS shipping_status
        FROM ({parse_json_members(lines_sql)})"""


def filter_interactions(events_sql: str) -> str:
    """Keep clicks, cart adds and purchases with a non-null ID, time and product."""
    return f"""
        SELECT * FROM ({events_sql})
        WHERE {IS_SHOPPING} AND event_id IS NOT NULL AND event_time IS NOT NULL
            AND product_id IS NOT NULL"""


def decode_interactions(lines_sql: str) -> str:
    """Decode lines and keep only valid interactions."""
    return filter_interactions(
        f"SELECT * REPLACE ({parse_timestamp('event_time')} AS event_time) FROM ({decode_lines(lines_sql)})"
    )


def explode_windows(events_sql: str, window_seconds: int = 20) -> str:
    """Emit one row per event and sliding window that contains it, using a five-second slide."""
    return f"""
        SELECT *, time_bucket(INTERVAL 5 SECONDS, event_time) - to_seconds(back) AS window_start,
            window_start + to_seconds({window_seconds}) AS window_end
        FROM (SELECT *, unnest(range(0, {window_seconds}, 5)) AS back FROM ({events_sql}))"""


def count_trends(events_sql: str, window_seconds: int = 20) -> str:
    """Count events per product and window."""
    return f"""
        SELECT product_id, count(*) AS count, window_start, window_end
        FROM ({explode_windows(events_sql, window_seconds)}) GROUP BY ALL"""


def is_window_closed(events_sql: str) -> str:
    """Build a predicate for windows that end at or before the events' watermark."""
    return f"window_end <= (SELECT max(event_time) - INTERVAL 5 SECONDS FROM ({events_sql}))"


def closed_trends(events_sql: str) -> str:
    """Select the trend counts of closed windows."""
    return f"SELECT * FROM ({count_trends(events_sql)}) WHERE {is_window_closed(events_sql)}"


def alerts(trends_sql: str) -> str:
    """Select trends that meet the alert threshold and add their row key."""
    return f"""
        SELECT product_id || '-' || epoch_ms(window_end) AS row_key, *
        FROM ({trends_sql}) WHERE count >= 3"""


def format_iso_timestamp(timestamp: str) -> str:
    """Format a timestamp as ISO 8601 with second precision."""
    return f"strftime({timestamp}, '%Y-%m-%dT%H:%M:%SZ')"


def cells(alerts_sql: str) -> str:
    """Unpivot each alert into four string cells."""
    return f"""
        SELECT row_key,
            unnest(['info:product_id', 'info:count', 'info:window_start', 'info:window_end'])
                AS column_name,
            unnest([product_id, count::VARCHAR, {format_iso_timestamp("window_start")}, {format_iso_timestamp("window_end")}])
                AS value
        FROM ({alerts_sql})"""


def finished_file_lines(files_sql: str) -> str:
    """Split files into lines, skipping the most recently modified file in each directory."""
    return rf"""
        SELECT folder, file_name,
            rtrim(unnest(regexp_extract_all(file_text, '[^\n]*\n|[^\n]+')), chr(10)) AS line
        FROM (SELECT * FROM ({files_sql})
              QUALIFY row_number() OVER (
                  PARTITION BY folder ORDER BY modified_at DESC, file_id DESC) > 1)"""


MEASURES = f"""
    {count_if("event_type = 'click'")} AS clicks,
    {count_if("event_type = 'add_to_cart'")} AS add_to_cart,
    {count_if("event_type = 'purchase'")} AS purchases,
    coalesce(sum(quantity) FILTER (event_type = 'purchase'), 0)::BIGINT AS units_sold,
    {round_to_cents(f"sum({PURCHASE_AMOUNT})")} AS revenue,
    {percent("purchases", "clicks")} AS conversion_rate_pct"""

LOG_LINES = "SELECT * FROM event_log"

LIVE_LINES = f"""
    SELECT {INGEST_DAY} AS archive_date, strftime(ingest_time, '%H') AS archive_hour, line
    FROM event_log"""

UPLOADED_LINES = """
    SELECT archive_date::VARCHAR AS archive_date, printf('%02d', archive_hour) AS archive_hour,
        file_name, line
    FROM history_lines
    QUALIFY load_id = max(load_id) OVER (PARTITION BY archive_date, archive_hour, file_name)"""

FINISHED_FILE_LINES = finished_file_lines("SELECT * FROM handoff_files")

INTERACTIONS = filter_interactions("SELECT * FROM shop_events")

PURCHASES = (
    "SELECT * FROM shop_events WHERE event_type = 'purchase' AND product_id IS NOT NULL"
)

STATUS_UPDATES = """
    SELECT * FROM shop_events
    WHERE event_type = 'shipment_update' AND order_id IS NOT NULL AND event_time IS NOT NULL
        AND shipping_status IS NOT NULL"""

PLACED_ORDERS = """
    SELECT order_id, min(event_time) AS ordered_at FROM shop_events
    WHERE event_type = 'purchase' AND order_id IS NOT NULL AND event_time IS NOT NULL
    GROUP BY order_id"""

SESSION_ACTIONS = """
    SELECT * FROM shop_events
    WHERE session_id IS NOT NULL AND product_id IS NOT NULL AND event_time IS NOT NULL"""
