"""DuckDB reference queries for `tillstream.plans.live_trends`."""

from tillstream.plans.common_sql import (
    CATEGORY,
    FINISHED_FILE_LINES,
    INTERACTIONS,
    LOG_LINES,
    alerts,
    cells,
    closed_trends,
    finished_file_lines,
    explode_windows,
    is_window_closed,
    format_iso_timestamp,
    decode_interactions,
)

_BEFORE_STOP = "ingest_time < TIMESTAMPTZ '2025-03-17 00:00:00+00'"
_CLOSED_AT_STOP = is_window_closed(
    f"SELECT * FROM ({INTERACTIONS}) WHERE {_BEFORE_STOP}"
)

ALERTS_FROM_LINES = alerts(closed_trends(decode_interactions(LOG_LINES)))

ALERTS_ACROSS_RESTART = alerts(
    f"""SELECT product_id, count(*) AS count, window_start, window_end
        FROM ({explode_windows(INTERACTIONS)})
        WHERE {is_window_closed(INTERACTIONS)} AND ({_BEFORE_STOP} OR ({_CLOSED_AT_STOP}) IS NOT TRUE)
        GROUP BY ALL"""
)

EXPORTED_CELLS = cells(alerts(closed_trends(decode_interactions(FINISHED_FILE_LINES))))

_WAVE_ENDS = [
    "2025-04-06 18:00:45Z",
    "2025-04-06 18:03:00Z",
    "2025-04-06 18:20:45Z",
    "infinity",
]
# A window is finalized in the first wave that closes it, using all lines delivered up to then.
_CUMULATIVE_WAVE_LINES = " UNION ALL ".join(
    f"""SELECT {wave} AS wave, line
        FROM ({finished_file_lines(f"SELECT * FROM handoff_files WHERE modified_at < '{end}'")})"""
    for wave, end in enumerate(_WAVE_ENDS, 1)
)
_NEWLY_CLOSED_WINDOWS = f"""
    SELECT wave, product_id, count(*) AS count, window_start, window_end
    FROM ({explode_windows("FROM delivered")}) JOIN clocks USING (wave)
    WHERE window_end <= clock AND (window_end <= earlier_clock) IS NOT TRUE GROUP BY ALL"""

CELLS_BY_WAVE = f"""
    WITH delivered AS MATERIALIZED ({decode_interactions(_CUMULATIVE_WAVE_LINES)}),
    clocks AS (
        SELECT *, lag(clock) OVER (ORDER BY wave) AS earlier_clock
        FROM (SELECT wave, max(event_time) - INTERVAL 5 SECONDS AS clock
              FROM delivered GROUP BY wave)),
    raised AS ({alerts(_NEWLY_CLOSED_WINDOWS)})
    SELECT row_key, column_name, value, wave
    FROM ({cells("FROM raised")}) JOIN raised USING (row_key)"""

TREND_LOG = f"""
    SELECT product_id, window_end,
        json_object('product_id', product_id, 'count', count, 'window_start', {format_iso_timestamp("window_start")},
                    'window_end', {format_iso_timestamp("window_end")})::VARCHAR AS line
    FROM ({closed_trends(INTERACTIONS)})"""

LEADERBOARDS = f"""
    SELECT window_end,
        row_number() OVER (
            PARTITION BY window_end ORDER BY count DESC, product_id)::INT AS position,
        product_id, count
    FROM ({alerts(closed_trends(INTERACTIONS))}) QUALIFY position <= 3"""

CATEGORY_TRENDS = f"""
    SELECT {CATEGORY} AS category, count(*) AS count, count(DISTINCT product_id) AS products,
        window_start, window_end
    FROM (SELECT * EXCLUDE (category) FROM ({explode_windows(INTERACTIONS)}))
    LEFT JOIN price_list USING (product_id)
    WHERE {is_window_closed(INTERACTIONS)} GROUP BY ALL HAVING count(*) >= 3"""
