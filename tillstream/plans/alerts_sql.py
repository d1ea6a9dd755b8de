"""DuckDB reference queries for `tillstream.plans.alerts`."""

from tillstream.plans.common_sql import cells, parse_timestamp
from tillstream.plans.trends_sql import TREND_ALERTS

_LATEST_CELLS = """
    SELECT row_key, column_name, cell_value, written_at FROM alert_puts
    QUALIFY row_number() OVER (
        PARTITION BY row_key, column_name ORDER BY written_at DESC, put_id DESC) = 1"""

_PIVOTED_CELLS = f"""
    SELECT row_key,
        max(cell_value) FILTER (column_name = 'info:product_id') AS product_text,
        max(cell_value) FILTER (column_name = 'info:count') AS count_text,
        max(cell_value) FILTER (column_name = 'info:window_start') AS start_text,
        max(cell_value) FILTER (column_name = 'info:window_end') AS end_text
    FROM ({_LATEST_CELLS}) GROUP BY row_key"""

_PARSED_COUNT = (
    r"CASE WHEN regexp_full_match(count_text, '\d{1,18}') THEN count_text::BIGINT END"
)

STORED_ALERTS = f"""
    SELECT row_key, product_text AS product_id, {_PARSED_COUNT} AS count,
        CASE WHEN length(start_text) = 20 THEN {parse_timestamp("start_text")} END AS window_start,
        CASE WHEN length(end_text) = 20 THEN {parse_timestamp("end_text")} END AS window_end
    FROM ({_PIVOTED_CELLS})"""

CELLS_OF_FIRST_KEYS = f"""
    SELECT * FROM ({_LATEST_CELLS}) QUALIFY dense_rank() OVER (ORDER BY row_key) <= 10
    ORDER BY row_key, column_name"""

MERGED_ALERTS = f"""
    WITH stored AS ({STORED_ALERTS}), recomputed AS ({TREND_ALERTS})
    SELECT *, if(row_key IN (SELECT row_key FROM stored), 'updated', 'inserted') AS action
    FROM recomputed
    UNION ALL SELECT *, 'kept' FROM stored ANTI JOIN recomputed USING (row_key)"""

ALERT_CELLS = cells(TREND_ALERTS)

INCOMPLETE_ALERTS = rf"""
    WITH split AS (
        SELECT *, 4 - list_count([product_text, count_text, start_text, end_text]) AS missing,
            nullif(regexp_extract(row_key, '-(\d{{1,14}})$', 1), '')::BIGINT AS end_ms
        FROM ({_PIVOTED_CELLS}))
    SELECT row_key, missing::INT AS missing_cells,
        CASE WHEN end_ms IS NOT NULL THEN regexp_replace(row_key, '-\d+$', '') END AS product_id,
        {_PARSED_COUNT} AS count, epoch_ms(end_ms - 20000)::TIMESTAMPTZ AS window_start,
        epoch_ms(end_ms)::TIMESTAMPTZ AS window_end
    FROM split WHERE missing > 0"""
