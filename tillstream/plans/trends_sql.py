"""DuckDB SQL equivalents of the queries in `tillstream.plans.trends`."""

from tillstream.plans.common_sql import (
    AMOUNT,
    INTERACTIONS,
    alerts,
    round_to_cents,
    explode_windows,
    filter_interactions,
    count_if,
    count_trends,
)

_WINDOWED_ARRIVALS = explode_windows(
    f"""SELECT *, max(event_time) OVER (ORDER BY ingest_time, arrival_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock
        FROM ({INTERACTIONS})"""
)

TREND_COUNTS = count_trends(INTERACTIONS)

TREND_ALERTS = alerts(TREND_COUNTS)

ON_TIME_AND_LATE_COUNTS = f"""
    SELECT product_id, {count_if("clock IS NULL OR window_end > clock - INTERVAL 5 SECONDS")} AS count,
        window_start, window_end, {count_if("window_end <= clock - INTERVAL 5 SECONDS")} AS missed
    FROM ({_WINDOWED_ARRIVALS}) GROUP BY ALL"""

LATE_DROPS_BY_WATERMARK_DELAY = f"""
    WITH delays AS (SELECT unnest([0, 1, 5, 20, 60, 300, 3600]) AS delay_seconds),
    judged AS (
        SELECT *, coalesce(window_end + to_seconds(delay_seconds) <= clock, false) AS missed
        FROM (SELECT *, unnest([0, 1, 5, 20, 60, 300, 3600]) AS delay_seconds FROM ({_WINDOWED_ARRIVALS}))),
    late AS (
        SELECT delay_seconds, count(*) AS interactions,
            {count_if("misses BETWEEN 1 AND 3")} AS partly_late, {count_if("misses = 4")} AS fully_late
        FROM (SELECT delay_seconds, arrival_id, {count_if("missed")} AS misses
              FROM judged GROUP BY ALL)
        GROUP BY ALL),
    lost AS (
        SELECT delay_seconds, count(*) AS lost_alerts
        FROM (SELECT delay_seconds FROM judged GROUP BY delay_seconds, product_id, window_end
              HAVING count(*) >= 3 AND {count_if("NOT missed")} < 3)
        GROUP BY ALL)
    SELECT delay_seconds, coalesce(COLUMNS(* EXCLUDE (delay_seconds)), 0)
    FROM delays LEFT JOIN late USING (delay_seconds) LEFT JOIN lost USING (delay_seconds)"""

ALERT_EMIT_DELAYS = f"""
    WITH windows AS (
        SELECT window_end, count(*) AS alerts, window_end + INTERVAL 5 SECONDS AS closes_at
        FROM ({alerts(ON_TIME_AND_LATE_COUNTS)}) GROUP BY window_end),
    arrivals AS (
        SELECT event_time, min(ingest_time) OVER (ORDER BY event_time DESC) AS released_at
        FROM ({INTERACTIONS}))
    SELECT window_end, alerts, released_at,
        floor((epoch_us(released_at) - epoch_us(window_end)) / 1000)::BIGINT AS wait_ms
    FROM windows ASOF LEFT JOIN arrivals ON closes_at <= event_time"""

FUTURE_TIMESTAMP_IMPACT = f"""
    WITH clocked AS (
        SELECT *, max(event_time) OVER earlier AS clock,
            arg_min(arrival_id, (-epoch_us(event_time), ingest_time, arrival_id))
                OVER earlier AS blamed
        FROM ({filter_interactions("FROM promo_events")})
        WINDOW earlier AS (
            ORDER BY ingest_time, arrival_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
    harm AS (
        SELECT blamed AS arrival_id, count(*) AS losses, max(ingest_time) AS last_loss_at
        FROM clocked
        WHERE event_time <= ingest_time + INTERVAL 5 SECONDS
            AND clock >= time_bucket(INTERVAL 5 SECONDS, event_time) + INTERVAL 25 SECONDS
        GROUP BY blamed)
    SELECT arrival_id, (epoch_us(event_time) - epoch_us(ingest_time)) // 1000 AS lead_ms,
        coalesce(losses, 0) AS lost_interactions, last_loss_at
    FROM promo_events LEFT JOIN harm USING (arrival_id)
    WHERE event_time > ingest_time + INTERVAL 5 SECONDS"""

INGEST_GAPS = """
    WITH gaps AS (
        SELECT lag(ingest_time) OVER (ORDER BY ingest_time) AS gap_start, ingest_time AS gap_end
        FROM shop_events QUALIFY epoch_us(gap_end) - epoch_us(gap_start) > 60000000)
    SELECT gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) // 1000 AS gap_ms,
        count(*) FILTER (ingest_time >= gap_end) AS held_events
    FROM gaps LEFT JOIN shop_events ON event_time > gap_start AND event_time < gap_end
    GROUP BY ALL"""

ALERT_EPISODES = f"""
    WITH marked AS (
        SELECT *, window_start > lag(window_end) OVER (
            PARTITION BY product_id ORDER BY window_end) AS opens
        FROM ({TREND_ALERTS})),
    numbered AS (
        SELECT *, {count_if("opens")} OVER (PARTITION BY product_id ORDER BY window_end) AS episode
        FROM marked)
    SELECT product_id, min(window_start) AS episode_start, max(window_end) AS episode_end,
        count(*) AS alerts, max(count) AS peak_count,
        first(window_end ORDER BY count DESC, window_end) AS peak_window_end
    FROM numbered GROUP BY product_id, episode"""

SALES_AROUND_ALERTS = f"""
    SELECT alert.product_id, window_end,
        {count_if("event_time < window_start")} AS purchases_before,
        {count_if("event_time >= window_end")} AS purchases_after,
        {round_to_cents(f"sum({AMOUNT}) FILTER (event_time < window_start)")} AS revenue_before,
        {round_to_cents(f"sum({AMOUNT}) FILTER (event_time >= window_end)")} AS revenue_after
    FROM ({TREND_ALERTS}) alert
    LEFT JOIN (SELECT * FROM ({INTERACTIONS}) WHERE event_type = 'purchase') sale
        ON sale.product_id = alert.product_id AND event_time >= window_start - INTERVAL 10 MINUTES
        AND event_time < window_end + INTERVAL 10 MINUTES
    GROUP BY ALL"""

ALERTS_BY_SETTING = " UNION ALL ".join(
    f"""SELECT {seconds} AS window_seconds, {threshold} AS threshold, count(*) AS windows,
            {count_if(f"count >= {threshold}")} AS alerts,
            count(DISTINCT product_id) FILTER (count >= {threshold}) AS products
        FROM ({count_trends(INTERACTIONS, seconds)})"""
    for seconds in (10, 20, 60)
    for threshold in (2, 3, 5, 10, 50)
)

DEMAND_SPIKES = f"""
    WITH hours AS (
        SELECT product_id, date_trunc('hour', event_time) AS hour_start, count(*) AS count
        FROM ({INTERACTIONS}) GROUP BY ALL),
    baselines AS (
        SELECT busy.product_id, busy.hour_start, busy.count, coalesce(earlier.count, 0) AS earlier
        FROM (SELECT *, unnest(range(1, 25)) AS back FROM hours WHERE count >= 10) busy
        LEFT JOIN hours earlier ON earlier.product_id = busy.product_id
            AND earlier.hour_start = busy.hour_start - to_hours(back))
    SELECT product_id, hour_start, count, avg(earlier) AS baseline_mean,
        stddev_pop(earlier) AS baseline_stddev
    FROM baselines GROUP BY ALL HAVING count > baseline_mean + 3 * baseline_stddev + 1e-9"""
