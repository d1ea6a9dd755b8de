"""DuckDB reference queries for `tillstream.plans.orders`."""

from tillstream.plans.common_sql import (
    CATEGORY,
    PLACED_ORDERS,
    PURCHASE_AMOUNT,
    STATUS_UPDATES,
    round_to_cents,
    count_if,
)
from tillstream.plans.live_tables_sql import SHIPMENT_STATUSES

ORDER_LEDGER = f"""
    SELECT orders.*, shipping_status, status_time
    FROM (SELECT order_id, {count_if("event_type = 'purchase'")} AS purchases,
              min(event_time) FILTER (event_type = 'purchase') AS ordered_at,
              {round_to_cents(f"sum({PURCHASE_AMOUNT})")} AS order_value
          FROM shop_events
          WHERE order_id IS NOT NULL AND event_type IN ('purchase', 'shipment_update')
          GROUP BY order_id) orders
    LEFT JOIN ({SHIPMENT_STATUSES}) USING (order_id)"""

_ORDER_OUTCOMES = f"""
    SELECT placed.order_id, ordered_at, bool_or(shipping_status = 'delayed') AS was_delayed,
        min(epoch_us(event_time) - epoch_us(ordered_at))
            FILTER (shipping_status = 'delivered') / 3600000000 AS hours
    FROM ({PLACED_ORDERS}) placed
    LEFT JOIN ({STATUS_UPDATES}) since
        ON since.order_id = placed.order_id AND event_time >= ordered_at
    GROUP BY placed.order_id, ordered_at"""

DELIVERY_TIMES = f"""
    SELECT ordered_at::DATE AS order_date, count(*) AS orders, {count_if("was_delayed")} AS delayed,
        count(hours) AS delivered,
        list(hours ORDER BY hours NULLS LAST)[ceil(delivered / 2)::INT] AS median_hours,
        list(hours ORDER BY hours NULLS LAST)[ceil(9 * delivered / 10)::INT] AS p90_hours
    FROM ({_ORDER_OUTCOMES}) GROUP BY order_date"""

_OBSERVED_MICROS = """
    greatest((SELECT epoch_us(max(ingest_time)) FROM shop_events) - epoch_us(ordered_at), 0)"""

DELIVERY_CURVES = f"""
    WITH orders AS (
        SELECT category, hours IS NOT NULL AS arrived,
            floor(coalesce(hours, {_OBSERVED_MICROS} / 3600000000))::BIGINT AS last_hour
        FROM ({_ORDER_OUTCOMES})
        JOIN (SELECT DISTINCT order_id, {CATEGORY} AS category FROM shop_events
              WHERE event_type = 'purchase') USING (order_id)),
    steps AS (
        SELECT category, hour, count(*) AS waiting,
            {count_if("arrived AND last_hour = hour")} AS delivered
        FROM (SELECT DISTINCT category, last_hour AS hour FROM orders WHERE arrived)
        JOIN orders USING (category) WHERE last_hour >= hour GROUP BY ALL)
    SELECT *, 1 - product(1 - delivered / waiting) OVER (PARTITION BY category ORDER BY hour)
        AS delivered_share
    FROM steps"""

STATUS_TRANSITIONS = f"""
    WITH changes AS (
        SELECT * FROM ({STATUS_UPDATES})
        QUALIFY shipping_status IS DISTINCT FROM lag(shipping_status) OVER (
            PARTITION BY order_id ORDER BY event_time, arrival_id)),
    moves AS (
        SELECT order_id, lag(shipping_status) OVER in_order AS from_status,
            shipping_status AS to_status,
            (epoch_us(event_time) - lag(epoch_us(event_time)) OVER in_order) / 3600000000 AS hours
        FROM changes WINDOW in_order AS (PARTITION BY order_id ORDER BY event_time, arrival_id))
    SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT order_id) AS orders,
        avg(hours) AS mean_hours, max(hours) AS max_hours
    FROM moves WHERE from_status IS NOT NULL GROUP BY ALL"""

DAILY_BACKLOG = f"""
    WITH known AS (
        SELECT *, unnest(generate_series(ingest_time::DATE, last_day, INTERVAL 1 DAY))::DATE AS day
        FROM (SELECT *, max(ingest_time::DATE) OVER () AS last_day FROM ({STATUS_UPDATES})))
    SELECT day, shipping_status, count(*) AS orders
    FROM (SELECT * FROM known QUALIFY row_number() OVER (
              PARTITION BY day, order_id ORDER BY event_time DESC, arrival_id DESC) = 1)
    GROUP BY ALL"""
