"""DuckDB reference queries for `tillstream.plans.live_tables`."""

from tillstream.plans.common_sql import (
    PLACED_ORDERS,
    SESSION_ACTIONS,
    IS_SHOPPING,
    PURCHASE_AMOUNT,
    STATUS_UPDATES,
    round_to_cents,
    count_if,
)

_LATEST_STATUS = "last(shipping_status ORDER BY event_time, arrival_id)"

SHIPMENT_STATUSES = f"""
    SELECT order_id, {_LATEST_STATUS} AS shipping_status, max(event_time) AS status_time,
        count(*) AS updates, bool_or(shipping_status = 'delayed') AS ever_delayed
    FROM ({STATUS_UPDATES}) GROUP BY order_id"""

DEDUPLICATED_EVENTS = """
    SELECT arrival_id, event_id, event_type, event_time, product_id FROM shop_events
    QUALIFY coalesce(event_id, '') = ''
        OR row_number() OVER (PARTITION BY event_id ORDER BY ingest_time, arrival_id) = 1"""

CART_CONVERSIONS = f"""
    WITH actions AS ({SESSION_ACTIONS})
    SELECT cart.arrival_id AS cart_arrival_id, purchase.arrival_id AS purchase_arrival_id,
        session_id, product_id,
        (epoch_us(purchase.event_time) - epoch_us(cart.event_time)) // 1000 AS wait_ms
    FROM actions cart JOIN actions purchase USING (session_id, product_id)
    WHERE cart.event_type = 'add_to_cart' AND purchase.event_type = 'purchase'
        AND purchase.event_time BETWEEN cart.event_time AND cart.event_time + INTERVAL 30 MINUTES"""

USER_VISITS = f"""
    WITH marked AS (
        SELECT *, event_time > lag(event_time) OVER (
            PARTITION BY user_id ORDER BY event_time) + INTERVAL 30 MINUTES AS opens
        FROM shop_events WHERE {IS_SHOPPING} AND user_id IS NOT NULL AND event_time IS NOT NULL),
    numbered AS (
        SELECT *, {count_if("opens")} OVER (PARTITION BY user_id ORDER BY event_time) AS visit
        FROM marked)
    SELECT user_id, min(event_time) AS visit_start, max(event_time) AS visit_end,
        count(*) AS events, {count_if("event_type = 'purchase'")} AS purchases,
        {round_to_cents(f"sum({PURCHASE_AMOUNT})")} AS revenue
    FROM numbered GROUP BY user_id, visit"""

STALLED_ORDERS = f"""
    WITH due AS (
        SELECT *, ordered_at + INTERVAL 96 HOURS AS deadline FROM ({PLACED_ORDERS})
        WHERE deadline + INTERVAL 5 SECONDS < (
            SELECT max(event_time) FROM shop_events
            WHERE order_id IS NOT NULL AND event_type IN ('purchase', 'shipment_update')))
    SELECT due.order_id, ordered_at, deadline, {_LATEST_STATUS} AS last_status
    FROM due
    LEFT JOIN ({STATUS_UPDATES}) known ON known.order_id = due.order_id AND event_time <= deadline
    GROUP BY ALL HAVING {count_if("shipping_status = 'delivered'")} = 0"""
