"""DuckDB reference queries for the non-approximate plans in `tillstream.plans.shoppers`."""

from tillstream.plans.common_sql import (
    AMOUNT,
    SESSION_ACTIONS,
    IS_SHOPPING,
    round_to_cents,
)

SESSION_FUNNEL = f"""
    WITH actions AS ({SESSION_ACTIONS}),
    clicked AS (
        SELECT session_id, product_id, min(event_time) AS reached FROM actions
        WHERE event_type = 'click' GROUP BY ALL),
    carted AS (
        SELECT session_id, product_id, min(event_time) AS reached
        FROM actions JOIN clicked USING (session_id, product_id)
        WHERE event_type = 'add_to_cart' AND event_time >= clicked.reached GROUP BY ALL),
    purchased AS (
        SELECT session_id, product_id, min(event_time) AS reached
        FROM actions JOIN carted USING (session_id, product_id)
        WHERE event_type = 'purchase' AND event_time >= carted.reached GROUP BY ALL)
    SELECT product_id, count(*) AS clicked_sessions, count(carted.reached) AS carted_sessions,
        count(purchased.reached) AS purchased_sessions,
        purchased_sessions / clicked_sessions AS funnel_rate
    FROM clicked LEFT JOIN carted USING (session_id, product_id)
    LEFT JOIN purchased USING (session_id, product_id)
    GROUP BY product_id"""

ABANDONED_CARTS = f"""
    WITH actions AS ({SESSION_ACTIONS})
    SELECT session_id, product_id, count(*) AS carts, coalesce(sum(quantity), 0)::BIGINT AS units,
        {round_to_cents(f"sum({AMOUNT})")} AS cart_value, max(event_time) AS last_cart_time
    FROM actions cart
    WHERE event_type = 'add_to_cart' AND NOT EXISTS (
        FROM actions later
        WHERE later.event_type = 'purchase' AND later.session_id = cart.session_id
            AND later.product_id = cart.product_id AND later.event_time >= cart.event_time)
    GROUP BY ALL"""

ATTRIBUTED_PURCHASES = """
    SELECT purchase.arrival_id, click.arrival_id AS click_arrival_id,
        (epoch_us(purchase.event_time) - epoch_us(click.event_time)) // 1000 AS wait_ms,
        CASE WHEN click.arrival_id IS NOT NULL
             THEN coalesce(click.session_id = purchase.session_id, false) END AS same_session
    FROM (FROM shop_events WHERE event_type = 'purchase') purchase
    ASOF LEFT JOIN (
        FROM shop_events WHERE event_type = 'click'
        QUALIFY arrival_id = max(arrival_id) OVER (PARTITION BY user_id, product_id, event_time)
    ) click
        ON click.user_id = purchase.user_id AND click.product_id = purchase.product_id
        AND click.event_time <= purchase.event_time"""

COHORT_RETENTION = f"""
    WITH activity AS (
        SELECT user_id, event_type, date_trunc('week', ingest_time)::DATE AS week,
            min(week) OVER (PARTITION BY user_id) AS cohort_week
        FROM shop_events WHERE user_id IS NOT NULL AND {IS_SHOPPING}),
    cohorts AS (
        SELECT cohort_week, count(DISTINCT user_id) AS cohort_size FROM activity GROUP BY ALL)
    SELECT cohort_week, ((week - cohort_week) // 7)::INT AS weeks_since, cohort_size,
        count(DISTINCT user_id) AS active_users,
        count(DISTINCT user_id) FILTER (event_type = 'purchase') AS buyers,
        active_users / cohort_size AS retention
    FROM activity JOIN cohorts USING (cohort_week) GROUP BY cohort_week, week, cohort_size"""

IDENTITY_GROUPS = """
    WITH RECURSIVE seen AS (
        SELECT DISTINCT user_id, nullif(session_id, '') AS session_id FROM shop_events
        WHERE user_id <> ''),
    reached AS (
        SELECT user_id, user_id AS other FROM seen
        UNION
        SELECT reached.user_id, mate.user_id
        FROM reached JOIN seen ON seen.user_id = reached.other JOIN seen mate USING (session_id))
    SELECT user_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY user_id"""
