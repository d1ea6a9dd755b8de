"""DuckDB reference queries for `tillstream.plans.sales`."""

from tillstream.plans.common_sql import (
    AMOUNT,
    CATEGORY,
    INGEST_DAY,
    MEASURES,
    PURCHASES,
    PURCHASE_AMOUNT,
    round_to_cents,
    percent,
    count_if,
)

CATEGORY_ROLLUP = " UNION ALL ".join(
    f"""SELECT '{level}' AS level, reference_date, category,
            count(DISTINCT product_id) AS products, {MEASURES}
        FROM (SELECT * REPLACE ({category_expr} AS category), {day_expr} AS reference_date
              FROM shop_events WHERE product_id IS NOT NULL)
        GROUP BY reference_date, category"""
    for level, day_expr, category_expr in (
        ("day_category", INGEST_DAY, CATEGORY),
        ("day", INGEST_DAY, "NULL"),
        ("category", "NULL", CATEGORY),
        ("total", "NULL", "NULL"),
    )
)

CATEGORY_LEADERS = f"""
    WITH weekly AS (
        SELECT date_trunc('week', ingest_time)::DATE AS week_start, {CATEGORY} AS category,
            product_id, {round_to_cents(f"sum({AMOUNT})")} AS revenue
        FROM ({PURCHASES}) GROUP BY ALL),
    ranked AS (
        SELECT week_start, category, row_number() OVER (
            PARTITION BY week_start, category ORDER BY revenue DESC, product_id)::INT AS position,
            product_id, revenue
        FROM weekly)
    SELECT this.*, earlier.position AS previous_position
    FROM ranked this LEFT JOIN ranked earlier
        ON earlier.week_start = this.week_start - 7 AND earlier.category = this.category
        AND earlier.product_id = this.product_id
    WHERE this.position <= 3"""

ROLLING_PRODUCT_METRICS = f"""
    WITH daily AS (
        SELECT product_id, ingest_time::DATE AS day, {count_if("event_type = 'click'")} AS clicks,
            {count_if("event_type = 'purchase'")} AS purchases, sum({PURCHASE_AMOUNT}) AS sold
        FROM shop_events WHERE product_id IS NOT NULL GROUP BY ALL)
    SELECT this.product_id, this.day, {round_to_cents("this.sold")} AS revenue,
        {round_to_cents("this.sold - sum(if(past.day = this.day - 1, past.sold, 0))")} AS revenue_change,
        sum(past.clicks)::BIGINT AS clicks_7d, sum(past.purchases)::BIGINT AS purchases_7d,
        {round_to_cents("sum(past.sold)")} AS revenue_7d,
        {percent("purchases_7d", "clicks_7d")} AS conversion_7d_pct
    FROM daily this JOIN daily past
        ON past.product_id = this.product_id AND past.day BETWEEN this.day - 6 AND this.day
    GROUP BY this.product_id, this.day, this.sold"""

REVENUE_CONCENTRATION = f"""
    SELECT *, row_number() OVER best_first AS position, revenue / sum(revenue) OVER () AS share,
        sum(revenue) OVER best_first / sum(revenue) OVER () AS cumulative_share
    FROM (SELECT product_id, {round_to_cents(f"sum({AMOUNT})")} AS revenue
          FROM ({PURCHASES}) GROUP BY ALL HAVING revenue > 0)
    WINDOW best_first AS (ORDER BY revenue DESC, product_id)"""

RESTATED_SALES = f"""
    WITH published AS (
        SELECT ingest_time::DATE AS day, product_id, count(*) AS n, sum({AMOUNT}) AS sold
        FROM ({PURCHASES}) GROUP BY ALL),
    restated AS (
        SELECT coalesce(event_time, ingest_time)::DATE AS day, product_id, count(*) AS n,
            sum({AMOUNT}) AS sold
        FROM ({PURCHASES} QUALIFY coalesce(event_id, '') = ''
              OR row_number() OVER (PARTITION BY event_id ORDER BY ingest_time, arrival_id) = 1)
        GROUP BY ALL)
    SELECT day, product_id, coalesce(published.n, 0) AS published_purchases,
        coalesce(restated.n, 0) AS restated_purchases,
        {round_to_cents("published.sold")} AS published_revenue, {round_to_cents("restated.sold")} AS restated_revenue
    FROM published FULL JOIN restated USING (day, product_id)"""

PRICE_PERIODS = f"""
    WITH marked AS (
        SELECT *, unit_price IS DISTINCT FROM lag(unit_price) OVER (
            PARTITION BY product_id ORDER BY event_time, arrival_id) AS changed
        FROM shop_events
        WHERE event_type IN ('add_to_cart', 'purchase') AND product_id IS NOT NULL
            AND event_time IS NOT NULL AND unit_price IS NOT NULL),
    numbered AS (
        SELECT *, {count_if("changed")} OVER (
            PARTITION BY product_id ORDER BY event_time, arrival_id) AS version
        FROM marked)
    SELECT product_id, version, unit_price, min(event_time) AS valid_from,
        lead(min(event_time)) OVER (PARTITION BY product_id ORDER BY version) AS valid_to,
        count(*) AS observations
    FROM numbered GROUP BY product_id, version, unit_price"""

_DISCOUNT = (
    "coalesce(quantity, 0) * (list_price::DECIMAL(18, 6) - unit_price::DECIMAL(18, 6))"
)

PRICE_LIST_AUDIT = f"""
    SELECT product_id, count(listed_category) > 0 AS listed, count(arrival_id) AS purchases,
        {count_if("sold_category <> listed_category")} AS category_mismatches,
        {count_if("unit_price < list_price")} AS below_list,
        {round_to_cents(f"sum({_DISCOUNT}) FILTER (unit_price < list_price)")} AS discount
    FROM (SELECT *, {CATEGORY} AS sold_category FROM ({PURCHASES}))
    FULL JOIN (SELECT *, {CATEGORY} AS listed_category FROM price_list) USING (product_id)
    GROUP BY product_id"""

PRODUCTS_BOUGHT_TOGETHER = f"""
    WITH items AS (
        SELECT *, count(*) OVER (PARTITION BY product_id) AS orders
        FROM (SELECT DISTINCT order_id, product_id FROM ({PURCHASES}) WHERE order_id IS NOT NULL))
    SELECT this.product_id, other.product_id AS other_product_id, count(*) AS shared_orders,
        shared_orders / this.orders AS confidence,
        confidence * (SELECT count(DISTINCT order_id) FROM items) / other.orders AS lift
    FROM items this JOIN items other
        ON other.order_id = this.order_id AND other.product_id <> this.product_id
    GROUP BY this.product_id, other.product_id, this.orders, other.orders HAVING count(*) >= 2"""

FREQUENT_PRODUCT_SETS = """
    WITH RECURSIVE carted AS (
        SELECT DISTINCT session_id, product_id FROM shop_events
        WHERE event_type = 'add_to_cart' AND session_id IS NOT NULL AND product_id IS NOT NULL),
    total AS (SELECT count(DISTINCT session_id) FROM carted),
    held AS (
        SELECT DISTINCT session_id, []::VARCHAR[] AS products FROM carted
        UNION ALL
        SELECT session_id, list_append(products, product_id)
        FROM held JOIN carted USING (session_id)
        WHERE len(products) = 0 OR product_id > products[-1]
        QUALIFY count(*) OVER (PARTITION BY products, product_id)
            >= greatest(3, (FROM total) / 1000))
    SELECT products, len(products)::INT AS set_size, count(*) AS baskets,
        count(*) / (FROM total) AS support
    FROM held WHERE len(products) > 0 GROUP BY products"""
