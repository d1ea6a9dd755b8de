"""DuckDB reference queries for `tillstream.plans.events`."""

from tillstream.plans.common_sql import (
    INGEST_DAY,
    LOG_LINES,
    IS_SHOPPING,
    decode_lines,
    parse_timestamp,
    decode_interactions,
    parse_json_members,
    count_if,
)

DECODED_EVENTS = f"SELECT * EXCLUDE (ingest_time) FROM ({decode_lines(LOG_LINES)})"

ENCODED_EVENTS = """
    SELECT arrival_id, json_object(
        'event_id', event_id, 'event_type', event_type,
        'event_time', strftime(event_time, '%Y-%m-%dT%H:%M:%S.%gZ'), 'user_id', user_id,
        'session_id', session_id, 'product_id', product_id, 'category', category,
        'quantity', quantity, 'unit_price', unit_price, 'order_id', order_id,
        'shipping_status', shipping_status)::VARCHAR AS line
    FROM shop_events"""

EVENT_COUNTS = f"""
    SELECT {INGEST_DAY} AS ingest_date, count(*) AS lines, count(event.line_id) AS valid_events,
        count(product_id) AS product_events
    FROM event_log LEFT JOIN ({DECODED_EVENTS}) event ON event.line_id = event_log.line_id
    GROUP BY ALL"""

PRODUCT_INTERACTIONS = f"""
    SELECT line_id, event_id, event_type, event_time, product_id
    FROM ({decode_interactions(LOG_LINES)})"""

REJECTED_LINES = rf"""
    SELECT event_log.line_id,
        CASE WHEN regexp_full_match(line, '[ \t]*') THEN 'blank'
             WHEN event.line_id IS NULL THEN 'malformed'
             WHEN event_id IS NULL OR event_type IS NULL OR event_time IS NULL THEN 'missing_field'
             WHEN {parse_timestamp("event_time")} IS NULL THEN 'bad_time' END AS reason,
        product_id IS NOT NULL AS counted_in_metrics, line
    FROM event_log LEFT JOIN ({DECODED_EVENTS}) event ON event.line_id = event_log.line_id
    WHERE reason IS NOT NULL"""

RULE_VIOLATIONS = f"""
    WITH fields AS (
        SELECT arrival_id, unnest([
            {{field: 'event_id', text: event_id, required: true}},
            ('event_type', event_type, true),
            ('event_time', event_time::VARCHAR, true),
            ('user_id', user_id, true),
            ('session_id', session_id, true),
            ('product_id', product_id, {IS_SHOPPING}),
            ('category', category, {IS_SHOPPING}),
            ('quantity', quantity::VARCHAR, event_type IN ('add_to_cart', 'purchase')),
            ('unit_price', unit_price::VARCHAR, event_type IN ('add_to_cart', 'purchase')),
            ('order_id', order_id, event_type IN ('purchase', 'shipment_update')),
            ('shipping_status', shipping_status, event_type = 'shipment_update')
        ], recursive := true) FROM shop_events)
    SELECT arrival_id, field,
        CASE WHEN text IS NULL THEN 'missing'
             WHEN text = '' THEN 'empty'
             WHEN field = 'event_type'
                 AND text NOT IN ('click', 'add_to_cart', 'purchase', 'shipment_update')
                 THEN 'unknown' END AS problem
    FROM fields WHERE required AND problem IS NOT NULL"""

FIELD_USAGE = f"""
    WITH fields AS (
        SELECT {INGEST_DAY} AS ingest_date, unnest(map_keys(members)) AS field,
            json_type(unnest(map_values(members))) AS kind
        FROM ({parse_json_members(LOG_LINES)})),
    typed AS (
        SELECT ingest_date, field,
            CASE WHEN kind = 'VARCHAR' THEN 'string'
                 WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                 ELSE lower(coalesce(kind, 'null')) END AS json_type
        FROM fields)
    SELECT *, count(*) AS lines,
        CASE WHEN field IN ('quantity', 'unit_price') THEN json_type IN ('number', 'null')
             WHEN field IN ('product_id', 'category', 'order_id', 'shipping_status')
                 THEN json_type IN ('string', 'null')
             ELSE field IN ('event_id', 'event_type', 'event_time', 'user_id', 'session_id')
                 AND json_type = 'string' END AS expected
    FROM typed GROUP BY ingest_date, field, json_type"""

JOB_RECONCILIATION = f"""
    SELECT {INGEST_DAY} AS ingest_date, product_id, count(*) AS batch_events,
        {count_if(f"event_type IS NULL OR NOT {IS_SHOPPING}")} AS other_type,
        {count_if(f"{IS_SHOPPING} AND event_id IS NULL")} AS no_event_id,
        {count_if(f"{IS_SHOPPING} AND event_id IS NOT NULL AND parsed IS NULL")} AS bad_time,
        {count_if(f"{IS_SHOPPING} AND event_id IS NOT NULL AND parsed IS NOT NULL")} AS stream_events
    FROM (SELECT *, {parse_timestamp("event_time")} AS parsed FROM ({decode_lines(LOG_LINES)}))
    WHERE product_id IS NOT NULL GROUP BY ALL"""
