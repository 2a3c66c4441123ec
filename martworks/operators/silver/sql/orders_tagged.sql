-- Orders: first row per raw order_id in file order, timestamps parsed, status normalised, tagged.
SELECT *,
       CASE WHEN order_id IS NULL THEN 'DQ-ORD-001'
            WHEN customer_id IS NULL THEN 'DQ-ORD-002'
            WHEN order_status IS NULL OR order_status NOT IN ('delivered', 'shipped', 'canceled', 'unavailable', 'processing', 'invoiced', 'approved', 'created') THEN 'DQ-ORD-003'
            WHEN order_purchase_timestamp IS NULL THEN 'DQ-ORD-004'
            WHEN order_delivered_customer_date IS NOT NULL AND order_delivered_customer_date < order_purchase_timestamp THEN 'DQ-ORD-005'
       END AS dq_rule_id,
       CASE WHEN order_id IS NULL THEN 'order_id must not be null'
            WHEN customer_id IS NULL THEN 'customer_id must not be null'
            WHEN order_status IS NULL OR order_status NOT IN ('delivered', 'shipped', 'canceled', 'unavailable', 'processing', 'invoiced', 'approved', 'created') THEN 'order_status must be a known value'
            WHEN order_purchase_timestamp IS NULL THEN 'order_purchase_timestamp must not be null'
            WHEN order_delivered_customer_date IS NOT NULL AND order_delivered_customer_date < order_purchase_timestamp THEN 'delivered date must be >= purchase date'
       END AS dq_failure_reason
FROM (
    SELECT order_id,
           customer_id,
           order_status,
           CASE WHEN regexp_full_match(order_purchase_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN TRY_CAST(replace(order_purchase_timestamp, 'T', ' ') AS TIMESTAMP) END AS order_purchase_timestamp,
           CASE WHEN regexp_full_match(order_approved_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN TRY_CAST(replace(order_approved_at, 'T', ' ') AS TIMESTAMP) END AS order_approved_at,
           CASE WHEN regexp_full_match(order_delivered_carrier_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN TRY_CAST(replace(order_delivered_carrier_date, 'T', ' ') AS TIMESTAMP) END AS order_delivered_carrier_date,
           CASE WHEN regexp_full_match(order_delivered_customer_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN TRY_CAST(replace(order_delivered_customer_date, 'T', ' ') AS TIMESTAMP) END AS order_delivered_customer_date,
           CASE WHEN regexp_full_match(order_estimated_delivery_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN TRY_CAST(replace(order_estimated_delivery_date, 'T', ' ') AS TIMESTAMP) END AS order_estimated_delivery_date,
           source_file_name,
           source_line
    FROM (
        SELECT order_id,
               customer_id,
               lower(regexp_replace(order_status, '^[\s\pZ\x0B\x1C-\x1F\x{85}]+|[\s\pZ\x0B\x1C-\x1F\x{85}]+$', '', 'g')) AS order_status,
               regexp_replace(order_purchase_timestamp, '^[\s\pZ\x0B\x1C-\x1F\x{85}]+|[\s\pZ\x0B\x1C-\x1F\x{85}]+$', '', 'g') AS order_purchase_timestamp,
               regexp_replace(order_approved_at, '^[\s\pZ\x0B\x1C-\x1F\x{85}]+|[\s\pZ\x0B\x1C-\x1F\x{85}]+$', '', 'g') AS order_approved_at,
               regexp_replace(order_delivered_carrier_date, '^[\s\pZ\x0B\x1C-\x1F\x{85}]+|[\s\pZ\x0B\x1C-\x1F\x{85}]+$', '', 'g') AS order_delivered_carrier_date,
               regexp_replace(order_delivered_customer_date, '^[\s\pZ\x0B\x1C-\x1F\x{85}]+|[\s\pZ\x0B\x1C-\x1F\x{85}]+$', '', 'g') AS order_delivered_customer_date,
               regexp_replace(order_estimated_delivery_date, '^[\s\pZ\x0B\x1C-\x1F\x{85}]+|[\s\pZ\x0B\x1C-\x1F\x{85}]+$', '', 'g') AS order_estimated_delivery_date,
               source_file_name,
               source_line
        FROM raw_orders_text
        QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY source_file_name, source_line) = 1
    )
)
