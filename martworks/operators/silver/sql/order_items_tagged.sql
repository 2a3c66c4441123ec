-- Order items: rows equal in all business columns collapsed, numbers and time parsed, tagged.
SELECT *,
       CASE WHEN order_id IS NULL THEN 'DQ-ITM-001'
            WHEN product_id IS NULL THEN 'DQ-ITM-002'
            WHEN seller_id IS NULL THEN 'DQ-ITM-003'
            WHEN price < 0 THEN 'DQ-ITM-004'
            WHEN freight_value < 0 THEN 'DQ-ITM-005'
       END AS dq_rule_id,
       CASE WHEN order_id IS NULL THEN 'order_id must not be null'
            WHEN product_id IS NULL THEN 'product_id must not be null'
            WHEN seller_id IS NULL THEN 'seller_id must not be null'
            WHEN price < 0 THEN 'price must be >= 0'
            WHEN freight_value < 0 THEN 'freight_value must be >= 0'
       END AS dq_failure_reason
FROM (
    SELECT order_id,
           CASE WHEN regexp_full_match(order_item_id, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(order_item_id AS DOUBLE)) AND TRY_CAST(order_item_id AS DOUBLE) = round(TRY_CAST(order_item_id AS DOUBLE)) THEN TRY_CAST(TRY_CAST(order_item_id AS DOUBLE) AS BIGINT) END AS order_item_id,
           product_id,
           seller_id,
           CASE WHEN regexp_full_match(shipping_limit_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN TRY_CAST(replace(shipping_limit_date, 'T', ' ') AS TIMESTAMP) END AS shipping_limit_date,
           CASE WHEN regexp_full_match(price, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(price AS DOUBLE)) THEN TRY_CAST(price AS DOUBLE) END AS price,
           CASE WHEN regexp_full_match(freight_value, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(freight_value AS DOUBLE)) THEN TRY_CAST(freight_value AS DOUBLE) END AS freight_value,
           source_file_name,
           source_line
    FROM (
        SELECT order_id,
               regexp_replace(order_item_id, '^[\s\pZ\x0B\x1C-\x1F\x{85}]+|[\s\pZ\x0B\x1C-\x1F\x{85}]+$', '', 'g') AS order_item_id,
               product_id,
               seller_id,
               regexp_replace(shipping_limit_date, '^[\s\pZ\x0B\x1C-\x1F\x{85}]+|[\s\pZ\x0B\x1C-\x1F\x{85}]+$', '', 'g') AS shipping_limit_date,
               regexp_replace(price, '^[\s\pZ\x0B\x1C-\x1F\x{85}]+|[\s\pZ\x0B\x1C-\x1F\x{85}]+$', '', 'g') AS price,
               regexp_replace(freight_value, '^[\s\pZ\x0B\x1C-\x1F\x{85}]+|[\s\pZ\x0B\x1C-\x1F\x{85}]+$', '', 'g') AS freight_value,
               source_file_name,
               source_line
        FROM raw_order_items_text
        QUALIFY row_number() OVER (
            PARTITION BY order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value
            ORDER BY source_file_name, source_line) = 1
    )
)
