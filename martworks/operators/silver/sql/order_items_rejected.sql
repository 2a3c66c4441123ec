-- Quarantined order items with the first failed rule.
SELECT order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value,
       dq_failure_reason, dq_rule_id, CAST(localtimestamp AS TIMESTAMP) AS rejection_timestamp
FROM order_items_tagged
WHERE dq_rule_id IS NOT NULL
