-- Quarantined orders with the first failed rule.
SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
       order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date,
       dq_failure_reason, dq_rule_id, CAST(localtimestamp AS TIMESTAMP) AS rejection_timestamp
FROM orders_tagged
WHERE dq_rule_id IS NOT NULL
