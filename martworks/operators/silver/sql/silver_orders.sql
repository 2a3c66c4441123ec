-- Silver orders: the rows of orders_tagged that pass every rule.
SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
       order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date
FROM orders_tagged
WHERE dq_rule_id IS NULL
