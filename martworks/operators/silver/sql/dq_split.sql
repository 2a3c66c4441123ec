-- Every deduplicated, typed order with the first rule it fails.
SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
       order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date,
       source_file_name, source_line, dq_rule_id, dq_failure_reason
FROM orders_tagged
