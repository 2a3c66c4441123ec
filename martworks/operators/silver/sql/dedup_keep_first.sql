-- Raw orders with null tokens mapped, first row per order_id in arrival order.
SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
       order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date,
       source_file_name, source_line
FROM raw_orders_text
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY source_file_name, source_line) = 1
