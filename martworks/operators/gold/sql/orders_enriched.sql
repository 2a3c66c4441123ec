-- The order-grain base table as published.
SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_delivered_customer_date,
       order_estimated_delivery_date, customer_unique_id, customer_city, customer_state, payment_value,
       payment_count, max_installments, payment_types, items_sold, product_revenue, freight_revenue,
       item_total_value, avg_review_score, review_count, has_review_comment, order_purchase_date,
       order_purchase_month, order_purchase_year, is_delivered, delivery_days, estimated_delivery_days,
       delivery_delay_days, is_late_delivery
FROM orders_base
