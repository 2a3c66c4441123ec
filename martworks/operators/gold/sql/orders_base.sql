-- Order grain: each Silver order with customer, payment, item and review summaries, day counts and flags.
SELECT *, COALESCE(delivery_delay_days > 0, false) AS is_late_delivery
FROM (
    SELECT o.order_id, o.customer_id, o.order_status, o.order_purchase_timestamp,
           o.order_delivered_customer_date, o.order_estimated_delivery_date,
           c.customer_unique_id, c.customer_city, c.customer_state,
           COALESCE(p.payment_value, 0.0) AS payment_value,
           CAST(COALESCE(p.payment_count, 0) AS BIGINT) AS payment_count,
           p.max_installments, p.payment_types,
           CAST(COALESCE(i.items_sold, 0) AS BIGINT) AS items_sold,
           COALESCE(i.product_revenue, 0.0) AS product_revenue,
           COALESCE(i.freight_revenue, 0.0) AS freight_revenue,
           COALESCE(i.item_total_value, 0.0) AS item_total_value,
           r.avg_review_score,
           CAST(COALESCE(r.review_count, 0) AS BIGINT) AS review_count,
           r.has_review_comment,
           CAST(o.order_purchase_timestamp AS DATE) AS order_purchase_date,
           strftime(o.order_purchase_timestamp, '%Y-%m') AS order_purchase_month,
           CAST(year(o.order_purchase_timestamp) AS BIGINT) AS order_purchase_year,
           COALESCE(o.order_status = 'delivered', false) AS is_delivered,
           CAST(floor((epoch(o.order_delivered_customer_date) - epoch(o.order_purchase_timestamp)) / 86400) AS BIGINT) AS delivery_days,
           CAST(floor((epoch(o.order_estimated_delivery_date) - epoch(o.order_purchase_timestamp)) / 86400) AS BIGINT) AS estimated_delivery_days,
           CAST(floor((epoch(o.order_delivered_customer_date) - epoch(o.order_estimated_delivery_date)) / 86400) AS BIGINT) AS delivery_delay_days,
           o.source_file_name AS order_source_file, o.source_line AS order_source_line,
           c.source_file_name AS customer_source_file, c.source_line AS customer_source_line
    FROM (SELECT * FROM orders_tagged WHERE dq_rule_id IS NULL) o
    LEFT JOIN (SELECT * FROM customers_tagged WHERE dq_rule_id IS NULL) c ON o.customer_id = c.customer_id
    LEFT JOIN payments_by_order p ON o.order_id = p.order_id
    LEFT JOIN items_by_order i ON o.order_id = i.order_id
    LEFT JOIN reviews_by_order r ON o.order_id = r.order_id
)
