-- Value per person; location is each column's first non-null value in arrival order.
SELECT *, total_orders > 1 AS repeat_customer_flag
FROM (
    SELECT customer_unique_id,
           first(customer_state ORDER BY order_source_file, order_source_line, customer_source_file, customer_source_line) FILTER (WHERE customer_state IS NOT NULL) AS customer_state,
           first(customer_city ORDER BY order_source_file, order_source_line, customer_source_file, customer_source_line) FILTER (WHERE customer_city IS NOT NULL) AS customer_city,
           MIN(order_purchase_date) AS first_order_date,
           MAX(order_purchase_date) AS last_order_date,
           COUNT(DISTINCT order_id) AS total_orders,
           COUNT(*) FILTER (WHERE is_delivered) AS delivered_orders,
           CAST(COALESCE(SUM(items_sold), 0) AS BIGINT) AS total_items,
           CAST(COALESCE(SUM(TRY_CAST(round(payment_value * 100) AS BIGINT)), 0) AS DOUBLE) / 100 AS total_payment_value,
           CAST(SUM(TRY_CAST(round(payment_value * 100) AS BIGINT)) AS DOUBLE) / 100 / COUNT(payment_value) AS avg_order_value,
           AVG(avg_review_score) AS avg_review_score
    FROM orders_base
    WHERE customer_unique_id IS NOT NULL
    GROUP BY customer_unique_id
)
