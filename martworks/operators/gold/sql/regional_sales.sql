-- Sales per customer state and city.
SELECT *, (roundbankers(((CAST(late_orders AS DOUBLE) / NULLIF(CAST(delivered_orders AS DOUBLE), 0)) * 100) * 100, 0) / 100) AS late_order_rate_pct
FROM (
    SELECT customer_state, customer_city,
           COUNT(DISTINCT order_id) AS total_orders,
       COUNT(*) FILTER (WHERE is_delivered) AS delivered_orders,
       COUNT(DISTINCT customer_unique_id) AS unique_customers,
           CAST(COALESCE(SUM(items_sold), 0) AS BIGINT) AS total_items,
           CAST(COALESCE(SUM(TRY_CAST(round(payment_value * 100) AS BIGINT)), 0) AS DOUBLE) / 100 AS total_payment_value,
           CAST(SUM(TRY_CAST(round(payment_value * 100) AS BIGINT)) AS DOUBLE) / 100 / COUNT(payment_value) AS avg_order_value,
           AVG(avg_review_score) AS avg_review_score,
           CAST(SUM(delivery_days) AS DOUBLE) / COUNT(delivery_days) AS avg_delivery_days,
           COUNT(*) FILTER (WHERE is_late_delivery) AS late_orders
    FROM orders_base
    WHERE customer_state IS NOT NULL AND customer_city IS NOT NULL
    GROUP BY customer_state, customer_city
)
