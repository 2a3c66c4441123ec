-- Delivered orders per customer state and delay bucket.
SELECT *, (roundbankers(((CAST(late_orders AS DOUBLE) / NULLIF(CAST(total_orders AS DOUBLE), 0)) * 100) * 100, 0) / 100) AS late_order_rate_pct
FROM (
    SELECT customer_state, delay_status,
           COUNT(DISTINCT order_id) AS total_orders,
           COUNT(*) FILTER (WHERE is_late_delivery) AS late_orders,
           CAST(SUM(delivery_days) AS DOUBLE) / COUNT(delivery_days) AS avg_delivery_days,
           CAST(SUM(estimated_delivery_days) AS DOUBLE) / COUNT(estimated_delivery_days) AS avg_estimated_delivery_days,
           CAST(SUM(delivery_delay_days) AS DOUBLE) / COUNT(delivery_delay_days) AS avg_delay_days,
           AVG(avg_review_score) AS avg_review_score,
           CAST(COALESCE(SUM(TRY_CAST(round(payment_value * 100) AS BIGINT)), 0) AS DOUBLE) / 100 AS total_payment_value
    FROM (
        SELECT *,
               CASE WHEN delivery_delay_days BETWEEN -9999 AND 0 THEN 'on_time_or_early'
                    WHEN delivery_delay_days BETWEEN 1 AND 3 THEN 'late_1_3_days'
                    WHEN delivery_delay_days BETWEEN 4 AND 7 THEN 'late_4_7_days'
                    WHEN delivery_delay_days BETWEEN 8 AND 10000 THEN 'late_8_plus_days'
               END AS delay_status
        FROM orders_base
        WHERE order_delivered_customer_date IS NOT NULL
    )
    WHERE customer_state IS NOT NULL AND delay_status IS NOT NULL
    GROUP BY customer_state, delay_status
)
