-- Per customer state: orders, revenue, mean review score and late rate.
SELECT customer_state,
       CAST(COALESCE(SUM(total_orders), 0) AS BIGINT) AS total_orders,
       CAST(COALESCE(SUM(TRY_CAST(round(total_payment_value * 100) AS BIGINT)), 0) AS DOUBLE) / 100 AS total_payment_value,
       AVG(avg_review_score) AS avg_review_score,
       (CAST(SUM(late_orders) AS DOUBLE) / NULLIF(CAST(SUM(delivered_orders) AS DOUBLE), 0)) AS late_delivery_rate
FROM regional_sales
GROUP BY customer_state
