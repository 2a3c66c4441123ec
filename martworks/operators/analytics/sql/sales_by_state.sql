-- Sales per customer state, with means of the city averages.
SELECT customer_state,
       COUNT(DISTINCT customer_city) AS cities,
       CAST(COALESCE(SUM(total_orders), 0) AS BIGINT) AS total_orders,
       CAST(COALESCE(SUM(delivered_orders), 0) AS BIGINT) AS delivered_orders,
       CAST(COALESCE(SUM(unique_customers), 0) AS BIGINT) AS unique_customers,
       (CASE WHEN (CAST(COALESCE(SUM(TRY_CAST(round(total_payment_value * 100) AS BIGINT)), 0) AS DOUBLE) / 100) < 0 THEN -CAST(floor(-(CAST(COALESCE(SUM(TRY_CAST(round(total_payment_value * 100) AS BIGINT)), 0) AS DOUBLE) / 100) * 100 + 0.5) AS BIGINT) ELSE CAST(floor((CAST(COALESCE(SUM(TRY_CAST(round(total_payment_value * 100) AS BIGINT)), 0) AS DOUBLE) / 100) * 100 + 0.5) AS BIGINT) END / 100) AS total_payment_value,
       (CASE WHEN (AVG(avg_order_value)) < 0 THEN -CAST(floor(-(AVG(avg_order_value)) * 100 + 0.5) AS BIGINT) ELSE CAST(floor((AVG(avg_order_value)) * 100 + 0.5) AS BIGINT) END / 100) AS avg_order_value,
       (CASE WHEN (AVG(avg_review_score)) < 0 THEN -CAST(floor(-(AVG(avg_review_score)) * 100 + 0.5) AS BIGINT) ELSE CAST(floor((AVG(avg_review_score)) * 100 + 0.5) AS BIGINT) END / 100) AS avg_review_score,
       (CASE WHEN (AVG(avg_delivery_days)) < 0 THEN -CAST(floor(-(AVG(avg_delivery_days)) * 100 + 0.5) AS BIGINT) ELSE CAST(floor((AVG(avg_delivery_days)) * 100 + 0.5) AS BIGINT) END / 100) AS avg_delivery_days
FROM regional_sales
GROUP BY customer_state
