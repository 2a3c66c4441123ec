-- Customer value per state (a null state is its own group).
SELECT customer_state,
       COUNT(*) AS customers,
       COUNT(*) FILTER (WHERE repeat_customer_flag) AS repeat_customers,
       (CASE WHEN (CAST(COALESCE(SUM(TRY_CAST(round(total_payment_value * 100) AS BIGINT)), 0) AS DOUBLE) / 100) < 0 THEN -CAST(floor(-(CAST(COALESCE(SUM(TRY_CAST(round(total_payment_value * 100) AS BIGINT)), 0) AS DOUBLE) / 100) * 100 + 0.5) AS BIGINT) ELSE CAST(floor((CAST(COALESCE(SUM(TRY_CAST(round(total_payment_value * 100) AS BIGINT)), 0) AS DOUBLE) / 100) * 100 + 0.5) AS BIGINT) END / 100) AS total_lifetime_value,
       (CASE WHEN (CAST(SUM(TRY_CAST(round(total_payment_value * 100) AS BIGINT)) AS DOUBLE) / 100 / COUNT(total_payment_value)) < 0 THEN -CAST(floor(-(CAST(SUM(TRY_CAST(round(total_payment_value * 100) AS BIGINT)) AS DOUBLE) / 100 / COUNT(total_payment_value)) * 100 + 0.5) AS BIGINT) ELSE CAST(floor((CAST(SUM(TRY_CAST(round(total_payment_value * 100) AS BIGINT)) AS DOUBLE) / 100 / COUNT(total_payment_value)) * 100 + 0.5) AS BIGINT) END / 100) AS avg_lifetime_value,
       (CASE WHEN (CAST(SUM(total_orders) AS DOUBLE) / COUNT(total_orders)) < 0 THEN -CAST(floor(-(CAST(SUM(total_orders) AS DOUBLE) / COUNT(total_orders)) * 100 + 0.5) AS BIGINT) ELSE CAST(floor((CAST(SUM(total_orders) AS DOUBLE) / COUNT(total_orders)) * 100 + 0.5) AS BIGINT) END / 100) AS avg_orders_per_customer
FROM customer_lifetime_value
GROUP BY customer_state
