-- Payments per payment type.
SELECT payment_type,
       CAST(COALESCE(SUM(total_orders), 0) AS BIGINT) AS total_orders,
       (CASE WHEN (CAST(COALESCE(SUM(TRY_CAST(round(total_payment_value * 100) AS BIGINT)), 0) AS DOUBLE) / 100) < 0 THEN -CAST(floor(-(CAST(COALESCE(SUM(TRY_CAST(round(total_payment_value * 100) AS BIGINT)), 0) AS DOUBLE) / 100) * 100 + 0.5) AS BIGINT) ELSE CAST(floor((CAST(COALESCE(SUM(TRY_CAST(round(total_payment_value * 100) AS BIGINT)), 0) AS DOUBLE) / 100) * 100 + 0.5) AS BIGINT) END / 100) AS total_payment_value,
       (CASE WHEN (AVG(avg_payment_value)) < 0 THEN -CAST(floor(-(AVG(avg_payment_value)) * 100 + 0.5) AS BIGINT) ELSE CAST(floor((AVG(avg_payment_value)) * 100 + 0.5) AS BIGINT) END / 100) AS avg_payment_value
FROM payment_behavior
GROUP BY payment_type
