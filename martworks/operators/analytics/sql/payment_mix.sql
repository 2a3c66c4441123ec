-- Each payment type's share of total payment value.
SELECT payment_type, total_payment_value,
       (CAST(total_payment_value AS DOUBLE) / NULLIF(CAST((SELECT CAST(COALESCE(SUM(TRY_CAST(round(total_payment_value * 100) AS BIGINT)), 0) AS DOUBLE) / 100 FROM payment_behavior) AS DOUBLE), 0)) AS value_share
FROM (
    SELECT payment_type, CAST(COALESCE(SUM(TRY_CAST(round(total_payment_value * 100) AS BIGINT)), 0) AS DOUBLE) / 100 AS total_payment_value
    FROM payment_behavior
    GROUP BY payment_type
)
