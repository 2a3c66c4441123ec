-- Dense rank of customer states by total payment value, compared in whole cents.
SELECT customer_state, total_payment_value,
       CAST(dense_rank() OVER (ORDER BY TRY_CAST(round(total_payment_value * 100) AS BIGINT) DESC) AS BIGINT) AS revenue_rank
FROM (
    SELECT customer_state, CAST(COALESCE(SUM(TRY_CAST(round(total_payment_value * 100) AS BIGINT)), 0) AS DOUBLE) / 100 AS total_payment_value
    FROM regional_sales
    GROUP BY customer_state
)
