-- Customer measures over the lifetime value mart.
SELECT unique_customers, repeat_customers,
       (CAST(repeat_customers AS DOUBLE) / NULLIF(CAST(unique_customers AS DOUBLE), 0)) AS repeat_customer_rate,
       (CAST((SELECT CAST(COALESCE(SUM(TRY_CAST(round(total_payment_value * 100) AS BIGINT)), 0) AS DOUBLE) / 100 FROM daily_sales) AS DOUBLE) / NULLIF(CAST(unique_customers AS DOUBLE), 0)) AS revenue_per_customer,
       top_customer_clv, median_customer_clv
FROM (
    SELECT COUNT(DISTINCT customer_unique_id) AS unique_customers,
           COUNT(DISTINCT customer_unique_id) FILTER (WHERE repeat_customer_flag) AS repeat_customers,
           MAX(total_payment_value) AS top_customer_clv,
           CAST(quantile_cont(total_payment_value, 0.5) AS DOUBLE) AS median_customer_clv
    FROM customer_lifetime_value
)
