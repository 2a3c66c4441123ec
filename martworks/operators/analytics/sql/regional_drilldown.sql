-- State and city matrix with state subtotals and a grand total.
SELECT level, customer_state, customer_city, total_orders, unique_customers, total_payment_value,
       (CAST(total_payment_value AS DOUBLE) / NULLIF(CAST(total_orders AS DOUBLE), 0)) AS avg_order_value,
       (CAST(late AS DOUBLE) / NULLIF(CAST(delivered AS DOUBLE), 0)) AS late_order_rate
FROM (
    SELECT CAST(CASE grouping(customer_state, customer_city) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END AS BIGINT) AS level,
           customer_state, customer_city,
           CAST(COALESCE(SUM(total_orders), 0) AS BIGINT) AS total_orders,
           CAST(COALESCE(SUM(unique_customers), 0) AS BIGINT) AS unique_customers,
           CAST(COALESCE(SUM(TRY_CAST(round(total_payment_value * 100) AS BIGINT)), 0) AS DOUBLE) / 100 AS total_payment_value,
           CAST(COALESCE(SUM(late_orders), 0) AS BIGINT) AS late,
           CAST(COALESCE(SUM(delivered_orders), 0) AS BIGINT) AS delivered
    FROM regional_sales
    GROUP BY ROLLUP (customer_state, customer_city)
)
