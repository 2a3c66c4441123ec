-- Change over the previous listed month and each month's revenue rank.
SELECT order_purchase_month, total_payment_value, unique_customers, avg_order_value,
       CASE WHEN prev_revenue IS NOT NULL AND prev_revenue <> 0 THEN total_payment_value / prev_revenue - 1 END AS revenue_growth,
       CASE WHEN prev_customers IS NOT NULL AND prev_customers <> 0
            THEN CAST(unique_customers AS DOUBLE) / CAST(prev_customers AS DOUBLE) - 1 END AS customer_growth,
       CASE WHEN prev_aov IS NOT NULL AND prev_aov <> 0 THEN avg_order_value - prev_aov END AS aov_change,
       CAST(rank() OVER (ORDER BY total_payment_value DESC) AS BIGINT) AS revenue_rank
FROM (
    SELECT order_purchase_month, total_payment_value, unique_customers, avg_order_value,
           lag(total_payment_value) OVER (ORDER BY order_purchase_month) AS prev_revenue,
           lag(unique_customers) OVER (ORDER BY order_purchase_month) AS prev_customers,
           lag(avg_order_value) OVER (ORDER BY order_purchase_month) AS prev_aov
    FROM monthly_revenue
)
