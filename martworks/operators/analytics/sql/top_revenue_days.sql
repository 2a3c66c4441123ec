-- The 20 purchase days with the highest rounded revenue, earlier day first on ties.
SELECT order_purchase_date, total_orders, unique_customers,
       (CASE WHEN (total_payment_value) < 0 THEN -CAST(floor(-(total_payment_value) * 100 + 0.5) AS BIGINT) ELSE CAST(floor((total_payment_value) * 100 + 0.5) AS BIGINT) END / 100) AS total_revenue,
       (CASE WHEN (avg_order_value) < 0 THEN -CAST(floor(-(avg_order_value) * 100 + 0.5) AS BIGINT) ELSE CAST(floor((avg_order_value) * 100 + 0.5) AS BIGINT) END / 100) AS avg_order_value
FROM daily_sales
ORDER BY total_revenue DESC, order_purchase_date ASC
LIMIT 20
