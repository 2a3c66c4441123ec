-- The 50 customer cities with the highest rounded payment total.
SELECT customer_state, customer_city, total_orders, unique_customers,
       (CASE WHEN (total_payment_value) < 0 THEN -CAST(floor(-(total_payment_value) * 100 + 0.5) AS BIGINT) ELSE CAST(floor((total_payment_value) * 100 + 0.5) AS BIGINT) END / 100) AS total_payment_value,
       (CASE WHEN (avg_order_value) < 0 THEN -CAST(floor(-(avg_order_value) * 100 + 0.5) AS BIGINT) ELSE CAST(floor((avg_order_value) * 100 + 0.5) AS BIGINT) END / 100) AS avg_order_value,
       late_order_rate_pct
FROM regional_sales
ORDER BY total_payment_value DESC, customer_state, customer_city
LIMIT 50
