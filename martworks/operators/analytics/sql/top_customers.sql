-- The 50 people with the highest rounded lifetime value.
SELECT customer_unique_id, customer_state, customer_city, first_order_date, last_order_date,
       total_orders, delivered_orders, total_items,
       (CASE WHEN (total_payment_value) < 0 THEN -CAST(floor(-(total_payment_value) * 100 + 0.5) AS BIGINT) ELSE CAST(floor((total_payment_value) * 100 + 0.5) AS BIGINT) END / 100) AS lifetime_value,
       (CASE WHEN (avg_order_value) < 0 THEN -CAST(floor(-(avg_order_value) * 100 + 0.5) AS BIGINT) ELSE CAST(floor((avg_order_value) * 100 + 0.5) AS BIGINT) END / 100) AS avg_order_value,
       (CASE WHEN (avg_review_score) < 0 THEN -CAST(floor(-(avg_review_score) * 100 + 0.5) AS BIGINT) ELSE CAST(floor((avg_review_score) * 100 + 0.5) AS BIGINT) END / 100) AS avg_review_score,
       repeat_customer_flag
FROM customer_lifetime_value
ORDER BY lifetime_value DESC, customer_unique_id ASC
LIMIT 50
