-- The 50 state and delay-bucket segments with the highest late rate, then most orders.
SELECT customer_state, delay_status, total_orders, late_orders, late_order_rate_pct,
       (CASE WHEN (avg_delivery_days) < 0 THEN -CAST(floor(-(avg_delivery_days) * 100 + 0.5) AS BIGINT) ELSE CAST(floor((avg_delivery_days) * 100 + 0.5) AS BIGINT) END / 100) AS avg_delivery_days,
       (CASE WHEN (avg_delay_days) < 0 THEN -CAST(floor(-(avg_delay_days) * 100 + 0.5) AS BIGINT) ELSE CAST(floor((avg_delay_days) * 100 + 0.5) AS BIGINT) END / 100) AS avg_delay_days,
       (CASE WHEN (avg_review_score) < 0 THEN -CAST(floor(-(avg_review_score) * 100 + 0.5) AS BIGINT) ELSE CAST(floor((avg_review_score) * 100 + 0.5) AS BIGINT) END / 100) AS avg_review_score
FROM delivery_delay_analysis
ORDER BY late_order_rate_pct DESC NULLS LAST, total_orders DESC, customer_state, delay_status
LIMIT 50
