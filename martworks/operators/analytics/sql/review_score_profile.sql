-- The review mart with rounded means.
SELECT review_score, has_comment, review_count, total_orders,
       (CASE WHEN (avg_payment_value) < 0 THEN -CAST(floor(-(avg_payment_value) * 100 + 0.5) AS BIGINT) ELSE CAST(floor((avg_payment_value) * 100 + 0.5) AS BIGINT) END / 100) AS avg_payment_value,
       (CASE WHEN (avg_delivery_days) < 0 THEN -CAST(floor(-(avg_delivery_days) * 100 + 0.5) AS BIGINT) ELSE CAST(floor((avg_delivery_days) * 100 + 0.5) AS BIGINT) END / 100) AS avg_delivery_days,
       (CASE WHEN (avg_delay_days) < 0 THEN -CAST(floor(-(avg_delay_days) * 100 + 0.5) AS BIGINT) ELSE CAST(floor((avg_delay_days) * 100 + 0.5) AS BIGINT) END / 100) AS avg_delay_days,
       late_orders, late_order_rate_pct
FROM review_score_analysis
