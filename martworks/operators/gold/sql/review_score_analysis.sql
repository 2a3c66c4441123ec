-- Silver reviews per score and comment flag, with their orders' delivery figures.
SELECT *, (roundbankers(((CAST(late_orders AS DOUBLE) / NULLIF(CAST(total_orders AS DOUBLE), 0)) * 100) * 100, 0) / 100) AS late_order_rate_pct
FROM (
    SELECT review_score, has_comment,
           COUNT(*) AS review_count,
           COUNT(DISTINCT order_id) AS total_orders,
           CAST(SUM(TRY_CAST(round(payment_value * 100) AS BIGINT)) AS DOUBLE) / 100 / COUNT(payment_value) AS avg_payment_value,
           CAST(SUM(delivery_days) AS DOUBLE) / COUNT(delivery_days) AS avg_delivery_days,
           CAST(SUM(delivery_delay_days) AS DOUBLE) / COUNT(delivery_delay_days) AS avg_delay_days,
           COUNT(*) FILTER (WHERE is_late_delivery) AS late_orders
    FROM (
        SELECT r.order_id, r.review_score, r.review_comment_message IS NOT NULL AS has_comment,
               o.payment_value, o.delivery_days, o.delivery_delay_days, o.is_late_delivery
        FROM (SELECT * FROM reviews_tagged WHERE dq_rule_id IS NULL) r
        LEFT JOIN orders_base o ON r.order_id = o.order_id
    )
    WHERE review_score IS NOT NULL
    GROUP BY review_score, has_comment
)
