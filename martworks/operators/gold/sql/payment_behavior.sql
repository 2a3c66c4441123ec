-- Silver payment rows per payment type and installment bucket.
SELECT payment_type, installment_bucket,
       COUNT(*) AS payment_records,
       COUNT(DISTINCT order_id) AS total_orders,
       CAST(COALESCE(SUM(TRY_CAST(round(payment_value * 100) AS BIGINT)), 0) AS DOUBLE) / 100 AS total_payment_value,
       CAST(SUM(TRY_CAST(round(payment_value * 100) AS BIGINT)) AS DOUBLE) / 100 / COUNT(payment_value) AS avg_payment_value,
       CAST(SUM(payment_installments) AS DOUBLE) / COUNT(payment_installments) AS avg_installments,
       AVG(avg_review_score) AS avg_review_score
FROM (
    SELECT p.order_id, p.payment_type, p.payment_installments, p.payment_value, o.avg_review_score,
           CASE WHEN p.payment_installments BETWEEN 1 AND 1 THEN '1'
                WHEN p.payment_installments BETWEEN 2 AND 3 THEN '2-3'
                WHEN p.payment_installments BETWEEN 4 AND 6 THEN '4-6'
                WHEN p.payment_installments BETWEEN 7 AND 12 THEN '7-12'
                WHEN p.payment_installments BETWEEN 13 AND 10000 THEN '13+'
           END AS installment_bucket
    FROM (SELECT * FROM payments_tagged WHERE dq_rule_id IS NULL) p
    LEFT JOIN orders_base o ON p.order_id = o.order_id
)
WHERE payment_type IS NOT NULL AND installment_bucket IS NOT NULL
GROUP BY payment_type, installment_bucket
