-- The payment mart, rounded.
SELECT payment_type, installment_bucket, payment_records, total_orders,
       (CASE WHEN (total_payment_value) < 0 THEN -CAST(floor(-(total_payment_value) * 100 + 0.5) AS BIGINT) ELSE CAST(floor((total_payment_value) * 100 + 0.5) AS BIGINT) END / 100) AS total_payment_value,
       (CASE WHEN (avg_payment_value) < 0 THEN -CAST(floor(-(avg_payment_value) * 100 + 0.5) AS BIGINT) ELSE CAST(floor((avg_payment_value) * 100 + 0.5) AS BIGINT) END / 100) AS avg_payment_value,
       (CASE WHEN (avg_installments) < 0 THEN -CAST(floor(-(avg_installments) * 100 + 0.5) AS BIGINT) ELSE CAST(floor((avg_installments) * 100 + 0.5) AS BIGINT) END / 100) AS avg_installments,
       (CASE WHEN (avg_review_score) < 0 THEN -CAST(floor(-(avg_review_score) * 100 + 0.5) AS BIGINT) ELSE CAST(floor((avg_review_score) * 100 + 0.5) AS BIGINT) END / 100) AS avg_review_score
FROM payment_behavior
