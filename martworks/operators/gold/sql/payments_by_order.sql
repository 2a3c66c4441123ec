-- Per order: total paid, payment count, most installments and the sorted distinct payment types.
SELECT order_id,
       CAST(COALESCE(SUM(TRY_CAST(round(payment_value * 100) AS BIGINT)), 0) AS DOUBLE) / 100 AS payment_value,
       COUNT(payment_sequential) AS payment_count,
       MAX(payment_installments) AS max_installments,
       COALESCE(array_to_string(list_sort(list_distinct(list(payment_type))), ', '), '') AS payment_types
FROM payments_tagged
WHERE dq_rule_id IS NULL
GROUP BY order_id
