-- Silver payments: the rows of payments_tagged that pass every rule.
SELECT order_id, payment_sequential, payment_type, payment_installments, payment_value
FROM payments_tagged
WHERE dq_rule_id IS NULL
