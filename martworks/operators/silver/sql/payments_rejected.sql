-- Quarantined payments with the first failed rule.
SELECT order_id, payment_sequential, payment_type, payment_installments, payment_value,
       dq_failure_reason, dq_rule_id, CAST(localtimestamp AS TIMESTAMP) AS rejection_timestamp
FROM payments_tagged
WHERE dq_rule_id IS NOT NULL
