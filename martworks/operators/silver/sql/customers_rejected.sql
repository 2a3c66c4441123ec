-- Quarantined customers with the first failed rule.
SELECT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state,
       dq_failure_reason, dq_rule_id, CAST(localtimestamp AS TIMESTAMP) AS rejection_timestamp
FROM customers_tagged
WHERE dq_rule_id IS NOT NULL
