-- Quarantined sellers with the first failed rule.
SELECT seller_id, seller_zip_code_prefix, seller_city, seller_state,
       dq_failure_reason, dq_rule_id, CAST(localtimestamp AS TIMESTAMP) AS rejection_timestamp
FROM sellers_tagged
WHERE dq_rule_id IS NOT NULL
