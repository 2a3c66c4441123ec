-- Silver sellers: the rows of sellers_tagged that pass every rule.
SELECT seller_id, seller_zip_code_prefix, seller_city, seller_state
FROM sellers_tagged
WHERE dq_rule_id IS NULL
