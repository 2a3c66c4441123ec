-- Silver customers: the rows of customers_tagged that pass every rule.
SELECT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state
FROM customers_tagged
WHERE dq_rule_id IS NULL
