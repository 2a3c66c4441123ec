-- One row per quality rule: rows seen, passed and failed, pass rate and status.
SELECT table_name, rule_id, rule_description,
       CAST(total_records AS BIGINT) AS total_records,
       CAST(passed_records AS BIGINT) AS passed_records,
       CAST(failed_records AS BIGINT) AS failed_records,
       pass_rate_pct,
       CASE WHEN pass_rate_pct >= 99 THEN 'PASS' WHEN pass_rate_pct >= 95 THEN 'WARN' ELSE 'FAIL' END AS status,
       CAST(localtimestamp AS TIMESTAMP) AS execution_timestamp
FROM (
    SELECT *, CASE WHEN total_records > 0 THEN (roundbankers(((CAST(passed_records AS DOUBLE) / total_records) * 100) * 100, 0) / 100) ELSE 0.0 END AS pass_rate_pct
    FROM (
SELECT 'customers' AS table_name, 'DQ-CUST-001' AS rule_id, 'customer_id must not be null' AS rule_description,
       n AS total_records, n - f0 AS passed_records, f0 AS failed_records
FROM (SELECT COUNT(*) AS n, COUNT(*) FILTER (WHERE dq_rule_id = 'DQ-CUST-001') AS f0, COUNT(*) FILTER (WHERE dq_rule_id = 'DQ-CUST-002') AS f1, COUNT(*) FILTER (WHERE dq_rule_id = 'DQ-CUST-003') AS f2 FROM customers_tagged)
UNION ALL
SELECT 'customers' AS table_name, 'DQ-CUST-002' AS rule_id, 'customer_unique_id must not be null' AS rule_description,
       n - f0 AS total_records, n - f0 - f1 AS passed_records, f1 AS failed_records
FROM (SELECT COUNT(*) AS n, COUNT(*) FILTER (WHERE dq_rule_id = 'DQ-CUST-001') AS f0, COUNT(*) FILTER (WHERE dq_rule_id = 'DQ-CUST-002') AS f1, COUNT(*) FILTER (WHERE dq_rule_id = 'DQ-CUST-003') AS f2 FROM customers_tagged)
UNION ALL
SELECT 'customers' AS table_name, 'DQ-CUST-003' AS rule_id, 'customer_state must be a valid Brazilian state code' AS rule_description,
       n - f0 - f1 AS total_records, n - f0 - f1 - f2 AS passed_records, f2 AS failed_records
FROM (SELECT COUNT(*) AS n, COUNT(*) FILTER (WHERE dq_rule_id = 'DQ-CUST-001') AS f0, COUNT(*) FILTER (WHERE dq_rule_id = 'DQ-CUST-002') AS f1, COUNT(*) FILTER (WHERE dq_rule_id = 'DQ-CUST-003') AS f2 FROM customers_tagged)
UNION ALL
SELECT 'orders' AS table_name, 'DQ-ORD-001' AS rule_id, 'order_id must not be null' AS rule_description,
       n AS total_records, n - f0 AS passed_records, f0 AS failed_records
FROM (SELECT COUNT(*) AS n, COUNT(*) FILTER (WHERE dq_rule_id = 'DQ-ORD-001') AS f0, COUNT(*) FILTER (WHERE dq_rule_id = 'DQ-ORD-002') AS f1, COUNT(*) FILTER (WHERE dq_rule_id = 'DQ-ORD-003') AS f2, COUNT(*) FILTER (WHERE dq_rule_id = 'DQ-ORD-004') AS f3, COUNT(*) FILTER (WHERE dq_rule_id = 'DQ-ORD-005') AS f4 FROM orders_tagged)
UNION ALL
SELECT 'orders' AS table_name, 'DQ-ORD-002' AS rule_id, 'customer_id must not be null' AS rule_description,
       n - f0 AS total_records, n - f0 - f1 AS passed_records, f1 AS failed_records
FROM (SELECT COUNT(*) AS n, COUNT(*) FILTER (WHERE dq_rule_id = 'DQ-ORD-001') AS f0, COUNT(*) FILTER (WHERE dq_rule_id = 'DQ-ORD-002') AS f1, COUNT(*) FILTER (WHERE dq_rule_id = 'DQ-ORD-003') AS f2, COUNT(*) FILTER (WHERE dq_rule_id = 'DQ-ORD-004') AS f3, COUNT(*) FILTER (WHERE dq_rule_id = 'DQ-ORD-005') AS f4 FROM orders_tagged)
UNION ALL
SELECT 'orders' AS table_name, 'DQ-ORD-003' AS rule_id, 'order_status must be a known value' AS rule_description,
       n - f0 - f1 AS total_records, n - f0 - f1 - f2 AS passed_records, f2 AS failed_records
FROM (SELECT COUNT(*) AS n, COUNT(*) FILTER (WHERE dq_rule_id = 'DQ-ORD-001') AS f0, COUNT(*) FILTER (WHERE dq_rule_id = 'DQ-ORD-002') AS f1, COUNT(*) FILTER (WHERE dq_rule_id = 'DQ-ORD-003') AS f2, COUNT(*) FILTER (WHERE dq_rule_id = 'DQ-ORD-004') AS f3, COUNT(*) FILTER (WHERE dq_rule_id = 'DQ-ORD-005') AS f4 FROM orders_tagged)
UNION ALL
SELECT 'orders' AS table_name, 'DQ-ORD-004' AS rule_id, 'order_purchase_timestamp must not be null' AS rule_description,
       n - f0 - f1 - f2 AS total_records, n - f0 - f1 - f2 - f3 AS passed_records, f3 AS failed_records
FROM (SELECT COUNT(*) AS n, COUNT(*) FILTER (WHERE dq_rule_id = 'DQ-ORD-001') AS f0, COUNT(*) FILTER (WHERE dq_rule_id = 'DQ-ORD-002') AS f1, COUNT(*) FILTER (WHERE dq_rule_id = 'DQ-ORD-003') AS f2, COUNT(*) FILTER (WHERE dq_rule_id = 'DQ-ORD-004') AS f3, COUNT(*) FILTER (WHERE dq_rule_id = 'DQ-ORD-005') AS f4 FROM orders_tagged)
UNION ALL
SELECT 'orders' AS table_name, 'DQ-ORD-005' AS rule_id, 'delivered date must be >= purchase date' AS rule_description,
       n - f0 - f1 - f2 - f3 AS total_records, n - f0 - f1 - f2 - f3 - f4 AS passed_records, f4 AS failed_records
FROM (SELECT COUNT(*) AS n, COUNT(*) FILTER (WHERE dq_rule_id = 'DQ-ORD-001') AS f0, COUNT(*) FILTER (WHERE dq_rule_id = 'DQ-ORD-002') AS f1, COUNT(*) FILTER (WHERE dq_rule_id = 'DQ-ORD-003') AS f2, COUNT(*) FILTER (WHERE dq_rule_id = 'DQ-ORD-004') AS f3, COUNT(*) FILTER (WHERE dq_rule_id = 'DQ-ORD-005') AS f4 FROM orders_tagged)
UNION ALL
SELECT 'order_items' AS table_name, 'DQ-ITM-001' AS rule_id, 'order_id must not be null' AS rule_description,
       n AS total_records, n - f0 AS passed_records, f0 AS failed_records
FROM (SELECT COUNT(*) AS n, COUNT(*) FILTER (WHERE dq_rule_id = 'DQ-ITM-001') AS f0, COUNT(*) FILTER (WHERE dq_rule_id = 'DQ-ITM-002') AS f1, COUNT(*) FILTER (WHERE dq_rule_id = 'DQ-ITM-003') AS f2, COUNT(*) FILTER (WHERE dq_rule_id = 'DQ-ITM-004') AS f3, COUNT(*) FILTER (WHERE dq_rule_id = 'DQ-ITM-005') AS f4 FROM order_items_tagged)
UNION ALL
SELECT 'order_items' AS table_name, 'DQ-ITM-002' AS rule_id, 'product_id must not be null' AS rule_description,
       n - f0 AS total_records, n - f0 - f1 AS passed_records, f1 AS failed_records
FROM (SELECT COUNT(*) AS n, COUNT(*) FILTER (WHERE dq_rule_id = 'DQ-ITM-001') AS f0, COUNT(*) FILTER (WHERE dq_rule_id = 'DQ-ITM-002') AS f1, COUNT(*) FILTER (WHERE dq_rule_id = 'DQ-ITM-003') AS f2, COUNT(*) FILTER (WHERE dq_rule_id = 'DQ-ITM-004') AS f3, COUNT(*) FILTER (WHERE dq_rule_id = 'DQ-ITM-005') AS f4 FROM order_items_tagged)
UNION ALL
SELECT 'order_items' AS table_name, 'DQ-ITM-003' AS rule_id, 'seller_id must not be null' AS rule_description,
       n - f0 - f1 AS total_records, n - f0 - f1 - f2 AS passed_records, f2 AS failed_records
FROM (SELECT COUNT(*) AS n, COUNT(*) FILTER (WHERE dq_rule_id = 'DQ-ITM-001') AS f0, COUNT(*) FILTER (WHERE dq_rule_id = 'DQ-ITM-002') AS f1, COUNT(*) FILTER (WHERE dq_rule_id = 'DQ-ITM-003') AS f2, COUNT(*) FILTER (WHERE dq_rule_id = 'DQ-ITM-004') AS f3, COUNT(*) FILTER (WHERE dq_rule_id = 'DQ-ITM-005') AS f4 FROM order_items_tagged)
UNION ALL
SELECT 'order_items' AS table_name, 'DQ-ITM-004' AS rule_id, 'price must be >= 0' AS rule_description,
       n - f0 - f1 - f2 AS total_records, n - f0 - f1 - f2 - f3 AS passed_records, f3 AS failed_records
FROM (SELECT COUNT(*) AS n, COUNT(*) FILTER (WHERE dq_rule_id = 'DQ-ITM-001') AS f0, COUNT(*) FILTER (WHERE dq_rule_id = 'DQ-ITM-002') AS f1, COUNT(*) FILTER (WHERE dq_rule_id = 'DQ-ITM-003') AS f2, COUNT(*) FILTER (WHERE dq_rule_id = 'DQ-ITM-004') AS f3, COUNT(*) FILTER (WHERE dq_rule_id = 'DQ-ITM-005') AS f4 FROM order_items_tagged)
UNION ALL
SELECT 'order_items' AS table_name, 'DQ-ITM-005' AS rule_id, 'freight_value must be >= 0' AS rule_description,
       n - f0 - f1 - f2 - f3 AS total_records, n - f0 - f1 - f2 - f3 - f4 AS passed_records, f4 AS failed_records
FROM (SELECT COUNT(*) AS n, COUNT(*) FILTER (WHERE dq_rule_id = 'DQ-ITM-001') AS f0, COUNT(*) FILTER (WHERE dq_rule_id = 'DQ-ITM-002') AS f1, COUNT(*) FILTER (WHERE dq_rule_id = 'DQ-ITM-003') AS f2, COUNT(*) FILTER (WHERE dq_rule_id = 'DQ-ITM-004') AS f3, COUNT(*) FILTER (WHERE dq_rule_id = 'DQ-ITM-005') AS f4 FROM order_items_tagged)
UNION ALL
SELECT 'products' AS table_name, 'DQ-PRD-001' AS rule_id, 'product_id must not be null' AS rule_description,
       n AS total_records, n - f0 AS passed_records, f0 AS failed_records
FROM (SELECT COUNT(*) AS n, COUNT(*) FILTER (WHERE dq_rule_id = 'DQ-PRD-001') AS f0, COUNT(*) FILTER (WHERE dq_rule_id = 'DQ-PRD-002') AS f1 FROM products_tagged)
UNION ALL
SELECT 'products' AS table_name, 'DQ-PRD-002' AS rule_id, 'product_weight_g must be > 0 if present' AS rule_description,
       n - f0 AS total_records, n - f0 - f1 AS passed_records, f1 AS failed_records
FROM (SELECT COUNT(*) AS n, COUNT(*) FILTER (WHERE dq_rule_id = 'DQ-PRD-001') AS f0, COUNT(*) FILTER (WHERE dq_rule_id = 'DQ-PRD-002') AS f1 FROM products_tagged)
UNION ALL
SELECT 'sellers' AS table_name, 'DQ-SEL-001' AS rule_id, 'seller_id must not be null' AS rule_description,
       n AS total_records, n - f0 AS passed_records, f0 AS failed_records
FROM (SELECT COUNT(*) AS n, COUNT(*) FILTER (WHERE dq_rule_id = 'DQ-SEL-001') AS f0 FROM sellers_tagged)
UNION ALL
SELECT 'payments' AS table_name, 'DQ-PAY-001' AS rule_id, 'order_id must not be null' AS rule_description,
       n AS total_records, n - f0 AS passed_records, f0 AS failed_records
FROM (SELECT COUNT(*) AS n, COUNT(*) FILTER (WHERE dq_rule_id = 'DQ-PAY-001') AS f0, COUNT(*) FILTER (WHERE dq_rule_id = 'DQ-PAY-002') AS f1, COUNT(*) FILTER (WHERE dq_rule_id = 'DQ-PAY-003') AS f2, COUNT(*) FILTER (WHERE dq_rule_id = 'DQ-PAY-004') AS f3 FROM payments_tagged)
UNION ALL
SELECT 'payments' AS table_name, 'DQ-PAY-002' AS rule_id, 'payment_value must be >= 0' AS rule_description,
       n - f0 AS total_records, n - f0 - f1 AS passed_records, f1 AS failed_records
FROM (SELECT COUNT(*) AS n, COUNT(*) FILTER (WHERE dq_rule_id = 'DQ-PAY-001') AS f0, COUNT(*) FILTER (WHERE dq_rule_id = 'DQ-PAY-002') AS f1, COUNT(*) FILTER (WHERE dq_rule_id = 'DQ-PAY-003') AS f2, COUNT(*) FILTER (WHERE dq_rule_id = 'DQ-PAY-004') AS f3 FROM payments_tagged)
UNION ALL
SELECT 'payments' AS table_name, 'DQ-PAY-003' AS rule_id, 'payment_installments must be >= 1' AS rule_description,
       n - f0 - f1 AS total_records, n - f0 - f1 - f2 AS passed_records, f2 AS failed_records
FROM (SELECT COUNT(*) AS n, COUNT(*) FILTER (WHERE dq_rule_id = 'DQ-PAY-001') AS f0, COUNT(*) FILTER (WHERE dq_rule_id = 'DQ-PAY-002') AS f1, COUNT(*) FILTER (WHERE dq_rule_id = 'DQ-PAY-003') AS f2, COUNT(*) FILTER (WHERE dq_rule_id = 'DQ-PAY-004') AS f3 FROM payments_tagged)
UNION ALL
SELECT 'payments' AS table_name, 'DQ-PAY-004' AS rule_id, 'payment_type must be a known value' AS rule_description,
       n - f0 - f1 - f2 AS total_records, n - f0 - f1 - f2 - f3 AS passed_records, f3 AS failed_records
FROM (SELECT COUNT(*) AS n, COUNT(*) FILTER (WHERE dq_rule_id = 'DQ-PAY-001') AS f0, COUNT(*) FILTER (WHERE dq_rule_id = 'DQ-PAY-002') AS f1, COUNT(*) FILTER (WHERE dq_rule_id = 'DQ-PAY-003') AS f2, COUNT(*) FILTER (WHERE dq_rule_id = 'DQ-PAY-004') AS f3 FROM payments_tagged)
UNION ALL
SELECT 'reviews' AS table_name, 'DQ-REV-001' AS rule_id, 'review_id must not be null' AS rule_description,
       n AS total_records, n - f0 AS passed_records, f0 AS failed_records
FROM (SELECT COUNT(*) AS n, COUNT(*) FILTER (WHERE dq_rule_id = 'DQ-REV-001') AS f0, COUNT(*) FILTER (WHERE dq_rule_id = 'DQ-REV-002') AS f1, COUNT(*) FILTER (WHERE dq_rule_id = 'DQ-REV-003') AS f2 FROM reviews_tagged)
UNION ALL
SELECT 'reviews' AS table_name, 'DQ-REV-002' AS rule_id, 'order_id must not be null' AS rule_description,
       n - f0 AS total_records, n - f0 - f1 AS passed_records, f1 AS failed_records
FROM (SELECT COUNT(*) AS n, COUNT(*) FILTER (WHERE dq_rule_id = 'DQ-REV-001') AS f0, COUNT(*) FILTER (WHERE dq_rule_id = 'DQ-REV-002') AS f1, COUNT(*) FILTER (WHERE dq_rule_id = 'DQ-REV-003') AS f2 FROM reviews_tagged)
UNION ALL
SELECT 'reviews' AS table_name, 'DQ-REV-003' AS rule_id, 'review_score must be between 1 and 5' AS rule_description,
       n - f0 - f1 AS total_records, n - f0 - f1 - f2 AS passed_records, f2 AS failed_records
FROM (SELECT COUNT(*) AS n, COUNT(*) FILTER (WHERE dq_rule_id = 'DQ-REV-001') AS f0, COUNT(*) FILTER (WHERE dq_rule_id = 'DQ-REV-002') AS f1, COUNT(*) FILTER (WHERE dq_rule_id = 'DQ-REV-003') AS f2 FROM reviews_tagged)
UNION ALL
SELECT 'geolocation' AS table_name, 'DQ-GEO-001' AS rule_id, 'geolocation_zip_code_prefix deduplication' AS rule_description,
       COUNT(*) AS total_records, COUNT(*) AS passed_records, 0 AS failed_records
FROM geolocation_clean
UNION ALL
SELECT 'product_category_translation' AS table_name, 'DQ-CAT-001' AS rule_id, 'All records valid' AS rule_description,
       COUNT(*) AS total_records, COUNT(*) AS passed_records, 0 AS failed_records
FROM category_translation_clean
    )
)
