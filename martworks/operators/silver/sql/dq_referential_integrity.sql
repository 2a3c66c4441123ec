-- Six cross-table key rules on Silver tables: child rows whose key has no parent.
SELECT rule_id, child_table, parent_table, key_column,
       CAST(total_records AS BIGINT) AS total_records, CAST(passed_records AS BIGINT) AS passed_records, CAST(orphan_records AS BIGINT) AS orphan_records
FROM (
SELECT 'DQ-ORD-006' AS rule_id, 'orders' AS child_table, 'customers' AS parent_table, 'customer_id' AS key_column,
       COUNT(*) AS total_records, COUNT(*) - COUNT(*) FILTER (WHERE orphan) AS passed_records, COUNT(*) FILTER (WHERE orphan) AS orphan_records
FROM (
    SELECT c.customer_id IS NULL OR c.customer_id NOT IN (SELECT p.customer_id FROM customers_tagged p WHERE p.dq_rule_id IS NULL AND p.customer_id IS NOT NULL) AS orphan
    FROM orders_tagged c
    WHERE c.dq_rule_id IS NULL
)
UNION ALL
SELECT 'DQ-ITM-006' AS rule_id, 'order_items' AS child_table, 'orders' AS parent_table, 'order_id' AS key_column,
       COUNT(*) AS total_records, COUNT(*) - COUNT(*) FILTER (WHERE orphan) AS passed_records, COUNT(*) FILTER (WHERE orphan) AS orphan_records
FROM (
    SELECT c.order_id IS NULL OR c.order_id NOT IN (SELECT p.order_id FROM orders_tagged p WHERE p.dq_rule_id IS NULL AND p.order_id IS NOT NULL) AS orphan
    FROM order_items_tagged c
    WHERE c.dq_rule_id IS NULL
)
UNION ALL
SELECT 'DQ-ITM-007' AS rule_id, 'order_items' AS child_table, 'products' AS parent_table, 'product_id' AS key_column,
       COUNT(*) AS total_records, COUNT(*) - COUNT(*) FILTER (WHERE orphan) AS passed_records, COUNT(*) FILTER (WHERE orphan) AS orphan_records
FROM (
    SELECT c.product_id IS NULL OR c.product_id NOT IN (SELECT p.product_id FROM products_tagged p WHERE p.dq_rule_id IS NULL AND p.product_id IS NOT NULL) AS orphan
    FROM order_items_tagged c
    WHERE c.dq_rule_id IS NULL
)
UNION ALL
SELECT 'DQ-ITM-008' AS rule_id, 'order_items' AS child_table, 'sellers' AS parent_table, 'seller_id' AS key_column,
       COUNT(*) AS total_records, COUNT(*) - COUNT(*) FILTER (WHERE orphan) AS passed_records, COUNT(*) FILTER (WHERE orphan) AS orphan_records
FROM (
    SELECT c.seller_id IS NULL OR c.seller_id NOT IN (SELECT p.seller_id FROM sellers_tagged p WHERE p.dq_rule_id IS NULL AND p.seller_id IS NOT NULL) AS orphan
    FROM order_items_tagged c
    WHERE c.dq_rule_id IS NULL
)
UNION ALL
SELECT 'DQ-PAY-005' AS rule_id, 'payments' AS child_table, 'orders' AS parent_table, 'order_id' AS key_column,
       COUNT(*) AS total_records, COUNT(*) - COUNT(*) FILTER (WHERE orphan) AS passed_records, COUNT(*) FILTER (WHERE orphan) AS orphan_records
FROM (
    SELECT c.order_id IS NULL OR c.order_id NOT IN (SELECT p.order_id FROM orders_tagged p WHERE p.dq_rule_id IS NULL AND p.order_id IS NOT NULL) AS orphan
    FROM payments_tagged c
    WHERE c.dq_rule_id IS NULL
)
UNION ALL
SELECT 'DQ-REV-004' AS rule_id, 'reviews' AS child_table, 'orders' AS parent_table, 'order_id' AS key_column,
       COUNT(*) AS total_records, COUNT(*) - COUNT(*) FILTER (WHERE orphan) AS passed_records, COUNT(*) FILTER (WHERE orphan) AS orphan_records
FROM (
    SELECT c.order_id IS NULL OR c.order_id NOT IN (SELECT p.order_id FROM orders_tagged p WHERE p.dq_rule_id IS NULL AND p.order_id IS NOT NULL) AS orphan
    FROM reviews_tagged c
    WHERE c.dq_rule_id IS NULL
)
)
