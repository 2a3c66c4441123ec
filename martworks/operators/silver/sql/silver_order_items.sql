-- Silver order items: the rows of order_items_tagged that pass every rule.
SELECT order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value
FROM order_items_tagged
WHERE dq_rule_id IS NULL
