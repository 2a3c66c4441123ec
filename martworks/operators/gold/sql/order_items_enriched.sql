-- Item grain: each Silver item with its order, customer, product dimension and seller.
SELECT i.order_id, i.order_item_id, i.product_id, i.seller_id, i.price, i.freight_value,
       i.price + i.freight_value AS item_total_value,
       o.order_status,
       CAST(o.order_purchase_timestamp AS DATE) AS order_purchase_date,
       strftime(o.order_purchase_timestamp, '%Y-%m') AS order_purchase_month,
       c.customer_unique_id, c.customer_state,
       pd.product_category_name, pd.product_category_name_english,
       s.seller_city, s.seller_state
FROM (SELECT * FROM order_items_tagged WHERE dq_rule_id IS NULL) i
LEFT JOIN (SELECT * FROM orders_tagged WHERE dq_rule_id IS NULL) o ON i.order_id = o.order_id
LEFT JOIN (SELECT * FROM customers_tagged WHERE dq_rule_id IS NULL) c ON o.customer_id = c.customer_id
LEFT JOIN product_dim pd ON i.product_id = pd.product_id
LEFT JOIN (SELECT * FROM sellers_tagged WHERE dq_rule_id IS NULL) s ON i.seller_id = s.seller_id
