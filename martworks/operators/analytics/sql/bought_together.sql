SELECT a.product_id AS product_a, b.product_id AS product_b, count(DISTINCT a.order_id) AS orders_together,
       any_value(x.n) AS orders_a, any_value(y.n) AS orders_b,
       count(DISTINCT a.order_id) * 1.0::DOUBLE * (SELECT count(DISTINCT order_id) FROM silver_order_items)
           / (any_value(x.n) * any_value(y.n)) AS lift
FROM silver_order_items a
JOIN silver_order_items b ON a.order_id = b.order_id AND a.product_id < b.product_id
JOIN (SELECT product_id, count(DISTINCT order_id) AS n FROM silver_order_items GROUP BY 1) x ON x.product_id = a.product_id
JOIN (SELECT product_id, count(DISTINCT order_id) AS n FROM silver_order_items GROUP BY 1) y ON y.product_id = b.product_id
GROUP BY 1, 2
