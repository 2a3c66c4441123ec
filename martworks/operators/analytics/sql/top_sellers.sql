-- The 50 sellers with the highest rounded product revenue.
SELECT seller_id, seller_city, seller_state, total_orders, total_items_sold,
       (CASE WHEN (product_revenue) < 0 THEN -CAST(floor(-(product_revenue) * 100 + 0.5) AS BIGINT) ELSE CAST(floor((product_revenue) * 100 + 0.5) AS BIGINT) END / 100) AS product_revenue,
       (CASE WHEN (freight_revenue) < 0 THEN -CAST(floor(-(freight_revenue) * 100 + 0.5) AS BIGINT) ELSE CAST(floor((freight_revenue) * 100 + 0.5) AS BIGINT) END / 100) AS freight_revenue,
       (CASE WHEN (total_value) < 0 THEN -CAST(floor(-(total_value) * 100 + 0.5) AS BIGINT) ELSE CAST(floor((total_value) * 100 + 0.5) AS BIGINT) END / 100) AS total_value,
       (CASE WHEN (avg_item_price) < 0 THEN -CAST(floor(-(avg_item_price) * 100 + 0.5) AS BIGINT) ELSE CAST(floor((avg_item_price) * 100 + 0.5) AS BIGINT) END / 100) AS avg_item_price,
       unique_products, unique_customers
FROM seller_performance
ORDER BY product_revenue DESC, seller_id, seller_city, seller_state
LIMIT 50
