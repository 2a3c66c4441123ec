-- The 50 products with the highest rounded product revenue.
SELECT product_id, product_category_name_english, total_orders, total_items_sold, unique_sellers,
       product_revenue, avg_item_price
FROM (
    SELECT product_id, product_category_name, product_category_name_english, total_orders, total_items_sold,
           unique_sellers, (CASE WHEN (product_revenue) < 0 THEN -CAST(floor(-(product_revenue) * 100 + 0.5) AS BIGINT) ELSE CAST(floor((product_revenue) * 100 + 0.5) AS BIGINT) END / 100) AS product_revenue, (CASE WHEN (avg_item_price) < 0 THEN -CAST(floor(-(avg_item_price) * 100 + 0.5) AS BIGINT) ELSE CAST(floor((avg_item_price) * 100 + 0.5) AS BIGINT) END / 100) AS avg_item_price
    FROM product_performance
    ORDER BY product_revenue DESC, product_id ASC NULLS FIRST, product_category_name ASC NULLS FIRST,
             product_category_name_english ASC NULLS FIRST
    LIMIT 50
)
