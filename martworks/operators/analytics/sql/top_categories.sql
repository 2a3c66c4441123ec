-- The 30 English categories with the highest product revenue.
SELECT product_category_name_english,
       COUNT(DISTINCT product_id) AS products,
       CAST(COALESCE(SUM(total_orders), 0) AS BIGINT) AS total_orders,
       CAST(COALESCE(SUM(total_items_sold), 0) AS BIGINT) AS total_items_sold,
       (CASE WHEN (CAST(COALESCE(SUM(TRY_CAST(round(product_revenue * 100) AS BIGINT)), 0) AS DOUBLE) / 100) < 0 THEN -CAST(floor(-(CAST(COALESCE(SUM(TRY_CAST(round(product_revenue * 100) AS BIGINT)), 0) AS DOUBLE) / 100) * 100 + 0.5) AS BIGINT) ELSE CAST(floor((CAST(COALESCE(SUM(TRY_CAST(round(product_revenue * 100) AS BIGINT)), 0) AS DOUBLE) / 100) * 100 + 0.5) AS BIGINT) END / 100) AS product_revenue,
       (CASE WHEN (CAST(COALESCE(SUM(TRY_CAST(round(freight_revenue * 100) AS BIGINT)), 0) AS DOUBLE) / 100) < 0 THEN -CAST(floor(-(CAST(COALESCE(SUM(TRY_CAST(round(freight_revenue * 100) AS BIGINT)), 0) AS DOUBLE) / 100) * 100 + 0.5) AS BIGINT) ELSE CAST(floor((CAST(COALESCE(SUM(TRY_CAST(round(freight_revenue * 100) AS BIGINT)), 0) AS DOUBLE) / 100) * 100 + 0.5) AS BIGINT) END / 100) AS freight_revenue,
       (CASE WHEN (AVG(avg_item_price)) < 0 THEN -CAST(floor(-(AVG(avg_item_price)) * 100 + 0.5) AS BIGINT) ELSE CAST(floor((AVG(avg_item_price)) * 100 + 0.5) AS BIGINT) END / 100) AS avg_item_price
FROM product_performance
GROUP BY product_category_name_english
ORDER BY product_revenue DESC, product_category_name_english ASC
LIMIT 30
