-- Sales per product and category; null keys kept, a null English name becomes 'unknown'.
SELECT product_id, product_category_name, COALESCE(product_category_name_english, 'unknown') AS product_category_name_english,
       total_orders, total_items_sold, product_revenue, freight_revenue, total_value, avg_item_price, unique_sellers
FROM (
    SELECT product_id, product_category_name, product_category_name_english,
           COUNT(DISTINCT order_id) AS total_orders,
           COUNT(order_item_id) AS total_items_sold,
           CAST(COALESCE(SUM(TRY_CAST(round(price * 100) AS BIGINT)), 0) AS DOUBLE) / 100 AS product_revenue,
           CAST(COALESCE(SUM(TRY_CAST(round(freight_value * 100) AS BIGINT)), 0) AS DOUBLE) / 100 AS freight_revenue,
           CAST(COALESCE(SUM(TRY_CAST(round(item_total_value * 100) AS BIGINT)), 0) AS DOUBLE) / 100 AS total_value,
           CAST(SUM(TRY_CAST(round(price * 100) AS BIGINT)) AS DOUBLE) / 100 / COUNT(price) AS avg_item_price,
           COUNT(DISTINCT seller_id) AS unique_sellers
    FROM order_items_enriched
    GROUP BY product_id, product_category_name, product_category_name_english
)
