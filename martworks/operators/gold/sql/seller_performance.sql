-- Sales per seller location; unknown sellers and null locations left out.
SELECT seller_id, seller_city, seller_state,
       COUNT(DISTINCT order_id) AS total_orders,
           COUNT(order_item_id) AS total_items_sold,
           CAST(COALESCE(SUM(TRY_CAST(round(price * 100) AS BIGINT)), 0) AS DOUBLE) / 100 AS product_revenue,
           CAST(COALESCE(SUM(TRY_CAST(round(freight_value * 100) AS BIGINT)), 0) AS DOUBLE) / 100 AS freight_revenue,
           CAST(COALESCE(SUM(TRY_CAST(round(item_total_value * 100) AS BIGINT)), 0) AS DOUBLE) / 100 AS total_value,
           CAST(SUM(TRY_CAST(round(price * 100) AS BIGINT)) AS DOUBLE) / 100 / COUNT(price) AS avg_item_price,
       COUNT(DISTINCT product_id) AS unique_products,
       COUNT(DISTINCT customer_unique_id) AS unique_customers
FROM order_items_enriched
WHERE seller_id IS NOT NULL AND seller_city IS NOT NULL AND seller_state IS NOT NULL
GROUP BY seller_id, seller_city, seller_state
