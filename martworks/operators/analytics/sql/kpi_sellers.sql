-- Seller measures over the seller mart.
SELECT COUNT(DISTINCT seller_id) AS seller_count, CAST(SUM(TRY_CAST(round(product_revenue * 100) AS BIGINT)) AS DOUBLE) / 100 / COUNT(product_revenue) AS average_seller_revenue
FROM seller_performance
