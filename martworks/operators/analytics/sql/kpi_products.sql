-- Product measures over the product mart.
SELECT COUNT(DISTINCT product_id) AS product_count, AVG(avg_item_price) AS average_product_price
FROM product_performance
