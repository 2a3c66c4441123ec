-- Delivery measures over the regional mart.
SELECT late_orders, delivered_orders,
       (CAST(late_orders AS DOUBLE) / NULLIF(CAST(delivered_orders AS DOUBLE), 0)) AS late_delivery_rate,
       average_delivery_days
FROM (
    SELECT CAST(COALESCE(SUM(late_orders), 0) AS BIGINT) AS late_orders,
           CAST(COALESCE(SUM(delivered_orders), 0) AS BIGINT) AS delivered_orders,
           AVG(avg_delivery_days) AS average_delivery_days
    FROM regional_sales
)
