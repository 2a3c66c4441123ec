-- Sales per purchase day.
SELECT order_purchase_date,
       COUNT(DISTINCT order_id) AS total_orders,
       COUNT(*) FILTER (WHERE is_delivered) AS delivered_orders,
       COUNT(DISTINCT customer_unique_id) AS unique_customers,
       CAST(COALESCE(SUM(items_sold), 0) AS BIGINT) AS items_sold,
       CAST(COALESCE(SUM(TRY_CAST(round(product_revenue * 100) AS BIGINT)), 0) AS DOUBLE) / 100 AS product_revenue,
       CAST(COALESCE(SUM(TRY_CAST(round(freight_revenue * 100) AS BIGINT)), 0) AS DOUBLE) / 100 AS freight_revenue,
       CAST(COALESCE(SUM(TRY_CAST(round(payment_value * 100) AS BIGINT)), 0) AS DOUBLE) / 100 AS total_payment_value,
       CAST(SUM(TRY_CAST(round(payment_value * 100) AS BIGINT)) AS DOUBLE) / 100 / COUNT(payment_value) AS avg_order_value
FROM orders_base
GROUP BY order_purchase_date
