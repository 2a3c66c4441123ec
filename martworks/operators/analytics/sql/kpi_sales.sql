-- Headline sales measures over the daily mart.
SELECT total_revenue, product_revenue, freight_revenue, total_orders, delivered_orders, total_items_sold,
       (CAST(total_revenue AS DOUBLE) / NULLIF(CAST(total_orders AS DOUBLE), 0)) AS average_order_value,
       (CAST(delivered_orders AS DOUBLE) / NULLIF(CAST(total_orders AS DOUBLE), 0)) AS delivery_completion_rate,
       (CAST(freight_revenue AS DOUBLE) / NULLIF(CAST(product_revenue + freight_revenue AS DOUBLE), 0)) AS freight_share
FROM (
    SELECT CAST(COALESCE(SUM(TRY_CAST(round(total_payment_value * 100) AS BIGINT)), 0) AS DOUBLE) / 100 AS total_revenue,
           CAST(COALESCE(SUM(TRY_CAST(round(product_revenue * 100) AS BIGINT)), 0) AS DOUBLE) / 100 AS product_revenue,
           CAST(COALESCE(SUM(TRY_CAST(round(freight_revenue * 100) AS BIGINT)), 0) AS DOUBLE) / 100 AS freight_revenue,
           CAST(COALESCE(SUM(total_orders), 0) AS BIGINT) AS total_orders,
           CAST(COALESCE(SUM(delivered_orders), 0) AS BIGINT) AS delivered_orders,
           CAST(COALESCE(SUM(items_sold), 0) AS BIGINT) AS total_items_sold
    FROM daily_sales
)
