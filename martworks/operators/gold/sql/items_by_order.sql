-- Per order: line count, product and freight revenue and their total.
SELECT order_id, items_sold, product_revenue, freight_revenue, product_revenue + freight_revenue AS item_total_value
FROM (
    SELECT order_id,
           COUNT(order_item_id) AS items_sold,
           CAST(COALESCE(SUM(TRY_CAST(round(price * 100) AS BIGINT)), 0) AS DOUBLE) / 100 AS product_revenue,
           CAST(COALESCE(SUM(TRY_CAST(round(freight_value * 100) AS BIGINT)), 0) AS DOUBLE) / 100 AS freight_revenue
    FROM order_items_tagged
    WHERE dq_rule_id IS NULL
    GROUP BY order_id
)
