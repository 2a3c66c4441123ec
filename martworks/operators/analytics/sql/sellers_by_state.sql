-- Seller activity per seller state.
SELECT seller_state,
       COUNT(*) AS sellers,
       CAST(COALESCE(SUM(total_orders), 0) AS BIGINT) AS total_orders,
       (CASE WHEN (CAST(COALESCE(SUM(TRY_CAST(round(product_revenue * 100) AS BIGINT)), 0) AS DOUBLE) / 100) < 0 THEN -CAST(floor(-(CAST(COALESCE(SUM(TRY_CAST(round(product_revenue * 100) AS BIGINT)), 0) AS DOUBLE) / 100) * 100 + 0.5) AS BIGINT) ELSE CAST(floor((CAST(COALESCE(SUM(TRY_CAST(round(product_revenue * 100) AS BIGINT)), 0) AS DOUBLE) / 100) * 100 + 0.5) AS BIGINT) END / 100) AS product_revenue,
       (CASE WHEN (CAST(SUM(total_orders) AS DOUBLE) / COUNT(total_orders)) < 0 THEN -CAST(floor(-(CAST(SUM(total_orders) AS DOUBLE) / COUNT(total_orders)) * 100 + 0.5) AS BIGINT) ELSE CAST(floor((CAST(SUM(total_orders) AS DOUBLE) / COUNT(total_orders)) * 100 + 0.5) AS BIGINT) END / 100) AS avg_orders_per_seller
FROM seller_performance
GROUP BY seller_state
