-- Dense rank of sellers by total product revenue, compared in whole cents.
SELECT seller_id, product_revenue,
       CAST(dense_rank() OVER (ORDER BY TRY_CAST(round(product_revenue * 100) AS BIGINT) DESC) AS BIGINT) AS revenue_rank
FROM (
    SELECT seller_id, CAST(COALESCE(SUM(TRY_CAST(round(product_revenue * 100) AS BIGINT)), 0) AS DOUBLE) / 100 AS product_revenue
    FROM seller_performance
    GROUP BY seller_id
)
