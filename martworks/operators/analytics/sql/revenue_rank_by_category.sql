-- Dense rank of English categories by total product revenue, compared in whole cents.
SELECT product_category_name_english, product_revenue,
       CAST(dense_rank() OVER (ORDER BY TRY_CAST(round(product_revenue * 100) AS BIGINT) DESC) AS BIGINT) AS revenue_rank
FROM (
    SELECT product_category_name_english, CAST(COALESCE(SUM(TRY_CAST(round(product_revenue * 100) AS BIGINT)), 0) AS DOUBLE) / 100 AS product_revenue
    FROM product_performance
    GROUP BY product_category_name_english
)
