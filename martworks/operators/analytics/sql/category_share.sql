-- Each English category's share of product revenue and its units sold.
SELECT product_category_name_english, product_revenue, units,
       (CAST(product_revenue AS DOUBLE) / NULLIF(CAST((SELECT CAST(COALESCE(SUM(TRY_CAST(round(product_revenue * 100) AS BIGINT)), 0) AS DOUBLE) / 100 FROM product_performance) AS DOUBLE), 0)) AS revenue_share
FROM (
    SELECT product_category_name_english,
           CAST(COALESCE(SUM(TRY_CAST(round(product_revenue * 100) AS BIGINT)), 0) AS DOUBLE) / 100 AS product_revenue,
           CAST(COALESCE(SUM(total_items_sold), 0) AS BIGINT) AS units
    FROM product_performance
    GROUP BY product_category_name_english
)
