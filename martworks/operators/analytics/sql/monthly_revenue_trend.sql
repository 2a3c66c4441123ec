-- Monthly revenue trend with rounded money and means.
SELECT order_purchase_month, total_orders, delivered_orders,
       (CASE WHEN (total_payment_value) < 0 THEN -CAST(floor(-(total_payment_value) * 100 + 0.5) AS BIGINT) ELSE CAST(floor((total_payment_value) * 100 + 0.5) AS BIGINT) END / 100) AS total_revenue,
       (CASE WHEN (product_revenue) < 0 THEN -CAST(floor(-(product_revenue) * 100 + 0.5) AS BIGINT) ELSE CAST(floor((product_revenue) * 100 + 0.5) AS BIGINT) END / 100) AS product_revenue,
       (CASE WHEN (freight_revenue) < 0 THEN -CAST(floor(-(freight_revenue) * 100 + 0.5) AS BIGINT) ELSE CAST(floor((freight_revenue) * 100 + 0.5) AS BIGINT) END / 100) AS freight_revenue,
       (CASE WHEN (avg_order_value) < 0 THEN -CAST(floor(-(avg_order_value) * 100 + 0.5) AS BIGINT) ELSE CAST(floor((avg_order_value) * 100 + 0.5) AS BIGINT) END / 100) AS avg_order_value,
       revenue_per_customer,
       (CASE WHEN (avg_review_score) < 0 THEN -CAST(floor(-(avg_review_score) * 100 + 0.5) AS BIGINT) ELSE CAST(floor((avg_review_score) * 100 + 0.5) AS BIGINT) END / 100) AS avg_review_score
FROM monthly_revenue
