-- Every report measure under the example slicers: purchase year 2018 and states SP, RJ, MG.
SELECT 'total_revenue' AS measure, 'daily_sales' AS mart, CAST(total_revenue AS DOUBLE) AS value FROM (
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
    FROM (SELECT * FROM daily_sales WHERE order_purchase_date BETWEEN DATE '2018-01-01' AND DATE '2018-12-31') AS daily_sales_sliced
)
)
UNION ALL
SELECT 'product_revenue' AS measure, 'daily_sales' AS mart, CAST(product_revenue AS DOUBLE) AS value FROM (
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
    FROM (SELECT * FROM daily_sales WHERE order_purchase_date BETWEEN DATE '2018-01-01' AND DATE '2018-12-31') AS daily_sales_sliced
)
)
UNION ALL
SELECT 'freight_revenue' AS measure, 'daily_sales' AS mart, CAST(freight_revenue AS DOUBLE) AS value FROM (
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
    FROM (SELECT * FROM daily_sales WHERE order_purchase_date BETWEEN DATE '2018-01-01' AND DATE '2018-12-31') AS daily_sales_sliced
)
)
UNION ALL
SELECT 'total_orders' AS measure, 'daily_sales' AS mart, CAST(total_orders AS DOUBLE) AS value FROM (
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
    FROM (SELECT * FROM daily_sales WHERE order_purchase_date BETWEEN DATE '2018-01-01' AND DATE '2018-12-31') AS daily_sales_sliced
)
)
UNION ALL
SELECT 'delivered_orders' AS measure, 'daily_sales' AS mart, CAST(delivered_orders AS DOUBLE) AS value FROM (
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
    FROM (SELECT * FROM daily_sales WHERE order_purchase_date BETWEEN DATE '2018-01-01' AND DATE '2018-12-31') AS daily_sales_sliced
)
)
UNION ALL
SELECT 'total_items_sold' AS measure, 'daily_sales' AS mart, CAST(total_items_sold AS DOUBLE) AS value FROM (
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
    FROM (SELECT * FROM daily_sales WHERE order_purchase_date BETWEEN DATE '2018-01-01' AND DATE '2018-12-31') AS daily_sales_sliced
)
)
UNION ALL
SELECT 'average_order_value' AS measure, 'daily_sales' AS mart, CAST(average_order_value AS DOUBLE) AS value FROM (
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
    FROM (SELECT * FROM daily_sales WHERE order_purchase_date BETWEEN DATE '2018-01-01' AND DATE '2018-12-31') AS daily_sales_sliced
)
)
UNION ALL
SELECT 'delivery_completion_rate' AS measure, 'daily_sales' AS mart, CAST(delivery_completion_rate AS DOUBLE) AS value FROM (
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
    FROM (SELECT * FROM daily_sales WHERE order_purchase_date BETWEEN DATE '2018-01-01' AND DATE '2018-12-31') AS daily_sales_sliced
)
)
UNION ALL
SELECT 'freight_share' AS measure, 'daily_sales' AS mart, CAST(freight_share AS DOUBLE) AS value FROM (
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
    FROM (SELECT * FROM daily_sales WHERE order_purchase_date BETWEEN DATE '2018-01-01' AND DATE '2018-12-31') AS daily_sales_sliced
)
)
UNION ALL
SELECT 'unique_customers' AS measure, 'customer_lifetime_value' AS mart, CAST(unique_customers AS DOUBLE) AS value FROM (
SELECT unique_customers, repeat_customers,
       (CAST(repeat_customers AS DOUBLE) / NULLIF(CAST(unique_customers AS DOUBLE), 0)) AS repeat_customer_rate,
       (CAST((SELECT CAST(COALESCE(SUM(TRY_CAST(round(total_payment_value * 100) AS BIGINT)), 0) AS DOUBLE) / 100 FROM (SELECT * FROM daily_sales WHERE order_purchase_date BETWEEN DATE '2018-01-01' AND DATE '2018-12-31') AS daily_sales_sliced) AS DOUBLE) / NULLIF(CAST(unique_customers AS DOUBLE), 0)) AS revenue_per_customer,
       top_customer_clv, median_customer_clv
FROM (
    SELECT COUNT(DISTINCT customer_unique_id) AS unique_customers,
           COUNT(DISTINCT customer_unique_id) FILTER (WHERE repeat_customer_flag) AS repeat_customers,
           MAX(total_payment_value) AS top_customer_clv,
           CAST(quantile_cont(total_payment_value, 0.5) AS DOUBLE) AS median_customer_clv
    FROM (SELECT * FROM customer_lifetime_value WHERE customer_state IN ('SP', 'RJ', 'MG')) AS customer_lifetime_value_sliced
)
)
UNION ALL
SELECT 'repeat_customers' AS measure, 'customer_lifetime_value' AS mart, CAST(repeat_customers AS DOUBLE) AS value FROM (
SELECT unique_customers, repeat_customers,
       (CAST(repeat_customers AS DOUBLE) / NULLIF(CAST(unique_customers AS DOUBLE), 0)) AS repeat_customer_rate,
       (CAST((SELECT CAST(COALESCE(SUM(TRY_CAST(round(total_payment_value * 100) AS BIGINT)), 0) AS DOUBLE) / 100 FROM (SELECT * FROM daily_sales WHERE order_purchase_date BETWEEN DATE '2018-01-01' AND DATE '2018-12-31') AS daily_sales_sliced) AS DOUBLE) / NULLIF(CAST(unique_customers AS DOUBLE), 0)) AS revenue_per_customer,
       top_customer_clv, median_customer_clv
FROM (
    SELECT COUNT(DISTINCT customer_unique_id) AS unique_customers,
           COUNT(DISTINCT customer_unique_id) FILTER (WHERE repeat_customer_flag) AS repeat_customers,
           MAX(total_payment_value) AS top_customer_clv,
           CAST(quantile_cont(total_payment_value, 0.5) AS DOUBLE) AS median_customer_clv
    FROM (SELECT * FROM customer_lifetime_value WHERE customer_state IN ('SP', 'RJ', 'MG')) AS customer_lifetime_value_sliced
)
)
UNION ALL
SELECT 'repeat_customer_rate' AS measure, 'customer_lifetime_value' AS mart, CAST(repeat_customer_rate AS DOUBLE) AS value FROM (
SELECT unique_customers, repeat_customers,
       (CAST(repeat_customers AS DOUBLE) / NULLIF(CAST(unique_customers AS DOUBLE), 0)) AS repeat_customer_rate,
       (CAST((SELECT CAST(COALESCE(SUM(TRY_CAST(round(total_payment_value * 100) AS BIGINT)), 0) AS DOUBLE) / 100 FROM (SELECT * FROM daily_sales WHERE order_purchase_date BETWEEN DATE '2018-01-01' AND DATE '2018-12-31') AS daily_sales_sliced) AS DOUBLE) / NULLIF(CAST(unique_customers AS DOUBLE), 0)) AS revenue_per_customer,
       top_customer_clv, median_customer_clv
FROM (
    SELECT COUNT(DISTINCT customer_unique_id) AS unique_customers,
           COUNT(DISTINCT customer_unique_id) FILTER (WHERE repeat_customer_flag) AS repeat_customers,
           MAX(total_payment_value) AS top_customer_clv,
           CAST(quantile_cont(total_payment_value, 0.5) AS DOUBLE) AS median_customer_clv
    FROM (SELECT * FROM customer_lifetime_value WHERE customer_state IN ('SP', 'RJ', 'MG')) AS customer_lifetime_value_sliced
)
)
UNION ALL
SELECT 'revenue_per_customer' AS measure, 'customer_lifetime_value' AS mart, CAST(revenue_per_customer AS DOUBLE) AS value FROM (
SELECT unique_customers, repeat_customers,
       (CAST(repeat_customers AS DOUBLE) / NULLIF(CAST(unique_customers AS DOUBLE), 0)) AS repeat_customer_rate,
       (CAST((SELECT CAST(COALESCE(SUM(TRY_CAST(round(total_payment_value * 100) AS BIGINT)), 0) AS DOUBLE) / 100 FROM (SELECT * FROM daily_sales WHERE order_purchase_date BETWEEN DATE '2018-01-01' AND DATE '2018-12-31') AS daily_sales_sliced) AS DOUBLE) / NULLIF(CAST(unique_customers AS DOUBLE), 0)) AS revenue_per_customer,
       top_customer_clv, median_customer_clv
FROM (
    SELECT COUNT(DISTINCT customer_unique_id) AS unique_customers,
           COUNT(DISTINCT customer_unique_id) FILTER (WHERE repeat_customer_flag) AS repeat_customers,
           MAX(total_payment_value) AS top_customer_clv,
           CAST(quantile_cont(total_payment_value, 0.5) AS DOUBLE) AS median_customer_clv
    FROM (SELECT * FROM customer_lifetime_value WHERE customer_state IN ('SP', 'RJ', 'MG')) AS customer_lifetime_value_sliced
)
)
UNION ALL
SELECT 'top_customer_clv' AS measure, 'customer_lifetime_value' AS mart, CAST(top_customer_clv AS DOUBLE) AS value FROM (
SELECT unique_customers, repeat_customers,
       (CAST(repeat_customers AS DOUBLE) / NULLIF(CAST(unique_customers AS DOUBLE), 0)) AS repeat_customer_rate,
       (CAST((SELECT CAST(COALESCE(SUM(TRY_CAST(round(total_payment_value * 100) AS BIGINT)), 0) AS DOUBLE) / 100 FROM (SELECT * FROM daily_sales WHERE order_purchase_date BETWEEN DATE '2018-01-01' AND DATE '2018-12-31') AS daily_sales_sliced) AS DOUBLE) / NULLIF(CAST(unique_customers AS DOUBLE), 0)) AS revenue_per_customer,
       top_customer_clv, median_customer_clv
FROM (
    SELECT COUNT(DISTINCT customer_unique_id) AS unique_customers,
           COUNT(DISTINCT customer_unique_id) FILTER (WHERE repeat_customer_flag) AS repeat_customers,
           MAX(total_payment_value) AS top_customer_clv,
           CAST(quantile_cont(total_payment_value, 0.5) AS DOUBLE) AS median_customer_clv
    FROM (SELECT * FROM customer_lifetime_value WHERE customer_state IN ('SP', 'RJ', 'MG')) AS customer_lifetime_value_sliced
)
)
UNION ALL
SELECT 'median_customer_clv' AS measure, 'customer_lifetime_value' AS mart, CAST(median_customer_clv AS DOUBLE) AS value FROM (
SELECT unique_customers, repeat_customers,
       (CAST(repeat_customers AS DOUBLE) / NULLIF(CAST(unique_customers AS DOUBLE), 0)) AS repeat_customer_rate,
       (CAST((SELECT CAST(COALESCE(SUM(TRY_CAST(round(total_payment_value * 100) AS BIGINT)), 0) AS DOUBLE) / 100 FROM (SELECT * FROM daily_sales WHERE order_purchase_date BETWEEN DATE '2018-01-01' AND DATE '2018-12-31') AS daily_sales_sliced) AS DOUBLE) / NULLIF(CAST(unique_customers AS DOUBLE), 0)) AS revenue_per_customer,
       top_customer_clv, median_customer_clv
FROM (
    SELECT COUNT(DISTINCT customer_unique_id) AS unique_customers,
           COUNT(DISTINCT customer_unique_id) FILTER (WHERE repeat_customer_flag) AS repeat_customers,
           MAX(total_payment_value) AS top_customer_clv,
           CAST(quantile_cont(total_payment_value, 0.5) AS DOUBLE) AS median_customer_clv
    FROM (SELECT * FROM customer_lifetime_value WHERE customer_state IN ('SP', 'RJ', 'MG')) AS customer_lifetime_value_sliced
)
)
UNION ALL
SELECT 'average_review_score' AS measure, 'monthly_revenue' AS mart, CAST(average_review_score AS DOUBLE) AS value FROM (
SELECT AVG(avg_review_score) AS average_review_score
FROM (SELECT * FROM monthly_revenue WHERE order_purchase_month BETWEEN '2018-01' AND '2018-12') AS monthly_revenue_sliced
)
UNION ALL
SELECT 'late_orders' AS measure, 'regional_sales' AS mart, CAST(late_orders AS DOUBLE) AS value FROM (
SELECT late_orders, delivered_orders,
       (CAST(late_orders AS DOUBLE) / NULLIF(CAST(delivered_orders AS DOUBLE), 0)) AS late_delivery_rate,
       average_delivery_days
FROM (
    SELECT CAST(COALESCE(SUM(late_orders), 0) AS BIGINT) AS late_orders,
           CAST(COALESCE(SUM(delivered_orders), 0) AS BIGINT) AS delivered_orders,
           AVG(avg_delivery_days) AS average_delivery_days
    FROM (SELECT * FROM regional_sales WHERE customer_state IN ('SP', 'RJ', 'MG')) AS regional_sales_sliced
)
)
UNION ALL
SELECT 'delivered_orders' AS measure, 'regional_sales' AS mart, CAST(delivered_orders AS DOUBLE) AS value FROM (
SELECT late_orders, delivered_orders,
       (CAST(late_orders AS DOUBLE) / NULLIF(CAST(delivered_orders AS DOUBLE), 0)) AS late_delivery_rate,
       average_delivery_days
FROM (
    SELECT CAST(COALESCE(SUM(late_orders), 0) AS BIGINT) AS late_orders,
           CAST(COALESCE(SUM(delivered_orders), 0) AS BIGINT) AS delivered_orders,
           AVG(avg_delivery_days) AS average_delivery_days
    FROM (SELECT * FROM regional_sales WHERE customer_state IN ('SP', 'RJ', 'MG')) AS regional_sales_sliced
)
)
UNION ALL
SELECT 'late_delivery_rate' AS measure, 'regional_sales' AS mart, CAST(late_delivery_rate AS DOUBLE) AS value FROM (
SELECT late_orders, delivered_orders,
       (CAST(late_orders AS DOUBLE) / NULLIF(CAST(delivered_orders AS DOUBLE), 0)) AS late_delivery_rate,
       average_delivery_days
FROM (
    SELECT CAST(COALESCE(SUM(late_orders), 0) AS BIGINT) AS late_orders,
           CAST(COALESCE(SUM(delivered_orders), 0) AS BIGINT) AS delivered_orders,
           AVG(avg_delivery_days) AS average_delivery_days
    FROM (SELECT * FROM regional_sales WHERE customer_state IN ('SP', 'RJ', 'MG')) AS regional_sales_sliced
)
)
UNION ALL
SELECT 'average_delivery_days' AS measure, 'regional_sales' AS mart, CAST(average_delivery_days AS DOUBLE) AS value FROM (
SELECT late_orders, delivered_orders,
       (CAST(late_orders AS DOUBLE) / NULLIF(CAST(delivered_orders AS DOUBLE), 0)) AS late_delivery_rate,
       average_delivery_days
FROM (
    SELECT CAST(COALESCE(SUM(late_orders), 0) AS BIGINT) AS late_orders,
           CAST(COALESCE(SUM(delivered_orders), 0) AS BIGINT) AS delivered_orders,
           AVG(avg_delivery_days) AS average_delivery_days
    FROM (SELECT * FROM regional_sales WHERE customer_state IN ('SP', 'RJ', 'MG')) AS regional_sales_sliced
)
)
UNION ALL
SELECT 'product_count' AS measure, 'product_performance' AS mart, CAST(product_count AS DOUBLE) AS value FROM (
SELECT COUNT(DISTINCT product_id) AS product_count, AVG(avg_item_price) AS average_product_price
FROM product_performance
)
UNION ALL
SELECT 'average_product_price' AS measure, 'product_performance' AS mart, CAST(average_product_price AS DOUBLE) AS value FROM (
SELECT COUNT(DISTINCT product_id) AS product_count, AVG(avg_item_price) AS average_product_price
FROM product_performance
)
UNION ALL
SELECT 'seller_count' AS measure, 'seller_performance' AS mart, CAST(seller_count AS DOUBLE) AS value FROM (
SELECT COUNT(DISTINCT seller_id) AS seller_count, CAST(SUM(TRY_CAST(round(product_revenue * 100) AS BIGINT)) AS DOUBLE) / 100 / COUNT(product_revenue) AS average_seller_revenue
FROM seller_performance
)
UNION ALL
SELECT 'average_seller_revenue' AS measure, 'seller_performance' AS mart, CAST(average_seller_revenue AS DOUBLE) AS value FROM (
SELECT COUNT(DISTINCT seller_id) AS seller_count, CAST(SUM(TRY_CAST(round(product_revenue * 100) AS BIGINT)) AS DOUBLE) / 100 / COUNT(product_revenue) AS average_seller_revenue
FROM seller_performance
)
UNION ALL
SELECT 'payment_records' AS measure, 'payment_behavior' AS mart, CAST(payment_records AS DOUBLE) AS value FROM (
SELECT CAST(COALESCE(SUM(payment_records), 0) AS BIGINT) AS payment_records,
       CAST(COALESCE(SUM(total_orders), 0) AS BIGINT) AS payment_orders,
       AVG(avg_payment_value) AS average_payment_value
FROM payment_behavior
)
UNION ALL
SELECT 'payment_orders' AS measure, 'payment_behavior' AS mart, CAST(payment_orders AS DOUBLE) AS value FROM (
SELECT CAST(COALESCE(SUM(payment_records), 0) AS BIGINT) AS payment_records,
       CAST(COALESCE(SUM(total_orders), 0) AS BIGINT) AS payment_orders,
       AVG(avg_payment_value) AS average_payment_value
FROM payment_behavior
)
UNION ALL
SELECT 'average_payment_value' AS measure, 'payment_behavior' AS mart, CAST(average_payment_value AS DOUBLE) AS value FROM (
SELECT CAST(COALESCE(SUM(payment_records), 0) AS BIGINT) AS payment_records,
       CAST(COALESCE(SUM(total_orders), 0) AS BIGINT) AS payment_orders,
       AVG(avg_payment_value) AS average_payment_value
FROM payment_behavior
)
UNION ALL
SELECT 'five_star_reviews' AS measure, 'review_score_analysis' AS mart, CAST(five_star_reviews AS DOUBLE) AS value FROM (
SELECT five_star_reviews, total_reviews, (CAST(five_star_reviews AS DOUBLE) / NULLIF(CAST(total_reviews AS DOUBLE), 0)) AS five_star_review_rate
FROM (
    SELECT CAST(COALESCE(SUM(review_count) FILTER (WHERE review_score = 5), 0) AS BIGINT) AS five_star_reviews,
           CAST(COALESCE(SUM(review_count), 0) AS BIGINT) AS total_reviews
    FROM review_score_analysis
)
)
UNION ALL
SELECT 'total_reviews' AS measure, 'review_score_analysis' AS mart, CAST(total_reviews AS DOUBLE) AS value FROM (
SELECT five_star_reviews, total_reviews, (CAST(five_star_reviews AS DOUBLE) / NULLIF(CAST(total_reviews AS DOUBLE), 0)) AS five_star_review_rate
FROM (
    SELECT CAST(COALESCE(SUM(review_count) FILTER (WHERE review_score = 5), 0) AS BIGINT) AS five_star_reviews,
           CAST(COALESCE(SUM(review_count), 0) AS BIGINT) AS total_reviews
    FROM review_score_analysis
)
)
UNION ALL
SELECT 'five_star_review_rate' AS measure, 'review_score_analysis' AS mart, CAST(five_star_review_rate AS DOUBLE) AS value FROM (
SELECT five_star_reviews, total_reviews, (CAST(five_star_reviews AS DOUBLE) / NULLIF(CAST(total_reviews AS DOUBLE), 0)) AS five_star_review_rate
FROM (
    SELECT CAST(COALESCE(SUM(review_count) FILTER (WHERE review_score = 5), 0) AS BIGINT) AS five_star_reviews,
           CAST(COALESCE(SUM(review_count), 0) AS BIGINT) AS total_reviews
    FROM review_score_analysis
)
)
