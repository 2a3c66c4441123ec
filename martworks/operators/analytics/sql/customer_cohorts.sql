-- Retention by the month of a person's first purchase.
WITH bought AS (
    SELECT customer_unique_id, order_id, payment_value, date_trunc('month', order_purchase_date) AS month,
           min(date_trunc('month', order_purchase_date)) OVER (PARTITION BY customer_unique_id) AS cohort
    FROM orders_enriched
    WHERE customer_unique_id IS NOT NULL
), sizes AS (
    SELECT cohort, count(DISTINCT customer_unique_id) AS people FROM bought GROUP BY cohort
)
SELECT strftime(cohort, '%Y-%m') AS cohort_month, datediff('month', cohort, month) AS months_since,
       any_value(people) AS cohort_customers, count(DISTINCT customer_unique_id) AS active_customers,
       round_even(count(DISTINCT customer_unique_id) / any_value(people) * 100, 2) AS retention_pct,
       count(DISTINCT order_id) AS total_orders, coalesce(sum(payment_value), 0) AS total_payment_value
FROM bought JOIN sizes USING (cohort)
GROUP BY cohort, month
