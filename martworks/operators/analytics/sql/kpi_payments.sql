-- Payment measures over the payment mart.
SELECT CAST(COALESCE(SUM(payment_records), 0) AS BIGINT) AS payment_records,
       CAST(COALESCE(SUM(total_orders), 0) AS BIGINT) AS payment_orders,
       AVG(avg_payment_value) AS average_payment_value
FROM payment_behavior
