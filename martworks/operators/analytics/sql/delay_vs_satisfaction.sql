-- Per customer state: bucket means weighted by order count, and delivered orders.
SELECT customer_state,
       CAST(COALESCE(SUM(total_orders), 0) AS BIGINT) AS total_orders,
       SUM(avg_delay_days * total_orders) FILTER (WHERE avg_delay_days IS NOT NULL)
         / NULLIF(CAST(SUM(total_orders) FILTER (WHERE avg_delay_days IS NOT NULL) AS DOUBLE), 0) AS avg_delay_days,
       SUM(avg_review_score * total_orders) FILTER (WHERE avg_review_score IS NOT NULL)
         / NULLIF(CAST(SUM(total_orders) FILTER (WHERE avg_review_score IS NOT NULL) AS DOUBLE), 0) AS avg_review_score
FROM delivery_delay_analysis
GROUP BY customer_state
