-- Orders per customer state split into the four delay buckets.
SELECT customer_state, on_time_or_early, late_1_3_days, late_4_7_days, late_8_plus_days,
       on_time_or_early + late_1_3_days + late_4_7_days + late_8_plus_days AS total
FROM (
    SELECT customer_state,
           CAST(COALESCE(SUM(total_orders) FILTER (WHERE delay_status = 'on_time_or_early'), 0) AS BIGINT) AS on_time_or_early,
           CAST(COALESCE(SUM(total_orders) FILTER (WHERE delay_status = 'late_1_3_days'), 0) AS BIGINT) AS late_1_3_days,
           CAST(COALESCE(SUM(total_orders) FILTER (WHERE delay_status = 'late_4_7_days'), 0) AS BIGINT) AS late_4_7_days,
           CAST(COALESCE(SUM(total_orders) FILTER (WHERE delay_status = 'late_8_plus_days'), 0) AS BIGINT) AS late_8_plus_days
    FROM delivery_delay_analysis
    GROUP BY customer_state
)
