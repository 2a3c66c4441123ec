-- Customers per equal-width bin of lifetime value, with empty bins.
SELECT b.bin,
       s.lo + (b.bin - 1) * s.w AS bin_low,
       s.lo + b.bin * s.w AS bin_high,
       CAST(COALESCE(c.customers, 0) AS BIGINT) AS customers
FROM (SELECT CAST(range AS BIGINT) AS bin FROM range(1, 21)) b
CROSS JOIN (
    SELECT MIN(total_payment_value) AS lo, (MAX(total_payment_value) - MIN(total_payment_value)) / 20.0 AS w
    FROM customer_lifetime_value
) s
LEFT JOIN (
    SELECT bin, COUNT(*) AS customers
    FROM (
        SELECT CASE WHEN w > 0 AND g > 1 AND v < lo + (g - 1) * w THEN g - 1
                    WHEN w > 0 AND g < 20 AND v >= lo + g * w THEN g + 1
                    ELSE g END AS bin
        FROM (
            SELECT v, lo, w,
                   CASE WHEN w > 0 THEN least(greatest(CAST(floor((v - lo) / w) AS BIGINT) + 1, 1), 20) ELSE 1 END AS g
            FROM (SELECT total_payment_value AS v FROM customer_lifetime_value WHERE total_payment_value IS NOT NULL)
            CROSS JOIN (
                SELECT MIN(total_payment_value) AS lo, (MAX(total_payment_value) - MIN(total_payment_value)) / 20.0 AS w
                FROM customer_lifetime_value
            )
        )
    )
    GROUP BY bin
) c ON b.bin = c.bin
