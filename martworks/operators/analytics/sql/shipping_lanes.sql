-- Freight, distance, delivery time and lateness between seller states and customer states.
WITH points AS (
    SELECT geolocation_zip_code_prefix AS zip, radians(geolocation_lat) AS lat, radians(geolocation_lng) AS lng
    FROM silver_geolocation
    WHERE abs(geolocation_lat) <= 90 AND abs(geolocation_lng) <= 180
), moved AS (
    SELECT seller_state, c.customer_state, o.order_id, freight_value, delivery_days, is_late_delivery,
           CASE WHEN a.zip IS NOT NULL AND b.zip IS NOT NULL THEN 2 * 6371 * asin(sqrt(least(1, pow(sin((b.lat - a.lat) / 2), 2)
               + cos(a.lat) * cos(b.lat) * pow(sin((b.lng - a.lng) / 2), 2)))) END AS km
    FROM silver_order_items i
    JOIN (SELECT DISTINCT order_id, customer_id, delivery_days, is_late_delivery FROM orders_enriched
          WHERE order_delivered_customer_date IS NOT NULL) o ON o.order_id = i.order_id
    JOIN silver_customers c ON c.customer_id = o.customer_id
    JOIN silver_sellers s ON s.seller_id = i.seller_id
    LEFT JOIN points a ON a.zip = seller_zip_code_prefix
    LEFT JOIN points b ON b.zip = customer_zip_code_prefix
    WHERE seller_state IS NOT NULL AND c.customer_state IS NOT NULL
), orders AS (
    SELECT DISTINCT seller_state, customer_state, order_id, delivery_days, is_late_delivery FROM moved
), by_order AS (
    SELECT seller_state, customer_state, avg(delivery_days) AS days,
           round_even(count(*) FILTER (WHERE is_late_delivery) / count(*) * 100, 2) AS late
    FROM orders GROUP BY ALL
)
SELECT seller_state, customer_state, count(DISTINCT order_id) AS total_orders, count(*) AS total_items,
       avg(freight_value) AS avg_freight_value, avg(km) AS avg_distance_km,
       any_value(days) AS avg_delivery_days, any_value(late) AS late_order_rate_pct
FROM moved JOIN by_order USING (seller_state, customer_state)
GROUP BY seller_state, customer_state
