WITH limits (rule, table_name, column_name, low, high) AS (VALUES
    (1, 'dim_products', 'product_name', 0, 50),
    (2, 'staging_shipment_deliveries', 'shipment_date', 0, 200),
    (3, 'staging_shipment_deliveries', 'delivery_date', 0, 200),
    (4, 'staging_orders', 'product_id', -2147483648, 2147483647),
    (5, 'fact_reviews', 'review', 1, 5),
    (6, 'dim_dates', 'day_of_the_week_num', 1, 7)
), measures (rule, measure) AS (
    SELECT 1, length(product_name) FROM dim_products
    UNION ALL SELECT 2, length(shipment_date) FROM staging_shipment_deliveries
    UNION ALL SELECT 3, length(delivery_date) FROM staging_shipment_deliveries
    UNION ALL SELECT 4, product_id FROM staging_orders
    UNION ALL SELECT 5, review FROM fact_reviews
    UNION ALL SELECT 6, day_of_the_week_num FROM dim_dates
)
SELECT
    table_name,
    column_name,
    count(measure) AS checked,
    count(*) FILTER (measure NOT BETWEEN low AND high) AS violations,
    min(measure) AS min_measure,
    max(measure) AS max_measure
FROM limits LEFT JOIN measures USING (rule)
GROUP BY ALL
