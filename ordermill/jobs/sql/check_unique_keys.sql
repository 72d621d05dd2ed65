SELECT
    'fact_orders' AS table_name,
    order_id AS key_value,
    count(*) AS row_count,
    count(DISTINCT whole_row) AS variants
FROM fact_orders AS whole_row GROUP BY order_id HAVING count(*) > 1
UNION ALL
SELECT
    'fact_shipment_deliveries' AS table_name,
    shipment_id AS key_value,
    count(*) AS row_count,
    count(DISTINCT whole_row) AS variants
FROM fact_shipment_deliveries AS whole_row GROUP BY shipment_id HAVING count(*) > 1
UNION ALL
SELECT
    'dim_products' AS table_name,
    product_id AS key_value,
    count(*) AS row_count,
    count(DISTINCT whole_row) AS variants
FROM dim_products AS whole_row GROUP BY product_id HAVING count(*) > 1
UNION ALL
SELECT
    'staging_reviews' AS table_name,
    review_id AS key_value,
    count(*) AS row_count,
    count(DISTINCT whole_row) AS variants
FROM staging_reviews AS whole_row GROUP BY review_id HAVING count(*) > 1
