SELECT
    table_name,
    column_name,
    row_count,
    row_count - filled AS null_count,
    row_count = filled AS passed
FROM (
    SELECT 'staging_orders', 'order_id', count(*), count(order_id)
    FROM staging_orders
    UNION ALL
    SELECT 'staging_orders', 'customer_id', count(*), count(customer_id)
    FROM staging_orders
    UNION ALL
    SELECT 'staging_orders', 'product_id', count(*), count(product_id)
    FROM staging_orders
    UNION ALL
    SELECT 'staging_orders', 'quantity', count(*), count(quantity)
    FROM staging_orders
    UNION ALL
    SELECT 'staging_reviews', 'product_id', count(*), count(product_id)
    FROM staging_reviews
    UNION ALL
    SELECT 'staging_reviews', 'review', count(*), count(review)
    FROM staging_reviews
    UNION ALL
    SELECT 'staging_shipment_deliveries', 'shipment_id', count(*), count(shipment_id)
    FROM staging_shipment_deliveries
    UNION ALL
    SELECT 'staging_shipment_deliveries', 'order_id', count(*), count(order_id)
    FROM staging_shipment_deliveries
    UNION ALL
    SELECT 'fact_orders', 'order_id', count(*), count(order_id)
    FROM fact_orders
    UNION ALL
    SELECT 'fact_orders', 'order_date', count(*), count(order_date)
    FROM fact_orders
    UNION ALL
    SELECT 'dim_products', 'product_name', count(*), count(product_name)
    FROM dim_products
    UNION ALL
    SELECT 'dim_dates', 'working_day', count(*), count(working_day)
    FROM dim_dates
) AS counted (table_name, column_name, row_count, filled)
