WITH merged_shipments AS (
    SELECT shipment_id, order_id, shipment_date, delivery_date FROM latest_shipment_changes
    UNION ALL
    FROM fact_shipment_deliveries ANTI JOIN shipment_changes USING (shipment_id)
), cells AS (
    SELECT 'fact_orders' AS table_name, unnest(range(7)) AS place, unnest([
        order_id, customer_id, order_date::DATE - DATE '1970-01-01', product_id,
        if(unit_price IS NULL, NULL, 0), quantity, if(total_price IS NULL, NULL, 0)]) AS number
    FROM merged_orders
    UNION ALL
    SELECT 'fact_reviews', unnest(range(2)), unnest([product_id, review]) FROM fact_reviews
    UNION ALL
    SELECT 'fact_shipment_deliveries', unnest(range(4)), unnest([
        shipment_id, order_id,
        shipment_date::DATE - DATE '1970-01-01', delivery_date::DATE - DATE '1970-01-01'])
    FROM merged_shipments
), served (table_name, place, column_name, data_type) AS (VALUES
    ('fact_orders', 0, 'order_id', 'bigint'),
    ('fact_orders', 1, 'customer_id', 'bigint'),
    ('fact_orders', 2, 'order_date', 'timestamp_ntz'),
    ('fact_orders', 3, 'product_id', 'bigint'),
    ('fact_orders', 4, 'unit_price', 'double'),
    ('fact_orders', 5, 'quantity', 'int'),
    ('fact_orders', 6, 'total_price', 'double'),
    ('fact_reviews', 0, 'product_id', 'bigint'),
    ('fact_reviews', 1, 'review', 'int'),
    ('fact_shipment_deliveries', 0, 'shipment_id', 'bigint'),
    ('fact_shipment_deliveries', 1, 'order_id', 'bigint'),
    ('fact_shipment_deliveries', 2, 'shipment_date', 'timestamp_ntz'),
    ('fact_shipment_deliveries', 3, 'delivery_date', 'timestamp_ntz')
)
SELECT
    table_name,
    column_name,
    data_type,
    count(cells.place) AS row_count,
    count(cells.place) - count(number) AS null_count,
    if(data_type = 'double', NULL, coalesce(sum(number), 0))::DECIMAL(38, 0) AS control_total
FROM served LEFT JOIN cells USING (table_name, place)
GROUP BY table_name, column_name, data_type
