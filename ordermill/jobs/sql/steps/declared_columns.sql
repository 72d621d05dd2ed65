SELECT * FROM (VALUES
    ('orders', 1, 'order_id', 'bigint'),
    ('orders', 2, 'customer_id', 'bigint'),
    ('orders', 3, 'order_date', 'timestamp'),
    ('orders', 4, 'product_id', 'bigint'),
    ('orders', 5, 'unit_price', 'price'),
    ('orders', 6, 'quantity', 'int'),
    ('orders', 7, 'total_price', 'price'),
    ('reviews', 1, 'product_id', 'bigint'),
    ('reviews', 2, 'review', 'int'),
    ('shipment_deliveries', 1, 'shipment_id', 'bigint'),
    ('shipment_deliveries', 2, 'order_id', 'bigint'),
    ('shipment_deliveries', 3, 'shipment_date', 'timestamp'),
    ('shipment_deliveries', 4, 'delivery_date', 'timestamp')
) AS declared (dataset, place, name, kind)
