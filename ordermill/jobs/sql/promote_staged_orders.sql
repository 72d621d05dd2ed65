SELECT
    order_id,
    customer_id,
    value AS order_date,
    product_id,
    unit_price::TEXT::DOUBLE AS unit_price,
    quantity,
    total_price::TEXT::DOUBLE AS total_price,
    count(*) AS copies
FROM staging_orders JOIN staged_dates ON text IS NOT DISTINCT FROM order_date
WHERE order_id IS NOT NULL AND customer_id IS NOT NULL
    AND product_id IS NOT NULL AND quantity IS NOT NULL
GROUP BY ALL
