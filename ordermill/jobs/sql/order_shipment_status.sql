SELECT
    order_id,
    shipment_id,
    customer_id,
    product_id,
    order_date::DATE AS order_day,
    shipment_date::DATE AS shipment_day,
    delivery_date::DATE AS delivery_day,
    (shipment_day - order_day)::INT AS days_to_ship,
    (delivery_day - shipment_day)::INT AS days_in_transit,
    CASE
        WHEN customer_id IS NULL THEN 'no_order'
        WHEN shipment_id IS NULL THEN 'no_shipment'
        WHEN delivery_day IS NOT NULL THEN 'delivered'
        WHEN days_to_ship >= 6 THEN 'late'
        WHEN shipment_day IS NOT NULL THEN 'in_transit'
        WHEN DATE '2022-09-05' - order_day = 15 THEN 'undelivered'
        ELSE 'waiting'
    END AS status
FROM fact_orders FULL JOIN fact_shipment_deliveries USING (order_id)
