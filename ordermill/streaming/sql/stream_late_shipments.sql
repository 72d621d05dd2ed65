SELECT
    shipment_id,
    order_id,
    product_id,
    order_date::DATE AS order_day,
    shipment_date::DATE AS shipment_day,
    (shipment_day - order_day)::INT AS days_to_ship
FROM latest_shipment_changes JOIN latest_order_changes USING (order_id)
WHERE delivery_date IS NULL AND days_to_ship >= 6
