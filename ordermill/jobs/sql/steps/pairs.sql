-- Every order row with every shipment row of the same order_id.
SELECT
    order_id,
    shipment_id,
    customer_id,
    product_id,
    order_date::DATE AS order_day,
    shipment_date::DATE AS shipment_day,
    delivery_date::DATE AS delivery_day,
    coalesce(delivery_day IS NULL AND shipment_day - order_day >= 6, false) AS is_late
FROM fact_orders JOIN fact_shipment_deliveries USING (order_id)
