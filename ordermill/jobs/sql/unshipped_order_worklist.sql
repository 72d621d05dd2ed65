SELECT
    order_id,
    min(order_date::DATE) AS order_day,
    (DATE '2022-09-05' - order_day)::INT AS age_days,
    count(DISTINCT shipment_id) AS open_shipments
FROM fact_orders LEFT JOIN fact_shipment_deliveries USING (order_id)
GROUP BY order_id
HAVING age_days >= 15 AND count(shipment_date) + count(delivery_date) = 0
