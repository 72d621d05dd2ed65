SELECT
    shipment_id,
    order_id,
    shipped.value AS shipment_date,
    delivered.value AS delivery_date,
    count(*) AS copies
FROM staging_shipment_deliveries
JOIN staged_dates AS shipped ON shipped.text IS NOT DISTINCT FROM shipment_date
JOIN staged_dates AS delivered ON delivered.text IS NOT DISTINCT FROM delivery_date
WHERE shipment_id IS NOT NULL AND order_id IS NOT NULL
GROUP BY ALL
