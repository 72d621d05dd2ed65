SELECT *, count(*) OVER (PARTITION BY shipment_id) AS source_rows
FROM fact_shipment_deliveries
QUALIFY 1 = row_number() OVER (
    PARTITION BY shipment_id
    ORDER BY delivery_date DESC NULLS LAST, shipment_date DESC NULLS LAST, order_id DESC
)
