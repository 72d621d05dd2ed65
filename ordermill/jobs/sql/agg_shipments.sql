SELECT
    DATE '2024-03-21' AS ingestion_date,
    count(*) FILTER (is_late)::INT AS tt_late_shipments,
    count(*) FILTER (
        shipment_day IS NULL AND delivery_day IS NULL AND DATE '2022-09-05' - order_day = 15
    )::INT AS tt_undelivered_items
FROM pairs
HAVING count(*) > 0
