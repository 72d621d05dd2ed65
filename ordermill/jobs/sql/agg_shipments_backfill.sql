WITH days AS (
    SELECT range::DATE AS day FROM range(DATE '2021-01-01', DATE '2022-09-06', INTERVAL 1 DAY)
)
SELECT
    day AS ingestion_date,
    (
        SELECT count(*) FROM pairs
        WHERE shipment_day <= day AND shipment_day - order_day >= 6
            AND (delivery_day <= day) IS NOT true
    )::INT AS tt_late_shipments,
    (
        SELECT count(*) FROM pairs
        WHERE order_day + 15 = day
            AND (shipment_day <= day) IS NOT true AND (delivery_day <= day) IS NOT true
    )::INT AS tt_undelivered_items
FROM days
