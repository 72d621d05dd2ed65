WITH starts AS (
    SELECT * FROM (SELECT DISTINCT * FROM shipment_changes)
    QUALIFY (order_id, shipment_date, delivery_date) IS DISTINCT FROM
        lag((order_id, shipment_date, delivery_date))
        OVER (PARTITION BY shipment_id ORDER BY change_id)
)
SELECT
    shipment_id,
    (row_number() OVER history)::INT AS version_no,
    order_id,
    shipment_date,
    delivery_date,
    change_id AS from_change_id,
    lead(change_id) OVER history AS to_change_id,
    to_change_id IS NULL AS is_current
FROM starts
WINDOW history AS (PARTITION BY shipment_id ORDER BY change_id)
