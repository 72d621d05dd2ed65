WITH days AS (
    SELECT drop_date AS day FROM order_changes UNION SELECT drop_date FROM shipment_changes
), changed_orders AS (
    SELECT day, order_id, order_date FROM days JOIN order_changes ON drop_date <= day
    QUALIFY row_number() OVER (PARTITION BY day, order_id ORDER BY change_id DESC) = 1
), changed_shipments AS (
    SELECT day, shipment_id, order_id, shipment_date, delivery_date
    FROM days JOIN shipment_changes ON drop_date <= day
    QUALIFY row_number() OVER (PARTITION BY day, shipment_id ORDER BY change_id DESC) = 1
), orders_then AS (
    FROM changed_orders
    UNION ALL
    SELECT day, order_id, order_date
    FROM (SELECT unnest((SELECT list(day) FROM days)) AS day, * FROM fact_orders)
    ANTI JOIN changed_orders USING (day, order_id)
), shipments_then AS (
    FROM changed_shipments
    UNION ALL
    FROM (SELECT unnest((SELECT list(day) FROM days)) AS day, * FROM fact_shipment_deliveries)
    ANTI JOIN changed_shipments USING (day, shipment_id)
), open_pairs AS (
    FROM orders_then JOIN shipments_then USING (day, order_id) WHERE delivery_date IS NULL
)
SELECT
    day AS ingestion_date,
    count(*) FILTER (shipment_date::DATE - order_date::DATE >= 6)::INT AS tt_late_shipments,
    count(*) FILTER (shipment_date IS NULL AND day - order_date::DATE = 15)::INT
        AS tt_undelivered_items
FROM days LEFT JOIN open_pairs USING (day)
GROUP BY day
