SELECT shipment_id, order_id, problem, count(*) AS row_count
FROM (
    SELECT *, 'shipped_before_order' AS problem FROM fact_shipment_deliveries AS shipment
    WHERE EXISTS (
        FROM fact_orders
        WHERE order_id = shipment.order_id AND shipment_date::DATE < order_date::DATE
    )
    UNION ALL
    SELECT *, 'delivered_before_shipped' FROM fact_shipment_deliveries
    WHERE delivery_date::DATE < shipment_date::DATE
    UNION ALL
    SELECT *, 'delivered_unshipped' FROM fact_shipment_deliveries
    WHERE delivery_date IS NOT NULL AND shipment_date IS NULL
)
GROUP BY ALL
