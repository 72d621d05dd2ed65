SELECT
    customer_id,
    count(DISTINCT order_id) AS order_count,
    order_count - count(DISTINCT order_id)
        FILTER (shipment_date IS NOT NULL OR delivery_date IS NOT NULL) AS unshipped_orders,
    count(DISTINCT order_id)
        FILTER (delivery_date IS NULL AND shipment_date::DATE - order_date::DATE >= 6)
        AS late_orders,
    max(order_date::DATE) AS last_order_day
FROM fact_orders LEFT JOIN fact_shipment_deliveries USING (order_id)
GROUP BY customer_id
