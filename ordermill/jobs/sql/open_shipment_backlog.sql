SELECT
    range::DATE AS calendar_dt,
    count(order_id) FILTER ((shipment_day <= range) IS NOT true) AS awaiting_dispatch,
    count(order_id) FILTER (shipment_day <= range) AS in_transit
FROM range(DATE '2020-01-01', DATE '2022-09-06', INTERVAL 1 DAY)
LEFT JOIN pairs
    ON order_day <= range::DATE AND coalesce(delivery_day, DATE '9999-12-31') > range::DATE
GROUP BY 1
