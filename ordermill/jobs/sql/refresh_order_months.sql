SELECT
    coalesce(strftime(order_date, '%Y-%m'), 'unknown') AS order_month,
    count(*) FILTER (NOT is_after) AS rows_before,
    count(*) FILTER (is_after) AS rows_after,
    coalesce(sum(quantity) FILTER (is_after), 0)::BIGINT AS quantity_after,
    bool_or(order_id IN (SELECT order_id FROM order_changes)) AS touched
FROM (
    SELECT order_id, order_date, quantity, false AS is_after FROM fact_orders
    UNION ALL SELECT order_id, order_date, quantity, true FROM merged_orders
)
GROUP BY 1
