SELECT
    order_id,
    unit_price,
    quantity,
    total_price,
    CASE
        WHEN (isfinite(unit_price) AND isfinite(total_price)) IS NOT true THEN 'missing_price'
        WHEN quantity <= 0 THEN 'bad_quantity'
        WHEN abs(total_price - unit_price * quantity) > 0.005 THEN 'wrong_total'
    END AS problem
FROM fact_orders
WHERE problem IS NOT NULL
