WITH sold AS (
    SELECT
        date_trunc('month', order_date)::DATE AS order_month,
        product_id,
        count(*) AS order_count,
        sum(quantity)::BIGINT AS units,
        coalesce(sum(total_price) FILTER (isfinite(total_price)), 0) AS revenue
    FROM fact_orders
    WHERE order_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    order_month,
    (row_number() OVER (PARTITION BY order_month ORDER BY order_count DESC, product_id))::INT
        AS place,
    product_id,
    product_name,
    order_count,
    units,
    revenue,
    (20000 * order_count + total) // (2 * total) / 100 AS pct_of_month
FROM (SELECT *, sum(order_count) OVER (PARTITION BY order_month) AS total FROM sold)
LEFT JOIN product_names USING (product_id)
QUALIFY place <= 3
