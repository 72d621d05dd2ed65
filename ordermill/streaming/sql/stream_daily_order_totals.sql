SELECT
    order_date::DATE AS order_day,
    count(calendar_dt) > 0 AS is_public_holiday,
    count(*) AS order_count,
    sum(quantity)::BIGINT AS units,
    coalesce(sum(total_price) FILTER (isfinite(total_price)), 0) AS revenue
FROM fact_orders LEFT JOIN public_holidays ON calendar_dt = order_date::DATE
WHERE order_date IS NOT NULL
GROUP BY 1
