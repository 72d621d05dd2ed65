SELECT
    calendar_dt,
    calendar_dt IN (FROM public_holidays) AS is_public_holiday,
    count(order_id) AS order_count,
    count(DISTINCT customer_id) AS customers,
    coalesce(sum(total_price) FILTER (isfinite(total_price)), 0) AS revenue,
    (
        SELECT count(*) / 7 FROM fact_orders AS recent
        WHERE recent.order_date::DATE BETWEEN calendar_dt - 6 AND calendar_dt
    ) AS orders_7d_mean
FROM dim_dates LEFT JOIN fact_orders ON order_date::DATE = calendar_dt
GROUP BY calendar_dt
