WITH days AS (
    SELECT calendar_dt, working_day, count(order_id) AS orders
    FROM dim_dates LEFT JOIN fact_orders ON order_date::DATE = calendar_dt
    GROUP BY ALL
)
SELECT
    holiday.calendar_dt,
    holiday.orders AS order_count,
    count(nearby.orders)::INT AS baseline_days,
    avg(nearby.orders) AS baseline_mean,
    holiday.orders / nullif(baseline_mean, 0) AS lift
FROM days AS holiday
LEFT JOIN days AS nearby
    ON nearby.working_day AND abs(nearby.calendar_dt - holiday.calendar_dt) <= 14
WHERE holiday.calendar_dt IN (FROM public_holidays)
GROUP BY 1, 2
