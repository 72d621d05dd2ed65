SELECT
    product_id,
    count(*) FILTER (working_day) AS working_day_orders,
    count(*) FILTER (NOT working_day AND day_of_the_week_num BETWEEN 1 AND 5) AS holiday_orders,
    count(*) FILTER (NOT working_day AND day_of_the_week_num NOT BETWEEN 1 AND 5) AS weekend_orders,
    count(*) FILTER (working_day IS NULL) AS unknown_orders,
    (20000 * holiday_orders + count(working_day)) // nullif(2 * count(working_day), 0) / 100
        AS pct_holiday
FROM fact_orders LEFT JOIN dim_dates ON calendar_dt = order_date::DATE
GROUP BY product_id
