WITH delays AS (
    SELECT
        *,
        (
            SELECT count(*) FROM dim_dates
            WHERE working_day AND calendar_dt > order_day AND calendar_dt <= shipment_day
        ) AS working_days
    FROM pairs
    WHERE shipment_day >= order_day
)
SELECT
    date_trunc('month', order_day)::DATE AS order_month,
    count(*) AS dispatched,
    avg(working_days) AS mean_working_days,
    count(*) FILTER (is_late) AS late_calendar,
    count(*) FILTER (delivery_day IS NULL AND working_days >= 6) AS late_working
FROM delays
GROUP BY ALL
