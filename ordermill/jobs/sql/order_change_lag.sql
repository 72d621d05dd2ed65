SELECT drop_date, count(*) AS changes, median(drop_date - order_day) AS median_lag_days,
       min(order_day) AS earliest_order_day, count(DISTINCT order_day) AS order_days,
       count(*) FILTER (order_day < date_trunc('month', drop_date)) AS in_past_months
FROM (SELECT DISTINCT change_id, drop_date, order_date::DATE AS order_day FROM order_changes)
WHERE order_day IS NOT NULL
GROUP BY drop_date
