WITH span AS (
    SELECT unnest(generate_series(min(calendar_dt), max(calendar_dt), INTERVAL 1 DAY))::DATE AS day
    FROM dim_dates),
days AS (
    SELECT coalesce(day, order_date::DATE) AS calendar_dt, count(order_date) AS order_count
    FROM span FULL JOIN (FROM fact_orders WHERE order_date IS NOT NULL) ON order_date::DATE = day
    GROUP BY ALL),
compared AS (
    SELECT day.calendar_dt,
           day.calendar_dt IN (SELECT calendar_dt FROM public_holidays) AS is_public_holiday,
           day.order_count, median(other.order_count) AS nearby
    FROM days AS day JOIN days AS other
      ON isodow(day.calendar_dt) = isodow(other.calendar_dt)
     AND abs(day.calendar_dt - other.calendar_dt) <= 28
    GROUP BY day.calendar_dt, day.order_count),
lift AS (
    SELECT coalesce(median(order_count / nearby), 1)
    FROM compared WHERE is_public_holiday AND nearby > 0)
SELECT * EXCLUDE (nearby), nearby * if(is_public_holiday, (FROM lift), 1) AS usual_orders
FROM compared
WHERE (order_count > 1.5 * usual_orders OR usual_orders > 1.5 * order_count)
  AND abs(order_count - usual_orders) > 3 * sqrt(greatest(usual_orders, 1))
