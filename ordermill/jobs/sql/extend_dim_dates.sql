SELECT *, false AS is_added FROM dim_dates
UNION ALL
SELECT
    range::DATE,
    isodow(range)::INT,
    isodow(range) <= 5 AND strftime(range, '%m-%d') NOT IN ('01-01', '05-01', '12-25'),
    true
FROM range(DATE '2020-01-01', DATE '2031-01-01', INTERVAL 1 DAY)
WHERE range::DATE NOT IN (SELECT calendar_dt FROM dim_dates)
