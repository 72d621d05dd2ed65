WITH periods AS (
    SELECT
        *,
        unnest(['month', 'year', 'all']) AS grain,
        unnest([strftime(order_day, '%Y-%m'), strftime(order_day, '%Y'), 'all']) AS period
    FROM pairs
    WHERE order_day IS NOT NULL
)
SELECT
    grain,
    period,
    count(*) AS tt_shipments,
    count(*) FILTER (is_late) AS late_shipments,
    (20000 * late_shipments + count(*)) // (2 * count(*)) / 100 AS pct_late_shipments,
    (20000 * (count(*) - late_shipments) + count(*)) // (2 * count(*)) / 100 AS pct_early_shipments,
    median(shipment_day - order_day) AS median_days_to_ship
FROM periods
GROUP BY grain, period
