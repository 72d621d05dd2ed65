WITH busiest AS (
    SELECT product_id, order_date::DATE AS most_ordered_day
    FROM fact_orders
    WHERE order_date IS NOT NULL
    GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY count(*) DESC, order_date::DATE) = 1
), shipped AS (
    SELECT product_id, count(*) AS total, count(*) FILTER (is_late) AS late FROM pairs GROUP BY ALL
)
SELECT
    review_figures.*,
    product_name,
    most_ordered_day,
    CASE WHEN calendar_dt IS NOT NULL
        THEN day_of_the_week_num BETWEEN 1 AND 5 AND working_day IS false END AS is_public_holiday,
    CASE WHEN calendar_dt IS NOT NULL THEN working_day IS NOT false END AS is_working_day,
    coalesce(total, 0) AS tt_shipments,
    coalesce(total - late, 0) AS early_shipments,
    coalesce(late, 0) AS late_shipments,
    (20000 * (total - late) + total) // (2 * total) / 100 AS pct_early_shipments,
    (20000 * late + total) // (2 * total) / 100 AS pct_late_shipments
FROM review_figures
LEFT JOIN product_names USING (product_id)
LEFT JOIN busiest USING (product_id)
LEFT JOIN shipped USING (product_id)
LEFT JOIN dim_dates ON calendar_dt = most_ordered_day
