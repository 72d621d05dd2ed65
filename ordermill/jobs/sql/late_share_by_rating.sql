WITH rated AS (
    SELECT product_id, (floor(2 * avg(review)) / 2)::DECIMAL(2, 1) AS rating_band
    FROM fact_reviews
    WHERE review BETWEEN 1 AND 5
    GROUP BY ALL
)
SELECT
    rating_band,
    count(DISTINCT product_id) AS products,
    count(order_id) AS tt_shipments,
    count(*) FILTER (is_late) AS late_shipments,
    (20000 * late_shipments + tt_shipments) // nullif(2 * tt_shipments, 0) / 100
        AS pct_late_shipments
FROM rated LEFT JOIN pairs USING (product_id)
GROUP BY rating_band
