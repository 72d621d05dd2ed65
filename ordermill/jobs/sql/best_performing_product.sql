SELECT
    DATE '2024-03-21' AS ingestion_date,
    product_name,
    most_ordered_day,
    is_working_day AS is_public_holiday,
    tt_review_points::INT AS tt_review_points,
    pct_one_star_review,
    pct_two_star_review,
    pct_three_star_review,
    pct_four_star_review,
    pct_five_star_review,
    pct_early_shipments,
    pct_late_shipments
FROM (FROM product_figures ORDER BY num_reviews DESC, product_id LIMIT 1)
WHERE is_working_day IS NOT NULL
