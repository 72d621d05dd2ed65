SELECT
    product_id,
    product_name,
    num_reviews,
    tt_review_points,
    COLUMNS('^pct_.*_star_review$'),
    most_ordered_day,
    is_public_holiday,
    tt_shipments,
    pct_early_shipments,
    pct_late_shipments,
    COLUMNS('_star_reviews$'),
    early_shipments,
    late_shipments,
    is_working_day
FROM product_figures
ORDER BY num_reviews DESC, product_id
LIMIT 1
