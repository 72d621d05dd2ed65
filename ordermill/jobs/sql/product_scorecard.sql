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
    pct_late_shipments
FROM product_figures
