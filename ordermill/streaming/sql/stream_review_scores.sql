SELECT
    product_id,
    num_reviews,
    tt_review_points,
    COLUMNS('^pct_.*_star_review$'),
    row_number() OVER (ORDER BY num_reviews DESC, product_id) = 1 AS is_best
FROM review_figures
