SELECT
    (row_number() OVER (ORDER BY num_reviews DESC, product_id))::INT AS place,
    product_id,
    product_name,
    num_reviews,
    tt_review_points,
    tt_review_points / num_reviews AS mean_review
FROM review_figures LEFT JOIN product_names USING (product_id)
QUALIFY place <= 10
