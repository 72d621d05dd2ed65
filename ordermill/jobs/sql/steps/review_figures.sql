-- Percentages are rounded half up in whole numbers, which no floating-point error can disturb.
SELECT
    product_id,
    count(*) AS num_reviews,
    sum(review)::BIGINT AS tt_review_points,
    count(*) FILTER (review = 1) AS one_star_reviews,
    count(*) FILTER (review = 2) AS two_star_reviews,
    count(*) FILTER (review = 3) AS three_star_reviews,
    count(*) FILTER (review = 4) AS four_star_reviews,
    count(*) FILTER (review = 5) AS five_star_reviews,
    (20000 * one_star_reviews + num_reviews) // (2 * num_reviews) / 100 AS pct_one_star_review,
    (20000 * two_star_reviews + num_reviews) // (2 * num_reviews) / 100 AS pct_two_star_review,
    (20000 * three_star_reviews + num_reviews) // (2 * num_reviews) / 100 AS pct_three_star_review,
    (20000 * four_star_reviews + num_reviews) // (2 * num_reviews) / 100 AS pct_four_star_review,
    (20000 * five_star_reviews + num_reviews) // (2 * num_reviews) / 100 AS pct_five_star_review
FROM fact_reviews
GROUP BY product_id
