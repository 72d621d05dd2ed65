WITH typed AS (
    SELECT
        review_id,
        product_id,
        coalesce(trim(review, ' '), '') AS text,
        if(text ~ '^-?[0-9]+$', try_cast(text AS INT), NULL) AS stars
    FROM staging_reviews
)
SELECT
    review_id,
    product_id,
    stars AS review,
    CASE
        WHEN product_id IS NULL THEN 'missing_product'
        WHEN text IN ('', 'NA', 'NaN', 'NULL') THEN 'missing_review'
        WHEN stars IS NULL THEN 'bad_review'
        ELSE 'accepted'
    END AS outcome
FROM typed
