SELECT
    (SELECT coalesce(max(review_id), 0) FROM staging_reviews)
        + row_number() OVER (ORDER BY drop_date, file_name, line_no) AS review_id,
    nullif(fields[1], '')::BIGINT AS product_id,
    nullif(fields[2], '') AS review
FROM data_lines
WHERE dataset = 'reviews' AND len(fields) = 2
    AND (fields[1] = '' OR fields[1] ~ '^ *-?[0-9]+ *$' AND try_cast(fields[1] AS BIGINT) IS NOT NULL)
