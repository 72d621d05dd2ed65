SELECT
    dataset,
    drop_date,
    file_name,
    count(*) AS data_lines,
    count(*) FILTER (reason IS NULL) AS accepted,
    count(*) FILTER (reason = 'header') AS bad_header,
    count(*) FILTER (reason = 'shape') AS bad_shape,
    count(*) FILTER (reason = 'value') AS bad_value,
    min(line_no) FILTER (reason IS NOT NULL) AS first_rejected_line,
    (20000 * count(reason) + count(*)) // (2 * count(*)) / 100 AS pct_rejected
FROM checked_lines
GROUP BY ALL
