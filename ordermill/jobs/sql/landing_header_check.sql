WITH expected AS (
    SELECT dataset, list(name ORDER BY place) AS usual FROM declared_columns GROUP BY ALL
), files AS (
    SELECT
        dataset,
        drop_date,
        file_name,
        any_value(fields) FILTER (line_no = 1) AS names,
        count(*) FILTER (line_no > 1 AND line <> '') AS data_lines
    FROM split_lines
    GROUP BY ALL
), compared AS (
    SELECT *, [name FOR name IN usual IF list_contains(names, name) IS NOT true] AS absent
    FROM files JOIN expected USING (dataset)
)
SELECT
    dataset,
    drop_date,
    file_name,
    CASE
        WHEN names IS NULL THEN 'no_header'
        WHEN len(absent) > 0 THEN 'missing'
        WHEN len(names) > len(usual) THEN 'extra'
        WHEN names <> usual THEN 'reordered'
        ELSE 'ok'
    END AS status,
    coalesce(array_to_string(absent, ','), '') AS missing_columns,
    data_lines
FROM compared
