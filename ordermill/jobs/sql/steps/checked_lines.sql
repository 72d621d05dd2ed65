-- Each data line with its values in the order of the fact table, and why it is rejected, if it is.
WITH cells AS (
    SELECT *, trim(fields[list_position(names, name)], ' ') AS value
    FROM data_lines JOIN declared_columns USING (dataset)
), classified AS (
    SELECT
        *,
        value IN ('', 'NA', 'NaN', 'NULL') AS is_missing,
        CASE
            WHEN is_missing THEN kind IN ('price', 'timestamp')
            WHEN kind = 'price' THEN
                value ~ '^-?[0-9]+(\.[0-9]+)?$' AND isfinite(try_cast(value AS DOUBLE)) IS true
            WHEN kind = 'timestamp' THEN
                value ~ '^[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3])(:[0-5][0-9]){2})?$'
                AND value NOT LIKE '0000%' AND try_cast(value AS TIMESTAMP) IS NOT NULL
            WHEN kind = 'int' THEN value ~ '^-?[0-9]+$' AND try_cast(value AS INT) IS NOT NULL
            ELSE value ~ '^-?[0-9]+$' AND try_cast(value AS BIGINT) IS NOT NULL
        END AS is_good
    FROM cells
)
SELECT
    dataset,
    drop_date,
    file_name,
    line_no,
    CASE
        WHEN NOT bool_and(coalesce(len([n FOR n IN names IF n = name]) = 1, false)) THEN 'header'
        WHEN bool_or(len(fields) IS DISTINCT FROM len(names)) THEN 'shape'
        WHEN NOT bool_and(is_good) THEN 'value'
    END AS reason,
    if(reason = 'value', arg_min(name, place) FILTER (NOT is_good), NULL) AS bad_column,
    line,
    list(if(is_missing, NULL, value) ORDER BY place) AS texts
FROM classified
GROUP BY dataset, drop_date, file_name, line_no, line
