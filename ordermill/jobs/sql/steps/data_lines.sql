-- The non-empty lines after the first, each with the column names of its file.
SELECT data.*, header.fields AS names
FROM split_lines AS data
LEFT JOIN (FROM split_lines WHERE line_no = 1) AS header USING (dataset, drop_date, file_name)
WHERE data.line_no > 1 AND data.line <> ''
