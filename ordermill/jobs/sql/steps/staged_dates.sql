-- Each date text of the staging tables that can be read, with its value.
SELECT DISTINCT text, try_cast(trim(text, ' ') AS TIMESTAMP) AS value
FROM (
    SELECT order_date AS text FROM staging_orders
    UNION SELECT unnest([shipment_date, delivery_date]) FROM staging_shipment_deliveries
)
WHERE text IS NULL
    OR trim(text, ' ') IN ('', 'NA', 'NaN', 'NULL')
    OR trim(text, ' ') ~ '^[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3])(:[0-5][0-9]){2})?$'
        AND year(try_cast(trim(text, ' ') AS TIMESTAMP)) > 0
