WITH compared AS (
    SELECT
        new.order_id,
        change_id,
        count(old.order_id) AS stored_rows,
        concat_ws(
            ',',
            if(bool_or(old.customer_id IS DISTINCT FROM new.customer_id), 'customer_id', NULL),
            if(bool_or(old.order_date IS DISTINCT FROM new.order_date), 'order_date', NULL),
            if(bool_or(old.product_id IS DISTINCT FROM new.product_id), 'product_id', NULL),
            if(bool_or(old.unit_price IS DISTINCT FROM new.unit_price), 'unit_price', NULL),
            if(bool_or(old.quantity IS DISTINCT FROM new.quantity), 'quantity', NULL),
            if(bool_or(old.total_price IS DISTINCT FROM new.total_price), 'total_price', NULL)
        ) AS differing
    FROM latest_order_changes AS new LEFT JOIN fact_orders AS old ON old.order_id = new.order_id
    GROUP BY 1, 2
)
SELECT
    order_id,
    change_id,
    CASE WHEN stored_rows = 0 THEN 'insert' WHEN differing = '' THEN 'unchanged' ELSE 'update' END
        AS action,
    if(stored_rows = 0, '', differing) AS changed_columns
FROM compared
