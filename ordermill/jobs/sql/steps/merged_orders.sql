SELECT *, NULL::BIGINT AS change_id FROM fact_orders ANTI JOIN order_changes USING (order_id)
UNION ALL BY NAME
SELECT * EXCLUDE (drop_date) FROM latest_order_changes
