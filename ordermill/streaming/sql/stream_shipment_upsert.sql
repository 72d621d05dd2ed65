SELECT *, NULL::BIGINT AS change_id
FROM fact_shipment_deliveries ANTI JOIN shipment_changes USING (shipment_id)
UNION ALL BY NAME
SELECT * EXCLUDE (drop_date) FROM latest_shipment_changes
