SELECT * FROM shipment_changes
QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY change_id DESC) = 1
