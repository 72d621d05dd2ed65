SELECT DISTINCT * FROM order_changes
