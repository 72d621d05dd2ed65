SELECT product_id, min(product_name) AS product_name FROM dim_products GROUP BY ALL
