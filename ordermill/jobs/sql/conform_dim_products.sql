SELECT product_id, coalesce(name, 'product ' || product_id) AS product_name,
       name IS NULL AS is_placeholder, catalogue_rows
FROM (
    SELECT product_id, count(is_listed) AS catalogue_rows,
           min(name) FILTER (length(name) BETWEEN 1 AND 50) AS name
    FROM (SELECT product_id, trim(product_name, ' ') AS name, true AS is_listed FROM dim_products
          UNION ALL BY NAME SELECT product_id FROM fact_orders
          UNION ALL BY NAME SELECT product_id FROM fact_reviews)
    GROUP BY product_id)
