SELECT *, count(*) OVER (PARTITION BY order_id) > 1 AS has_conflict
FROM (SELECT *, count(*) AS copies FROM fact_orders GROUP BY ALL)
