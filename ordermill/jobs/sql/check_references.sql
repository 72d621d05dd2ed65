SELECT 'order_product' AS relation, product_id::TEXT AS missing_value, count(*) AS row_count
FROM fact_orders ANTI JOIN dim_products USING (product_id) GROUP BY ALL
UNION ALL
SELECT 'review_product', product_id::TEXT, count(*)
FROM fact_reviews ANTI JOIN dim_products USING (product_id) GROUP BY ALL
UNION ALL
SELECT 'shipment_order', order_id::TEXT, count(*)
FROM fact_shipment_deliveries ANTI JOIN fact_orders USING (order_id) GROUP BY ALL
UNION ALL
SELECT 'order_day', order_date::DATE::TEXT, count(*)
FROM fact_orders ANTI JOIN dim_dates ON calendar_dt = order_date::DATE
WHERE order_date IS NOT NULL GROUP BY ALL
