SELECT
    DATE '2024-03-21' AS ingestion_date,
    count(*) FILTER (month(order_date) = 1)::INT AS tt_order_hol_jan,
    count(*) FILTER (month(order_date) = 2)::INT AS tt_order_hol_feb,
    count(*) FILTER (month(order_date) = 3)::INT AS tt_order_hol_mar,
    count(*) FILTER (month(order_date) = 4)::INT AS tt_order_hol_apr,
    count(*) FILTER (month(order_date) = 5)::INT AS tt_order_hol_may,
    count(*) FILTER (month(order_date) = 6)::INT AS tt_order_hol_jun,
    count(*) FILTER (month(order_date) = 7)::INT AS tt_order_hol_jul,
    count(*) FILTER (month(order_date) = 8)::INT AS tt_order_hol_aug,
    count(*) FILTER (month(order_date) = 9)::INT AS tt_order_hol_sep,
    count(*) FILTER (month(order_date) = 10)::INT AS tt_order_hol_oct,
    count(*) FILTER (month(order_date) = 11)::INT AS tt_order_hol_nov,
    count(*) FILTER (month(order_date) = 12)::INT AS tt_order_hol_dec
FROM fact_orders
WHERE year(order_date) = 2021 AND order_date::DATE IN (FROM public_holidays)
