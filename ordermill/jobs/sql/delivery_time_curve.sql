WITH parcels AS (
    SELECT
        (delivery_date::DATE <= DATE '2022-09-05') IS true AS has_arrived,
        if(has_arrived, delivery_date::DATE, DATE '2022-09-05') - shipment_date::DATE AS days
    FROM fact_shipment_deliveries
    WHERE shipment_date::DATE <= DATE '2022-09-05'
        AND (delivery_date::DATE < shipment_date::DATE) IS NOT true
), durations AS (
    SELECT
        days::INT AS days_in_transit,
        (SELECT count(*) FROM parcels AS other WHERE other.days >= parcels.days) AS at_risk,
        count(*) FILTER (has_arrived) AS delivered,
        count(*) FILTER (NOT has_arrived) AS still_open
    FROM parcels
    GROUP BY days
)
SELECT *, 1 - product(1 - delivered / at_risk) OVER (ORDER BY days_in_transit) AS share_delivered
FROM durations
