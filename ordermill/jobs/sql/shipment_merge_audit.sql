WITH classified AS (
    SELECT
        *,
        CASE
            WHEN change_id < max(change_id) OVER so_far THEN 'outdated'
            WHEN drop_date > min(drop_date) OVER so_far THEN 'updated'
            WHEN shipment_id IN (SELECT shipment_id FROM fact_shipment_deliveries) THEN 'updated'
            ELSE 'inserted'
        END AS outcome
    FROM shipment_changes
    WINDOW so_far AS (PARTITION BY shipment_id ORDER BY drop_date)
)
SELECT
    drop_date,
    count(*) AS received,
    count(*) - count(DISTINCT change_id) AS repeated,
    count(DISTINCT change_id) FILTER (outcome = 'outdated') AS outdated,
    count(DISTINCT change_id) FILTER (outcome = 'inserted') AS inserted,
    count(DISTINCT change_id) FILTER (outcome = 'updated') AS updated
FROM classified
GROUP BY ALL
