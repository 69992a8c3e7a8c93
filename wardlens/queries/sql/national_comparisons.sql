-- The identified silver rows that carry a comparison with the nation.
SELECT 'complications' AS domain, hospital_id, measure_id, snapshot_date, compared_to_national
FROM silver_complications WHERE hospital_id IS NOT NULL
UNION ALL
SELECT 'unplanned_visits', hospital_id, measure_id, snapshot_date, compared_to_national
FROM silver_unplanned_visits WHERE hospital_id IS NOT NULL
