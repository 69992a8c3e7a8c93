-- The patient survey table over all rows, against the one over the rows loaded before the cutoff.
WITH base AS (
    SELECT padded(facility_id) AS id, hcahps_measure_id AS measure, snapshot_date AS released,
           min(source_row) AS stored_row
    FROM bronze_surveys WHERE ingested_at < TIMESTAMPTZ '2025-10-01 00:00:00+00' GROUP BY ALL)
SELECT s.* EXCLUDE (hospital_name, city),
       CASE WHEN stored_row IS NULL THEN 'inserted'
            WHEN stored_row = source_row THEN 'unchanged' ELSE 'updated' END AS action
FROM silver_surveys s
LEFT JOIN base ON hospital_id IS NOT DISTINCT FROM id AND hcahps_measure_id = measure
              AND snapshot_date = released
