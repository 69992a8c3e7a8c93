-- The quality fact, with how each row is touched by the rows loaded from the cutoff on.
WITH loads AS (
    SELECT hospital_id, snapshot_date,
           avg((ingested_at >= TIMESTAMPTZ '2025-10-01 00:00:00+00')::INTEGER) AS later_share
    FROM bronze_origins
    WHERE measure_id IS NOT NULL AND table_name <> 'bronze_timely_care'
    GROUP BY ALL)
SELECT q.*, CASE later_share WHEN 1 THEN 'inserted' WHEN 0 THEN 'kept' ELSE 'refreshed' END AS action
FROM gold_fact_quality q JOIN loads USING (hospital_id, snapshot_date)
