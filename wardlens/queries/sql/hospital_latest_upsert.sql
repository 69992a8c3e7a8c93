-- The latest table over all rows, against the one over the rows loaded before the cutoff.
WITH base AS (
    SELECT hospital_id, source_row AS previous_source_row
    FROM silver_hospital_history
    WHERE source_row IN (SELECT source_row FROM bronze_hospitals
                         WHERE ingested_at < TIMESTAMPTZ '2025-10-01 00:00:00+00')
    QUALIFY row_number() OVER (PARTITION BY hospital_id
                               ORDER BY snapshot_date DESC, source_row) = 1)
SELECT l.*,
       CASE WHEN previous_source_row IS NULL THEN 'inserted'
            WHEN previous_source_row = source_row THEN 'unchanged' ELSE 'updated' END AS action,
       previous_source_row
FROM silver_hospital_latest l LEFT JOIN base b ON l.hospital_id IS NOT DISTINCT FROM b.hospital_id
