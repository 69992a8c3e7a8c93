-- The bronze rows that do not reach silver.
WITH keyed AS (
    SELECT *, min(source_row) OVER (PARTITION BY table_name, hospital_id, measure, snapshot_date)
                  AS first_row
    FROM bronze_origins)
SELECT table_name, source_row, snapshot_date, hospital_id,
       CASE WHEN table_name = 'bronze_hospitals'
                THEN if(hospital_type = 'Not Available', 'type_not_available', NULL)
            WHEN measure IS NULL THEN 'null_measure_id'
            WHEN source_row > first_row THEN 'repeated_key' END AS reason,
       if(reason = 'repeated_key', first_row, NULL) AS kept_source_row
FROM keyed WHERE reason IS NOT NULL
