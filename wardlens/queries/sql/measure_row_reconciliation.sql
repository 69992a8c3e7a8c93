-- The measure rows of each layer, and what is lost between them.
WITH traced AS (
    SELECT b.table_name, b.snapshot_date, b.hospital_id, reason, g.source_row AS in_gold
    FROM bronze_origins b
    LEFT JOIN silver_rejected_rows USING (table_name, source_row)
    LEFT JOIN fact_measures_long g
           ON b.table_name = 'bronze_' || domain AND b.source_row = g.source_row
    WHERE b.table_name <> 'bronze_hospitals')
SELECT table_name, snapshot_date, count(*) AS bronze_rows,
       count(*) FILTER (reason = 'null_measure_id') AS without_measure,
       count(*) FILTER (reason = 'repeated_key') AS repeats,
       count(*) FILTER (reason IS NULL) AS silver_rows,
       count(*) FILTER (reason IS NULL AND hospital_id IS NULL) AS without_hospital,
       count(in_gold) AS gold_rows
FROM traced GROUP BY ALL
