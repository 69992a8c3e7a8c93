-- The rows that each silver table reads and writes.
WITH written (table_name, source, rows_written, eligible_rows, rated_rows) AS (
    SELECT 'hospital_general_information_history', 'bronze_hospitals', count(*),
           count(*) FILTER (rating_eligible), count(*) FILTER (has_overall_rating)
    FROM silver_hospital_history
    UNION ALL SELECT 'hospital_general_information_latest', 'bronze_hospitals', count(*),
           count(*) FILTER (rating_eligible), count(*) FILTER (has_overall_rating)
    FROM silver_hospital_latest
    UNION ALL SELECT 'complications_and_deaths', 'bronze_complications', count(*), NULL, NULL
    FROM silver_complications
    UNION ALL SELECT 'hcahps', 'bronze_surveys', count(*), NULL, NULL FROM silver_surveys
    UNION ALL SELECT 'healthcare_associated_infections', 'bronze_infections', count(*), NULL, NULL
    FROM silver_infections
    UNION ALL SELECT 'timely_and_effective_care', 'bronze_timely_care', count(*), NULL, NULL
    FROM silver_timely_care
    UNION ALL SELECT 'unplanned_hospital_visits', 'bronze_unplanned_visits', count(*), NULL, NULL
    FROM silver_unplanned_visits
    UNION ALL SELECT 'medicare_spending', 'bronze_spending', count(*), NULL, NULL
    FROM silver_spending)
SELECT w.table_name, 'success' AS status, count(b.source_row) AS rows_read,
       count(DISTINCT b.snapshot_folder) AS snapshots_read, rows_written, eligible_rows, rated_rows
FROM written w LEFT JOIN bronze_origins b ON b.table_name = w.source
GROUP BY ALL
