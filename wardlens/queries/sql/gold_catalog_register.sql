-- Rows and hospitals per gold table and snapshot.
WITH stored (table_name, snapshot_date, hospital_id) AS (
    SELECT 'dim_hospital', 'ALL', hospital_id FROM gold_dim_hospital
    UNION ALL SELECT 'fact_hospital_ratings', snapshot_date, hospital_id FROM gold_fact_ratings
    UNION ALL SELECT 'fact_quality_metrics', snapshot_date, hospital_id FROM gold_fact_quality
    UNION ALL SELECT 'fact_patient_satisfaction', snapshot_date, hospital_id
    FROM gold_fact_satisfaction
    UNION ALL SELECT 'gold_hospital_scorecard', scorecard_date, hospital_id FROM gold_scorecard)
SELECT table_name, snapshot_date, count(*) AS row_count,
       count(DISTINCT hospital_id) AS hospital_count
FROM stored GROUP BY ALL
