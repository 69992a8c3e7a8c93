-- Rows checked and failed per check and snapshot.
WITH outcomes (check_name, snapshot_date, checked, holds) AS (
    SELECT 'id_format', snapshot_date, true,
           (regexp_full_match(hospital_id, '[0-9A-Z]{6}') AND hospital_id <> '000000') IS TRUE
    FROM silver_hospital_history
    UNION ALL SELECT 'listed_once', snapshot_date, hospital_id IS NOT NULL,
           count(*) OVER (PARTITION BY hospital_id, snapshot_date) = 1
    FROM silver_hospital_history
    UNION ALL SELECT 'rating_range', snapshot_date, has_overall_rating,
           hospital_overall_rating IN (1, 2, 3, 4, 5)
    FROM silver_hospital_history
    UNION ALL SELECT 'score_in_interval', snapshot_date,
           score + lower_estimate + higher_estimate IS NOT NULL,
           score BETWEEN lower_estimate AND higher_estimate
    FROM silver_complications
    UNION ALL SELECT 'percent_range', snapshot_date, hcahps_answer_percent IS NOT NULL,
           hcahps_answer_percent BETWEEN 0 AND 100
    FROM silver_surveys
    UNION ALL SELECT 'known_hospital', snapshot_date, hospital_id IS NOT NULL,
           hospital_id IN (SELECT hospital_id FROM gold_dim_hospital)
    FROM silver_surveys)
SELECT check_name, snapshot_date, count(*) FILTER (checked) AS rows_checked,
       count(*) FILTER (checked AND NOT holds) AS rows_failed, rows_failed = 0 AS passed
FROM outcomes GROUP BY check_name, snapshot_date
