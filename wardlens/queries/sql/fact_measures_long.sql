-- The six silver measure tables as one.
WITH stacked (domain, hospital_id, measure_id, snapshot_date, score, case_count, source_row) AS (
    SELECT 'complications', hospital_id, measure_id, snapshot_date, score, NULL, source_row
    FROM silver_complications
    UNION ALL SELECT 'infections', hospital_id, measure_id, snapshot_date, score, NULL, source_row
    FROM silver_infections
    UNION ALL SELECT 'spending', hospital_id, measure_id, snapshot_date, score, NULL, source_row
    FROM silver_spending
    UNION ALL
    SELECT 'timely_care', hospital_id, measure_id, snapshot_date, score, sample, source_row
    FROM silver_timely_care
    UNION ALL
    SELECT 'unplanned_visits', hospital_id, measure_id, snapshot_date, score, denominator,
           source_row
    FROM silver_unplanned_visits
    UNION ALL
    SELECT 'surveys', hospital_id, hcahps_measure_id, snapshot_date,
           coalesce(patient_survey_star_rating, hcahps_answer_percent), number_of_completed_surveys,
           source_row
    FROM silver_surveys)
SELECT * FROM stacked WHERE hospital_id IS NOT NULL
