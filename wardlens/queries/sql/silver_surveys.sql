-- The first patient survey row of each hospital, measure and snapshot.
SELECT padded(facility_id) AS hospital_id, hcahps_measure_id, snapshot_date,
       facility_name AS hospital_name, city_town AS city,
       number(hcahps_answer_percent) AS hcahps_answer_percent,
       number(patient_survey_star_rating) AS patient_survey_star_rating,
       number(number_of_completed_surveys) AS number_of_completed_surveys, source_row
FROM bronze_surveys
WHERE hcahps_measure_id IS NOT NULL
QUALIFY source_row
    = min(source_row) OVER (PARTITION BY hospital_id, hcahps_measure_id, snapshot_date)
