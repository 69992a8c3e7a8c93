-- The patients' stars per hospital and snapshot.
WITH summary AS (
    SELECT hospital_id, snapshot_date, avg(patient_survey_star_rating) AS mean_stars,
           max(number_of_completed_surveys) AS total_surveys_completed,
           count(patient_survey_star_rating) AS measures_with_rating
    FROM silver_surveys
    WHERE hospital_id IS NOT NULL AND hcahps_measure_id ILIKE '%star%'
    GROUP BY ALL),
overall AS (SELECT * FROM silver_surveys WHERE hcahps_measure_id = 'H_STAR_RATING')
SELECT hospital_id, snapshot_date, thousandths(mean_stars) AS avg_star_rating,
       total_surveys_completed, measures_with_rating,
       patient_survey_star_rating AS overall_hcahps_star_rating
FROM summary LEFT JOIN overall USING (hospital_id, snapshot_date)
