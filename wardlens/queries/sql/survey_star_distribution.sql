-- The spread of patients' stars by state, topic and snapshot.
WITH placed AS (
    SELECT state, hcahps_measure_id, snapshot_date, patient_survey_star_rating AS stars,
           CASE WHEN number_of_completed_surveys > 0 THEN number_of_completed_surveys END AS weight
    FROM silver_surveys LEFT JOIN gold_dim_hospital USING (hospital_id)
    WHERE hospital_id IS NOT NULL AND stars IS NOT NULL AND hcahps_measure_id ILIKE '%star%')
SELECT state, hcahps_measure_id, snapshot_date,
       count(*) FILTER (stars = 1) AS stars_1, count(*) FILTER (stars = 2) AS stars_2,
       count(*) FILTER (stars = 3) AS stars_3, count(*) FILTER (stars = 4) AS stars_4,
       count(*) FILTER (stars = 5) AS stars_5, count(*) AS hospital_count,
       sum(weight * stars) / sum(weight) AS weighted_stars
FROM placed GROUP BY ALL
