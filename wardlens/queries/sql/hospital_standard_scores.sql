-- The mean standard score of each hospital and snapshot in five subjects.
WITH figures AS (
    SELECT domain, hospital_id, measure_id, snapshot_date, score
    FROM fact_measures_long WHERE domain NOT IN ('surveys', 'timely_care')
    UNION ALL
    SELECT 'surveys', hospital_id, hcahps_measure_id, snapshot_date, patient_survey_star_rating
    FROM silver_surveys WHERE hospital_id IS NOT NULL),
standardised AS (
    SELECT *, (score - avg(score) OVER peers) / stddev_samp(score) OVER peers AS z
    FROM figures WHERE score IS NOT NULL
    WINDOW peers AS (PARTITION BY domain, measure_id, snapshot_date)
    QUALIFY min(score) OVER peers < max(score) OVER peers)
SELECT hospital_id, snapshot_date,
       avg(z) FILTER (domain = 'complications') AS complications_z,
       avg(z) FILTER (domain = 'infections') AS infections_z,
       avg(z) FILTER (domain = 'unplanned_visits') AS readmission_z,
       avg(z) FILTER (domain = 'spending') AS spending_z,
       avg(z) FILTER (domain = 'surveys') AS satisfaction_z,
       count(*) AS measure_count
FROM standardised GROUP BY ALL
