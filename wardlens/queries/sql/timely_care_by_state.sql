-- Case-weighted timely care scores by state and for the nation.
WITH placed AS (
    SELECT t.*, state, CASE WHEN score IS NOT NULL AND sample > 0 THEN sample END AS weight
    FROM silver_timely_care t LEFT JOIN gold_dim_hospital USING (hospital_id)
    WHERE hospital_id IS NOT NULL),
nation AS (
    SELECT measure_id, snapshot_date, sum(weight * score) / sum(weight) AS national_score
    FROM placed GROUP BY ALL)
SELECT state, measure_id, snapshot_date, count(*) AS hospital_count, count(score) AS scored_count,
       coalesce(sum(weight), 0) AS total_sample,
       sum(weight * score) / sum(weight) AS weighted_score, national_score
FROM placed JOIN nation USING (measure_id, snapshot_date)
GROUP BY ALL
