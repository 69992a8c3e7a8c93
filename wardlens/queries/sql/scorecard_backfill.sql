-- The scorecard at every snapshot, from the rows up to that snapshot.
WITH described AS (
    SELECT h.* EXCLUDE (hospital_overall_rating, snapshot_date, source_row), d.snapshot_date
    FROM (SELECT DISTINCT snapshot_date FROM gold_fact_ratings) d
    JOIN silver_hospital_history h ON h.snapshot_date <= d.snapshot_date
    WHERE hospital_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY hospital_id, d.snapshot_date
                               ORDER BY h.snapshot_date DESC, source_row) = 1)
SELECT d.* EXCLUDE (snapshot_date),
       hospital_overall_rating, mort_better_pct, safety_better_pct, readm_better_pct,
       complications_avg_score, infections_avg_score, readmission_avg_score,
       medicare_spending_score, complications_worse_count, readmission_worse_count,
       overall_hcahps_star_rating, avg_star_rating, total_surveys_completed,
       tier(hospital_overall_rating) AS performance_tier, d.snapshot_date AS scorecard_date
FROM described d
LEFT JOIN gold_fact_ratings USING (hospital_id, snapshot_date)
LEFT JOIN gold_fact_quality USING (hospital_id, snapshot_date)
LEFT JOIN gold_fact_satisfaction USING (hospital_id, snapshot_date)
