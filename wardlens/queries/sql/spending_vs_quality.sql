-- Mean outcomes by spending quintile.
WITH placed AS (
    SELECT *, (1 + 5 * (rank() OVER (peers ORDER BY medicare_spending_score) - 1)
                   // count(*) OVER peers)::INTEGER AS quintile
    FROM gold_fact_quality WHERE medicare_spending_score IS NOT NULL
    WINDOW peers AS (PARTITION BY snapshot_date))
SELECT snapshot_date, quintile, count(*) AS hospital_count,
       min(medicare_spending_score) AS min_spending, max(medicare_spending_score) AS max_spending,
       avg(complications_avg_score) AS avg_complications,
       avg(readmission_avg_score) AS avg_readmission,
       avg(overall_hcahps_star_rating) AS avg_satisfaction
FROM placed LEFT JOIN gold_fact_satisfaction USING (hospital_id, snapshot_date)
GROUP BY ALL
