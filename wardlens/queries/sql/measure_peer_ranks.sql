-- Each score's place in the nation and in its state.
SELECT domain, hospital_id, measure_id, snapshot_date, state, score,
       percent_rank() OVER (PARTITION BY domain, measure_id, snapshot_date ORDER BY score)
           AS national_percentile,
       if(state IS NULL, NULL, rank() OVER (in_state ORDER BY score)) AS state_rank,
       if(state IS NULL, NULL, count(*) OVER in_state) AS state_peers
FROM fact_measures_long LEFT JOIN gold_dim_hospital USING (hospital_id)
WHERE score IS NOT NULL
WINDOW in_state AS (PARTITION BY domain, measure_id, snapshot_date, state)
