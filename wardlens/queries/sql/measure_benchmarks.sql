-- Exact national benchmarks per measure and snapshot.
SELECT domain, measure_id, snapshot_date, count(*) AS hospital_count, avg(score) AS mean_score,
       stddev_samp(score) AS stddev_score, min(score) AS min_score,
       quantile_cont(score, 0.25) AS p25, quantile_cont(score, 0.5) AS p50,
       quantile_cont(score, 0.75) AS p75, max(score) AS max_score
FROM fact_measures_long WHERE score IS NOT NULL GROUP BY ALL
