-- Scores more than three interquartile ranges outside the quartiles.
SELECT domain, hospital_id, measure_id, snapshot_date, score,
       p25 - 3 * (p75 - p25) AS low_fence, p75 + 3 * (p75 - p25) AS high_fence,
       if(score < low_fence, 'low', 'high') AS side
FROM fact_measures_long JOIN measure_benchmarks USING (domain, measure_id, snapshot_date)
WHERE hospital_count >= 10 AND p25 <> p75
  AND greatest(low_fence - score, score - high_fence) > 0.000001
