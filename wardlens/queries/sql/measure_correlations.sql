-- The correlation of each two measures with 30 or more common observations.
WITH named AS (
    SELECT hospital_id, snapshot_date, domain || ':' || measure_id AS measure, score
    FROM fact_measures_long WHERE score IS NOT NULL)
SELECT a.measure AS measure_a, b.measure AS measure_b, count(*) AS pair_count,
       CASE WHEN min(a.score) < max(a.score) AND min(b.score) < max(b.score)
            THEN corr(a.score, b.score) END AS correlation
FROM named a JOIN named b USING (hospital_id, snapshot_date)
WHERE a.measure < b.measure
GROUP BY ALL HAVING pair_count >= 30
