-- Four summaries per hospital and snapshot, joined so that none is lost.
WITH c AS (
    SELECT hospital_id, snapshot_date, avg(score) AS c_mean, count(*) AS measures,
           count(*) FILTER (compared_to_national = 'Worse than the national rate') AS worse,
           count(*) FILTER (compared_to_national = 'Better than the national rate') AS better
    FROM silver_complications GROUP BY ALL),
i AS (
    SELECT hospital_id, snapshot_date, avg(score) AS i_mean, count(*) AS measures
    FROM silver_infections GROUP BY ALL),
u AS (
    SELECT hospital_id, snapshot_date, avg(score) AS u_mean,
           count(*) FILTER (compared_to_national = 'Worse than the national rate') AS worse,
           count(*) FILTER (compared_to_national = 'Better than the national rate') AS better
    FROM silver_unplanned_visits GROUP BY ALL),
s AS (SELECT hospital_id, snapshot_date, avg(score) AS s_mean FROM silver_spending GROUP BY ALL)
SELECT hospital_id, snapshot_date,
       thousandths(c_mean) AS complications_avg_score, c.measures AS complications_measures_count,
       c.worse AS complications_worse_count, c.better AS complications_better_count,
       thousandths(i_mean) AS infections_avg_score, i.measures AS infections_measure_count,
       thousandths(u_mean) AS readmission_avg_score,
       u.worse AS readmission_worse_count, u.better AS readmission_better_count,
       thousandths(s_mean) AS medicare_spending_score
FROM c FULL JOIN i USING (hospital_id, snapshot_date)
       FULL JOIN u USING (hospital_id, snapshot_date)
       FULL JOIN s USING (hospital_id, snapshot_date)
WHERE hospital_id IS NOT NULL
