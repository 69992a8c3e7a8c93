-- The ten largest moves per measure and snapshot.
WITH moves AS (
    SELECT *, lag(snapshot_date) OVER in_time AS previous_date,
           lag(score) OVER in_time AS previous_score,
           round(score - previous_score, 6) AS score_change
    FROM fact_measures_long WHERE score IS NOT NULL
    WINDOW in_time AS (PARTITION BY domain, hospital_id, measure_id ORDER BY snapshot_date))
SELECT domain, measure_id, snapshot_date,
       row_number() OVER (PARTITION BY domain, measure_id, snapshot_date
                          ORDER BY abs(score_change) DESC, hospital_id)::INTEGER AS place,
       hospital_id, previous_date, previous_score, score, score_change
FROM moves WHERE score_change <> 0 QUALIFY place <= 10
