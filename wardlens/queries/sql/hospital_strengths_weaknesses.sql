-- Each hospital's three best and three worst standings among the nation's scores.
SELECT hospital_id, snapshot_date, if(standing > 0.5, 'strength', 'weakness') AS side,
       (row_number() OVER (
           PARTITION BY hospital_id, snapshot_date, standing > 0.5
           ORDER BY if(standing > 0.5, -standing, standing), domain, measure_id
       ))::INTEGER AS place,
       domain, measure_id, score, standing, peer_count
FROM (
    SELECT *, count(*) OVER peers AS peer_count,
           (rank() OVER from_worst - 1 + count(*) OVER from_worst) / 2 / count(*) OVER peers
               AS standing
    FROM (
        SELECT *, CASE
            WHEN domain IN ('complications', 'unplanned_visits', 'spending') THEN -score
            WHEN regexp_matches(measure_id, '_(RATIO|MIN|LOW|WALKOUT_PCT)$') THEN -score
            WHEN regexp_matches(measure_id, '_(STARS|RATING|TOP|PCT)$') THEN score
        END AS merit
        FROM fact_measures_long
    )
    WHERE merit IS NOT NULL
    WINDOW peers AS (PARTITION BY domain, measure_id, snapshot_date),
           from_worst AS (PARTITION BY domain, measure_id, snapshot_date ORDER BY merit)
)
WHERE standing != 0.5
QUALIFY place <= 3
