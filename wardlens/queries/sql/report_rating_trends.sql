-- The mean rating and the high performers of each snapshot.
SELECT snapshot_date, half_up(mean_stars, 3) AS avg_rating, hospitals_rated, high_performers
FROM (SELECT snapshot_date, avg(hospital_overall_rating) AS mean_stars, count(*) AS hospitals_rated,
             count(*) FILTER (hospital_overall_rating >= 4) AS high_performers
      FROM gold_fact_ratings WHERE has_overall_rating GROUP BY ALL)
ORDER BY snapshot_date
