-- The ten states with the highest mean rating.
SELECT state, hospitals AS total_hospitals, half_up(mean_stars, 2) AS avg_rating,
       high AS high_performing_count
FROM (SELECT state, count(*) AS hospitals, avg(stars) AS mean_stars,
             count(*) FILTER (stars >= 4) AS high
      FROM rated_hospitals GROUP BY ALL)
ORDER BY avg_rating DESC, state NULLS LAST
LIMIT 10
