-- Ratings and tiers by kind of owner.
SELECT hospital_ownership, hospital_count, half_up(mean_stars, 2) AS avg_rating, high_performing,
       below_average
FROM (SELECT hospital_ownership, count(*) AS hospital_count, avg(stars) AS mean_stars,
             count(*) FILTER (stars >= 4) AS high_performing,
             count(*) FILTER (stars < 4 AND stars <> 3) AS below_average
      FROM rated_hospitals GROUP BY ALL)
ORDER BY avg_rating DESC, hospital_ownership NULLS LAST
