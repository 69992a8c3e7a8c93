-- Rating and satisfaction with and without emergency services.
SELECT emergency_services, hospital_count, half_up(mean_stars, 2) AS avg_rating,
       half_up(satisfaction, 2) AS avg_satisfaction
FROM (SELECT emergency_services, count(*) AS hospital_count, avg(stars) AS mean_stars,
             avg(patient_stars) AS satisfaction
      FROM rated_hospitals GROUP BY ALL)
ORDER BY avg_rating DESC, emergency_services NULLS LAST
