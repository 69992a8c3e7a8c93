-- Patient satisfaction at each star rating.
SELECT stars AS hospital_overall_rating, half_up(satisfaction, 2) AS avg_satisfaction_stars,
       half_up(answers, 0) AS avg_surveys, hospital_count
FROM (SELECT stars, avg(patient_stars) AS satisfaction, avg(total_surveys_completed) AS answers,
             count(*) AS hospital_count
      FROM rated_hospitals WHERE patient_stars IS NOT NULL GROUP BY ALL)
ORDER BY stars
