-- The ten rated hospitals with the highest readmission scores.
SELECT hospital_name, state, hospital_type, hospital_overall_rating, readmission_avg_score,
       infections_avg_score, performance_tier
FROM rated_hospitals
WHERE readmission_avg_score + infections_avg_score IS NOT NULL
ORDER BY readmission_avg_score DESC, hospital_id, stars
LIMIT 10
