-- Scorecard figures for all subsets of state, type and ownership.
SELECT grouping(state, hospital_type, hospital_ownership)::INTEGER AS rolled_up,
       state, hospital_type, hospital_ownership, count(*) AS hospital_count,
       count(hospital_overall_rating) AS rated_count,
       count(*) FILTER (hospital_overall_rating >= 4) AS high_performing,
       avg(hospital_overall_rating) AS avg_rating,
       avg(overall_hcahps_star_rating) AS avg_satisfaction
FROM gold_scorecard
GROUP BY CUBE (state, hospital_type, hospital_ownership)
HAVING count(*) > 0
