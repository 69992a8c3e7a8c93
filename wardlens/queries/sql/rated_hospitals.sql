-- The scorecard's rows that have a rating.
SELECT *, hospital_overall_rating AS stars, overall_hcahps_star_rating AS patient_stars
FROM gold_scorecard WHERE performance_tier <> 'Unrated'
