-- The dimension with the snapshot and row that each description comes from.
SELECT * EXCLUDE (hospital_overall_rating) FROM silver_hospital_latest WHERE hospital_id IS NOT NULL
