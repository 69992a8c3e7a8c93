-- One current description per hospital.
SELECT * EXCLUDE (hospital_overall_rating, snapshot_date, source_row)
FROM silver_hospital_latest
WHERE hospital_id IS NOT NULL
