-- The first row of each identified hospital in each snapshot.
SELECT * FROM silver_hospital_history
WHERE hospital_id IS NOT NULL
QUALIFY source_row = min(source_row) OVER (PARTITION BY hospital_id, snapshot_date)
