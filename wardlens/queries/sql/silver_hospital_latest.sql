-- Each hospital's newest valid row.
SELECT * FROM silver_hospital_history
QUALIFY row_number() OVER (PARTITION BY hospital_id ORDER BY snapshot_date DESC, source_row) = 1
