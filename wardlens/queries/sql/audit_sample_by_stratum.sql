-- One hospital in twenty from each state and type, drawn by digest.
SELECT hospital_id, state, hospital_type, count(*) OVER stratum AS stratum_size,
       stratum_size / ceil(stratum_size / 20) AS weight
FROM gold_dim_hospital
WINDOW stratum AS (PARTITION BY state, hospital_type)
QUALIFY row_number() OVER (stratum ORDER BY sha256('audit1:' || hospital_id))
    <= ceil(stratum_size / 20)
