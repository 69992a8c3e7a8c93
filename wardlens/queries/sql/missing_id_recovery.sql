-- The hospitals that fit each measure row without an id.
WITH lost AS (
    SELECT table_name, source_row, snapshot_date, nullif(titled(facility_name), '') AS clue_name,
           nullif(titled(city_town), '') AS clue_city
    FROM bronze_origins
    WHERE table_name <> 'bronze_hospitals' AND coalesce(stripped(facility_id), '') = '')
SELECT table_name, l.source_row, l.snapshot_date, count(DISTINCT h.hospital_id) AS candidate_count,
       if(candidate_count = 1, min(h.hospital_id), NULL) AS hospital_id
FROM lost l
LEFT JOIN silver_hospital_history h ON clue_name = hospital_name AND clue_city = city
      AND l.snapshot_date = h.snapshot_date AND h.hospital_id <> '000000'
GROUP BY table_name, l.source_row, l.snapshot_date
