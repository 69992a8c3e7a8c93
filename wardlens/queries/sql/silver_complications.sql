-- The first complication row of each hospital, measure and snapshot.
SELECT padded(facility_id) AS hospital_id, measure_id, snapshot_date,
       facility_name AS hospital_name, city_town AS city, number(score) AS score,
       number(lower_estimate) AS lower_estimate, number(higher_estimate) AS higher_estimate,
       stripped(compared_to_national) AS compared_to_national, source_row
FROM bronze_complications
WHERE measure_id IS NOT NULL
QUALIFY source_row = min(source_row) OVER (PARTITION BY hospital_id, measure_id, snapshot_date)
