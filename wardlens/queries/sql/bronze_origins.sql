-- The id and the origin of every row of the seven bronze tables.
WITH everything AS (
    SELECT 'bronze_hospitals' AS table_name, * FROM bronze_hospitals
    UNION ALL BY NAME SELECT 'bronze_complications' AS table_name, * FROM bronze_complications
    UNION ALL BY NAME SELECT 'bronze_surveys' AS table_name, * FROM bronze_surveys
    UNION ALL BY NAME SELECT 'bronze_infections' AS table_name, * FROM bronze_infections
    UNION ALL BY NAME SELECT 'bronze_timely_care' AS table_name, * FROM bronze_timely_care
    UNION ALL BY NAME SELECT 'bronze_unplanned_visits' AS table_name, * FROM bronze_unplanned_visits
    UNION ALL BY NAME SELECT 'bronze_spending' AS table_name, * FROM bronze_spending)
SELECT *, padded(facility_id) AS hospital_id, coalesce(measure_id, hcahps_measure_id) AS measure
FROM everything
