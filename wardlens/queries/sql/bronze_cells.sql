-- Every value of every source column of the seven bronze tables.
WITH everything AS (
    SELECT 'bronze_hospitals' AS table_name, snapshot_date, to_json(t) AS cells
    FROM bronze_hospitals t
    UNION ALL SELECT 'bronze_complications', snapshot_date, to_json(t) FROM bronze_complications t
    UNION ALL SELECT 'bronze_surveys', snapshot_date, to_json(t) FROM bronze_surveys t
    UNION ALL SELECT 'bronze_infections', snapshot_date, to_json(t) FROM bronze_infections t
    UNION ALL SELECT 'bronze_timely_care', snapshot_date, to_json(t) FROM bronze_timely_care t
    UNION ALL SELECT 'bronze_unplanned_visits', snapshot_date, to_json(t)
    FROM bronze_unplanned_visits t
    UNION ALL SELECT 'bronze_spending', snapshot_date, to_json(t) FROM bronze_spending t),
entries AS (
    SELECT table_name, snapshot_date, unnest(map_entries(cells::MAP(VARCHAR, VARCHAR))) AS cell
    FROM everything)
SELECT table_name, snapshot_date, cell.key AS column_name, cell.value AS cell_text
FROM entries
WHERE cell.key NOT IN ('source_row', 'snapshot_date', 'snapshot_folder', 'ingested_at',
                       'source_file')
