-- The periods in which a hospital's description stayed the same.
WITH marked AS (
    SELECT *, [hospital_name, address, state, hospital_type, hospital_ownership, emergency_services]
                  AS description,
           description IS DISTINCT FROM lag(description)
               OVER (PARTITION BY hospital_id ORDER BY snapshot_date) AS starts
    FROM hospital_listings),
numbered AS (
    SELECT *, sum(starts::INTEGER) OVER (PARTITION BY hospital_id ORDER BY snapshot_date)::INTEGER
                  AS version_no
    FROM marked),
versions AS (
    SELECT hospital_id, version_no, hospital_name, address, state, hospital_type,
           hospital_ownership, emergency_services, min(snapshot_date) AS valid_from,
           count(*) AS snapshots_seen
    FROM numbered GROUP BY ALL)
SELECT * EXCLUDE (snapshots_seen),
       lead(valid_from) OVER (PARTITION BY hospital_id ORDER BY version_no) AS valid_to,
       valid_to IS NULL AS is_current, snapshots_seen
FROM versions
