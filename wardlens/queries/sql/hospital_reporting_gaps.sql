-- Hospitals that are unlisted or lack a subject in a snapshot.
WITH sent AS (
    SELECT hospital_id, snapshot_date, list(DISTINCT domain) AS present, count(*) AS sent_rows,
           list(DISTINCT domain) FILTER (score IS NOT NULL) AS scored
    FROM fact_measures_long GROUP BY ALL),
pairs AS (
    SELECT hospital_id, snapshot_date, source_row IS NOT NULL AS listed,
           hospital_id IN (SELECT hospital_id FROM hospital_listings) AS ever_listed,
           list_filter(['complications', 'infections', 'spending', 'surveys', 'timely_care',
                        'unplanned_visits'],
                       lambda name: list_contains(present, name) IS NOT TRUE) AS missing_domains,
           list_sort(list_filter(coalesce(present, []),
                       lambda name: list_contains(scored, name) IS NOT TRUE)) AS unscored_domains,
           coalesce(sent_rows, 0) AS measure_rows
    FROM sent FULL JOIN hospital_listings USING (hospital_id, snapshot_date))
SELECT * FROM pairs WHERE NOT listed OR len(missing_domains) + len(unscored_domains) > 0
