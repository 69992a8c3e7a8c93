-- The hospitals added, removed or changed by each snapshot.
SELECT hospital_id, snapshot_date, previous_date,
       CASE WHEN was IS NULL THEN 'added' WHEN becomes IS NULL THEN 'removed' ELSE 'changed' END
           AS change_type,
       list_filter(['address', 'city', 'county', 'emergency_services', 'hospital_name',
                    'hospital_overall_rating', 'hospital_ownership', 'hospital_type', 'phone',
                    'state', 'zip'],
                   lambda name: (to_json(was) -> name) <> (to_json(becomes) -> name))
           AS changed_columns
FROM hospital_listing_steps
WHERE change_type <> 'changed' OR len(changed_columns) > 0
