-- A summary of each hospital's ratings over time.
SELECT hospital_id, count(*) AS rated_snapshots, arg_min(rating, snapshot_date) AS first_rating,
       arg_max(rating, snapshot_date) AS last_rating, avg(rating) AS avg_rating,
       count(*) FILTER (rating > previous_rating) AS upgrades,
       count(*) FILTER (rating < previous_rating) AS downgrades,
       length(list_max(string_split(
           string_agg(if(rating >= 4, 'H', ' '), '' ORDER BY snapshot_date), ' ')))
           AS longest_high_run
FROM rating_steps GROUP BY hospital_id
