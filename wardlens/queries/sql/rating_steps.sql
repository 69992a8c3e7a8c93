-- Each rated listing beside the hospital's rated listing before it.
SELECT hospital_id, snapshot_date, lag(snapshot_date) OVER in_time AS previous_date,
       lag(hospital_overall_rating) OVER in_time AS previous_rating,
       hospital_overall_rating AS rating
FROM hospital_listings
WHERE has_overall_rating
WINDOW in_time AS (PARTITION BY hospital_id ORDER BY snapshot_date)
