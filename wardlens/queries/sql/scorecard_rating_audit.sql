-- Why each hospital is rated, unrated or repeated in the scorecard.
WITH dated AS (SELECT *, snapshot_date = max(snapshot_date) OVER () AS now FROM gold_fact_ratings)
SELECT hospital_id, count(*) FILTER (now) AS rating_rows,
       CASE WHEN rating_rows = 0 THEN 'absent_from_latest'
            WHEN bool_or(now AND r.has_overall_rating) THEN 'rated'
            WHEN NOT d.rating_eligible THEN 'not_eligible' ELSE 'rating_missing' END
           AS rating_status,
       first(hospital_overall_rating ORDER BY snapshot_date DESC, source_row)
           FILTER (r.has_overall_rating) AS last_rating,
       max(snapshot_date) FILTER (r.has_overall_rating) AS last_rated_date
FROM gold_dim_hospital d JOIN dated r USING (hospital_id)
GROUP BY hospital_id, d.rating_eligible
