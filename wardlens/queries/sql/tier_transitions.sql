-- Moves between tiers from one snapshot to the next.
WITH moves AS (
    SELECT *, was.hospital_overall_rating AS old_stars, becomes.hospital_overall_rating AS new_stars
    FROM hospital_listing_steps),
counted AS (
    SELECT snapshot_date, if(was IS NULL, 'Absent', tier(old_stars)) AS from_tier,
           if(becomes IS NULL, 'Absent', tier(new_stars)) AS to_tier, previous_date,
           count(*) AS hospital_count
    FROM moves GROUP BY ALL)
SELECT *, hospital_count / sum(hospital_count) OVER (PARTITION BY snapshot_date, from_tier) AS share
FROM counted
