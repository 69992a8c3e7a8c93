-- Each hospital's listings on two neighbouring dates, either of which may be missing.
WITH steps AS (
    SELECT lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous_date, snapshot_date
    FROM hospital_listings GROUP BY snapshot_date QUALIFY previous_date IS NOT NULL),
older AS (
    SELECT s.*, hospital_id, l AS was
    FROM steps s JOIN hospital_listings l ON l.snapshot_date = s.previous_date),
newer AS (
    SELECT s.*, hospital_id, l AS becomes
    FROM steps s JOIN hospital_listings l ON l.snapshot_date = s.snapshot_date)
SELECT * FROM older FULL JOIN newer USING (hospital_id, previous_date, snapshot_date)
