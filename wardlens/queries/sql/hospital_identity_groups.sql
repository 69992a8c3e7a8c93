-- The groups of hospitals that chains of shared phones and sites connect.
WITH RECURSIVE listed AS (
    SELECT *, regexp_replace(phone, '[^0-9]', '', 'g') AS digits
    FROM silver_hospital_history WHERE hospital_id <> '000000'),
contacts AS (
    SELECT hospital_id, [digits] AS contact FROM listed WHERE length(digits) = 10
    UNION
    SELECT hospital_id, [address, city, state] FROM listed
    WHERE address NOT IN ('', 'Not Available') AND city NOT IN ('', 'Not Available')
      AND state NOT IN ('', 'Not Available')),
links AS (
    SELECT DISTINCT a.hospital_id AS one, b.hospital_id AS other
    FROM contacts a JOIN contacts b USING (contact)),
reached (hospital_id, member) AS (
    SELECT hospital_id, hospital_id FROM listed
    UNION
    SELECT hospital_id, other FROM reached JOIN links ON member = one)
SELECT hospital_id, min(member) AS group_id, count(DISTINCT member) AS group_size
FROM reached GROUP BY hospital_id
