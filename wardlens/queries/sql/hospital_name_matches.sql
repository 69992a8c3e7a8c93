-- Hospitals of one town whose plain names are at most two edits apart. DuckDB counts edits in
-- bytes, so the characters of each pair are first numbered within the ASCII range.
WITH named AS (
    SELECT hospital_id, state, city,
           regexp_extract_all(lower(hospital_name), '[\pL\p{Nd}]') AS letters
    FROM gold_dim_hospital WHERE hospital_id <> '000000' AND len(letters) > 0),
pairs AS (
    SELECT a.hospital_id AS hospital_id_a, b.hospital_id AS hospital_id_b, state, city,
           a.letters AS one, b.letters AS other, list_distinct(a.letters || b.letters) AS alphabet
    FROM named a JOIN named b USING (state, city) WHERE a.hospital_id < b.hospital_id)
SELECT hospital_id_a, hospital_id_b, state, city,
       levenshtein(array_to_string([chr(list_position(alphabet, x)) FOR x IN one], ''),
                   array_to_string([chr(list_position(alphabet, x)) FOR x IN other], ''))::INTEGER
           AS edit_distance
FROM pairs WHERE edit_distance <= 2
