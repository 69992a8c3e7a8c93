-- Verdicts found and missed by exact matching.
SELECT domain, snapshot_date, verdict,
       count(*) FILTER (compared_to_national = phrase) AS exact_count,
       count(*) FILTER (compared_to_national <> phrase) AS missed_count,
       count(DISTINCT hospital_id) FILTER (compared_to_national <> phrase) AS hospitals_affected
FROM national_comparisons
JOIN (VALUES ('worse', 'Worse than the national rate'),
             ('better', 'Better than the national rate')) phrases (verdict, phrase)
  ON lower(stripped(compared_to_national)) = lower(phrase)
GROUP BY ALL
