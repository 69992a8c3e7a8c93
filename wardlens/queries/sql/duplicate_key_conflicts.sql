-- Measure keys whose repeats hold different scores.
WITH parsed AS (
    SELECT replace(table_name, 'bronze_', '') AS domain, hospital_id, measure, snapshot_date,
           source_row,
           coalesce(number(score), number(patient_survey_star_rating),
                    number(hcahps_answer_percent)) AS figure
    FROM bronze_origins WHERE hospital_id IS NOT NULL AND measure IS NOT NULL)
SELECT domain, hospital_id, measure AS measure_id, snapshot_date, count(*) AS row_count,
       count(DISTINCT [figure]) AS distinct_scores, first(figure ORDER BY source_row) AS kept_score,
       min(figure) AS min_score, max(figure) AS max_score
FROM parsed GROUP BY ALL HAVING distinct_scores > 1
