-- The texts in numeric columns that are no numbers, by shape.
SELECT table_name, column_name, regexp_replace(cell_text, '[0-9]+', '9', 'g') AS shape,
       count(*) AS value_count, min(cell_text) AS example
FROM bronze_cells
WHERE cell_text IS NOT NULL AND number(cell_text) IS NULL
  AND (starts_with(column_name, 'count_') OR column_name IN (
       'hospital_overall_rating', 'score', 'lower_estimate', 'higher_estimate', 'sample',
       'denominator', 'hcahps_answer_percent', 'patient_survey_star_rating',
       'number_of_completed_surveys'))
GROUP BY ALL
