-- Stars, measure counts and shares of better measures per listing.
WITH counts AS (
    SELECT source_row,
           number(count_of_facility_mort_measures) AS count_of_facility_mort_measures,
           number(count_of_mort_measures_better) AS count_of_mort_measures_better,
           number(count_of_mort_measures_worse) AS count_of_mort_measures_worse,
           number(count_of_facility_safety_measures) AS count_of_facility_safety_measures,
           number(count_of_safety_measures_better) AS count_of_safety_measures_better,
           number(count_of_safety_measures_worse) AS count_of_safety_measures_worse,
           number(count_of_facility_readm_measures) AS count_of_facility_readm_measures,
           number(count_of_readm_measures_better) AS count_of_readm_measures_better,
           number(count_of_readm_measures_worse) AS count_of_readm_measures_worse
    FROM bronze_hospitals),
shares AS (
    SELECT *,
           count_of_mort_measures_better / nullif(count_of_facility_mort_measures, 0) AS mort,
           count_of_safety_measures_better / nullif(count_of_facility_safety_measures, 0) AS safety,
           count_of_readm_measures_better / nullif(count_of_facility_readm_measures, 0) AS readm
    FROM counts)
SELECT source_row, hospital_id, hospital_name, state, hospital_type, snapshot_date,
       hospital_overall_rating, rating_eligible, has_overall_rating, COLUMNS('^count_of_'),
       thousandths(mort) AS mort_better_pct, thousandths(safety) AS safety_better_pct,
       thousandths(readm) AS readm_better_pct
FROM silver_hospital_history JOIN shares USING (source_row)
WHERE hospital_id IS NOT NULL
