-- Row and coverage figures of the gold tables.
SELECT 'dim_hospital' AS table_name, unnest(['rows', 'states', 'hospital_types']) AS metric,
       unnest([count(*), count(DISTINCT state), count(DISTINCT hospital_type)])::DOUBLE
           AS metric_value
FROM gold_dim_hospital
UNION ALL
SELECT 'fact_hospital_ratings', unnest(['rows', 'snapshots', 'avg_rating']),
       unnest([count(*), count(DISTINCT snapshot_date), avg(hospital_overall_rating)])
FROM gold_fact_ratings
UNION ALL
SELECT 'fact_quality_metrics', unnest(['rows', 'hospitals']),
       unnest([count(*), count(DISTINCT hospital_id)])
FROM gold_fact_quality
UNION ALL
SELECT 'fact_patient_satisfaction', unnest(['rows', 'hospitals']),
       unnest([count(*), count(DISTINCT hospital_id)])
FROM gold_fact_satisfaction
UNION ALL
SELECT 'gold_hospital_scorecard', coalesce('tier:' || performance_tier, 'rows'), count(*)
FROM gold_scorecard GROUP BY ROLLUP (performance_tier)
