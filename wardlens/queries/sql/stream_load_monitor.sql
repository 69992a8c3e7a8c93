-- Rows and missing ids per table, UTC day of loading and snapshot.
WITH daily AS (
    SELECT table_name, make_timestamp(epoch_us(ingested_at))::DATE AS load_day, snapshot_date,
           count(*) AS row_count, count(*) - count(facility_id) AS null_id_count
    FROM bronze_origins GROUP BY ALL)
SELECT *, (load_day - min(load_day) OVER (PARTITION BY table_name, snapshot_date))::INTEGER
              AS days_late
FROM daily
