-- Runs of three or more snapshots worse than the nation.
WITH placed AS (
    SELECT *, dense_rank() OVER (PARTITION BY domain ORDER BY snapshot_date) AS place,
           max(snapshot_date) OVER (PARTITION BY domain) AS newest
    FROM national_comparisons),
runs AS (
    SELECT *, place - row_number() OVER (PARTITION BY domain, hospital_id, measure_id
                                         ORDER BY place) AS run
    FROM placed WHERE compared_to_national = 'Worse than the national rate')
SELECT domain, hospital_id, measure_id, min(snapshot_date) AS first_date,
       max(snapshot_date) AS last_date, count(*) AS run_length, last_date = newest AS ongoing
FROM runs GROUP BY domain, hospital_id, measure_id, run, newest HAVING run_length >= 3
