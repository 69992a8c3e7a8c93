-- Each snapshot's mean rating over the rows loaded up to each of its load days.
WITH rated AS (
    SELECT r.snapshot_date, r.hospital_overall_rating AS stars,
           make_timestamp(epoch_us(ingested_at))::DATE AS loaded_on
    FROM gold_fact_ratings r JOIN bronze_hospitals USING (source_row) WHERE has_overall_rating),
so_far AS (
    SELECT snapshot_date, count(DISTINCT loaded_on)::INTEGER - 1 AS revision, load_day,
           count(*) FILTER (loaded_on = load_day) AS ratings_added, count(*) AS hospitals_rated,
           avg(stars) AS mean_stars
    FROM (SELECT DISTINCT snapshot_date, loaded_on AS load_day FROM rated)
    JOIN rated USING (snapshot_date) WHERE loaded_on <= load_day GROUP BY snapshot_date, load_day)
SELECT * EXCLUDE (mean_stars), half_up(mean_stars, 3) AS avg_rating FROM so_far
