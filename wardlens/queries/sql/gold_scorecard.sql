-- The scorecard at the latest snapshot.
SELECT * FROM scorecard_backfill QUALIFY scorecard_date = max(scorecard_date) OVER ()
