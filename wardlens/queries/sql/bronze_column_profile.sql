-- Nulls, withheld and distinct values per source column and snapshot.
SELECT table_name, snapshot_date, column_name, count(*) AS row_count,
       count(*) - count(cell_text) AS null_count,
       count(*) FILTER (cell_text = 'Not Available') AS not_available_count,
       count(DISTINCT cell_text) AS distinct_count, max(length(cell_text))::INTEGER AS max_length
FROM bronze_cells GROUP BY ALL
