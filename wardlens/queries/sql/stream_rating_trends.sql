-- Whatever the batches, the stream ends at the batch report.
SELECT * FROM report_rating_trends
