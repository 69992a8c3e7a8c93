-- Whatever the batches, the streams end at the batch fact.
SELECT * FROM gold_fact_quality
