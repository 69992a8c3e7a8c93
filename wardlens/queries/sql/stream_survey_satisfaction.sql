-- Whatever the batches, the stream ends at the batch fact.
SELECT * FROM gold_fact_satisfaction
