-- Retried copies collapsed: earliest processing time, then smallest doc_id, kept.
SELECT doc_id, symbol, original_timestamp, location, close, prediction, processing_timestamp, difference, n_copies
FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, original_timestamp, location, close, prediction
                                 ORDER BY processing_timestamp, doc_id) AS rn,
           count(*) OVER (PARTITION BY symbol, original_timestamp, location, close, prediction) AS n_copies
    FROM forecast_docs
) WHERE rn = 1
