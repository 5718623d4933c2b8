-- Forecast error per symbol after removing retried copies.
WITH deduped AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol, original_timestamp, location, close, prediction
                                     ORDER BY processing_timestamp, doc_id) AS rn
        FROM forecast_docs
    ) WHERE rn = 1
)
SELECT symbol, count(*) AS n_docs, count(difference) AS n_scored, avg(difference) AS mean_difference,
       sqrt(avg(difference * difference)) AS rmse, avg(abs(difference)) AS mae
FROM deduped GROUP BY symbol
