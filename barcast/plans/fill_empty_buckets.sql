-- Latest values per minute with every minute of the extent present per symbol.
WITH docs AS (
    SELECT doc_id, index_name, symbol,
           CASE WHEN regexp_full_match(original_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z') THEN try_strptime(original_timestamp, '%Y-%m-%dT%H:%M:%S.%gZ') END AS bar_ts,
           location, close, prediction,
           CASE WHEN regexp_full_match(processing_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z') THEN try_strptime(processing_timestamp, '%Y-%m-%dT%H:%M:%S.%gZ') END AS processed_at,
           difference
    FROM forecast_docs
), bounds AS (SELECT min(bar_ts) AS t0, max(bar_ts) AS t1 FROM docs), ranged AS (
    SELECT d.* FROM docs d, bounds b WHERE d.bar_ts BETWEEN b.t0 AND b.t1
), bucketed AS (
    SELECT *, date_trunc('minute', bar_ts) AS minute FROM ranged WHERE bar_ts IS NOT NULL
), reals AS (
    SELECT symbol, minute, close AS real,
           row_number() OVER (PARTITION BY symbol, minute
                              ORDER BY processed_at DESC NULLS LAST, bar_ts DESC, close DESC) AS rn
    FROM bucketed
), preds AS (
    SELECT symbol, minute, prediction AS predicted,
           row_number() OVER (PARTITION BY symbol, minute
                              ORDER BY processed_at DESC NULLS LAST, bar_ts DESC, prediction DESC) AS rn
    FROM bucketed WHERE prediction IS NOT NULL
), last_values AS (
    SELECT r.symbol, r.minute, r.real, p.predicted
    FROM reals r LEFT JOIN preds p ON r.symbol = p.symbol AND r.minute = p.minute AND p.rn = 1
    WHERE r.rn = 1
), spine AS (
    SELECT s.symbol, unnest(generate_series(date_trunc('minute', b.t0), date_trunc('minute', b.t1), INTERVAL 1 MINUTE)) AS minute
    FROM (SELECT DISTINCT symbol FROM ranged) s, bounds b
), filled AS (
    SELECT s.symbol, s.minute, v.real, v.predicted
    FROM spine s LEFT JOIN last_values v ON s.symbol = v.symbol AND s.minute = v.minute
)
SELECT * FROM filled
