-- Real and predicted per-minute series of 'zq9xk' (any case) over its extent, gaps interpolated.
WITH docs AS (
    SELECT doc_id, index_name, symbol,
           CASE WHEN regexp_full_match(original_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z') THEN try_strptime(original_timestamp, '%Y-%m-%dT%H:%M:%S.%gZ') END AS bar_ts,
           location, close, prediction,
           CASE WHEN regexp_full_match(processing_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z') THEN try_strptime(processing_timestamp, '%Y-%m-%dT%H:%M:%S.%gZ') END AS processed_at,
           difference
    FROM forecast_docs
), matched AS (SELECT * FROM docs WHERE lower(symbol) = lower('zq9xk')), bounds AS (SELECT min(bar_ts) AS t0, max(bar_ts) AS t1 FROM matched), ranged AS (
    SELECT d.* FROM matched d, bounds b WHERE d.bar_ts BETWEEN b.t0 AND b.t1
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
), neighbours AS (
    SELECT *,
           last_value(CASE WHEN real IS NOT NULL THEN epoch(minute) END IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY minute ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS real_pp,
           last_value(real IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY minute ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS real_pv,
           first_value(CASE WHEN real IS NOT NULL THEN epoch(minute) END IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY minute ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS real_np,
           first_value(real IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY minute ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS real_nv,
           last_value(CASE WHEN predicted IS NOT NULL THEN epoch(minute) END IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY minute ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS predicted_pp,
           last_value(predicted IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY minute ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS predicted_pv,
           first_value(CASE WHEN predicted IS NOT NULL THEN epoch(minute) END IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY minute ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS predicted_np,
           first_value(predicted IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY minute ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS predicted_nv
    FROM filled
), interpolated AS (
    SELECT symbol, minute, CASE WHEN (real IS NULL AND real_pv IS NOT NULL AND real_nv IS NOT NULL) THEN real_pv + (real_nv - real_pv) * (epoch(minute) - real_pp) / (real_np - real_pp) ELSE real END AS real, CASE WHEN (predicted IS NULL AND predicted_pv IS NOT NULL AND predicted_nv IS NOT NULL) THEN predicted_pv + (predicted_nv - predicted_pv) * (epoch(minute) - predicted_pp) / (predicted_np - predicted_pp) ELSE predicted END AS predicted,
           coalesce((real IS NULL AND real_pv IS NOT NULL AND real_nv IS NOT NULL), false) AS real_filled, coalesce((predicted IS NULL AND predicted_pv IS NOT NULL AND predicted_nv IS NOT NULL), false) AS predicted_filled
    FROM neighbours
)
SELECT * FROM interpolated
