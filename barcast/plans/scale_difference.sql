-- Each document's error scaled over the robust 3-sigma range, clamped and inverted.
WITH docs AS (
    SELECT doc_id, index_name, symbol,
           CASE WHEN regexp_full_match(original_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z') THEN try_strptime(original_timestamp, '%Y-%m-%dT%H:%M:%S.%gZ') END AS bar_ts,
           location, close, prediction,
           CASE WHEN regexp_full_match(processing_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z') THEN try_strptime(processing_timestamp, '%Y-%m-%dT%H:%M:%S.%gZ') END AS processed_at,
           difference
    FROM forecast_docs
), bounds AS (SELECT min(bar_ts) AS t0, max(bar_ts) AS t1 FROM docs), ranged AS (SELECT d.* FROM docs d, bounds b WHERE d.bar_ts BETWEEN b.t0 AND b.t1), stats AS (
    SELECT greatest(min(difference), avg(difference) - 3 * stddev_pop(difference)) AS lo,
           least(max(difference), avg(difference) + 3 * stddev_pop(difference)) AS hi
    FROM ranged
), scaled AS (
    SELECT d.*, CASE WHEN d.difference IS NULL THEN NULL
                     WHEN s.hi = s.lo THEN 0.5
                     ELSE 1.0 - least(greatest((d.difference - s.lo) / (s.hi - s.lo), 0.0), 1.0) END AS scaled
    FROM ranged d, stats s
)
SELECT doc_id, difference, scaled FROM scaled
