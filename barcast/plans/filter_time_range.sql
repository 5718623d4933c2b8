-- Documents whose bar time lies in the whole bar-time extent of the index.
WITH docs AS (
    SELECT doc_id, index_name, symbol,
           CASE WHEN regexp_full_match(original_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z') THEN try_strptime(original_timestamp, '%Y-%m-%dT%H:%M:%S.%gZ') END AS bar_ts,
           location, close, prediction,
           CASE WHEN regexp_full_match(processing_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z') THEN try_strptime(processing_timestamp, '%Y-%m-%dT%H:%M:%S.%gZ') END AS processed_at,
           difference
    FROM forecast_docs
), bounds AS (SELECT min(bar_ts) AS t0, max(bar_ts) AS t1 FROM docs)
SELECT doc_id, bar_ts AS clock_ts FROM docs, bounds WHERE bar_ts BETWEEN t0 AND t1
