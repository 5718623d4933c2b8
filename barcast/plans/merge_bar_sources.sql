-- One complete bar per symbol and time from all sources: the one received last, history first of all.
WITH raw AS (
    SELECT msg_id, published_at AT TIME ZONE 'UTC' AS published_at, decode(value) AS t
    FROM bar_messages
), parsed AS (
    SELECT * REPLACE (CASE WHEN json_valid(t) THEN t END AS t),
           coalesce(json_valid(t), false) AS valid FROM raw
), typed AS (
    SELECT *, coalesce(json_type(t) = 'OBJECT', false) AS obj FROM parsed
), messages AS (
    SELECT
        msg_id,
        published_at,
        CASE WHEN obj THEN t ->> '$.symbol' END AS symbol,
        CASE WHEN obj AND json_type(t, '$."@timestamp"') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
             THEN make_timestamp(CAST(round(CAST(json_extract(t, '$."@timestamp"') AS DOUBLE) * 1e6) AS BIGINT))
        END AS bar_ts,
        CASE WHEN obj THEN TRY_CAST(t ->> '$.open' AS DOUBLE) END AS open,
        CASE WHEN obj THEN TRY_CAST(t ->> '$.high' AS DOUBLE) END AS high,
        CASE WHEN obj THEN TRY_CAST(t ->> '$.low' AS DOUBLE) END AS low,
        CASE WHEN obj THEN TRY_CAST(t ->> '$.close' AS DOUBLE) END AS close,
        CASE WHEN obj AND regexp_full_match(trim(t ->> '$.volume'), '[+-]?[0-9]+')
             THEN TRY_CAST(trim(t ->> '$.volume') AS INTEGER) END AS volume
    FROM typed
), responses AS (
    SELECT response_id, fetched_at AT TIME ZONE 'UTC' AS fetched_at,
           split_part(file_name, '_', 1) AS symbol, body
    FROM (SELECT response_id, fetched_at, file_name, CASE WHEN json_valid(body) THEN body END AS body
          FROM quote_responses)
    WHERE json_type(body, '$."Time Series (5min)"') = 'OBJECT'
), entries AS (
    SELECT response_id, fetched_at, symbol, body,
           unnest(json_keys(body, '$."Time Series (5min)"')) AS bar_time
    FROM responses
), flat AS (
    SELECT response_id, fetched_at, symbol,
           CASE WHEN regexp_full_match(bar_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(bar_time, '%Y-%m-%d %H:%M:%S') END AS bar_ts,
           json_extract_string(body, '$."Time Series (5min)"."' || bar_time || '"."1. open"') AS open,
           json_extract_string(body, '$."Time Series (5min)"."' || bar_time || '"."2. high"') AS high,
           json_extract_string(body, '$."Time Series (5min)"."' || bar_time || '"."3. low"') AS low,
           json_extract_string(body, '$."Time Series (5min)"."' || bar_time || '"."4. close"') AS close,
           json_extract_string(body, '$."Time Series (5min)"."' || bar_time || '"."5. volume"') AS volume
    FROM entries
), history AS (
    SELECT line_id, regexp_replace(file_name, '_history\.csv$', '') AS symbol,
           CAST(floor(epoch(CASE WHEN regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(time, '%Y-%m-%d %H:%M:%S') END)) AS BIGINT) AS time_s,
           TRY_CAST(open AS DOUBLE) AS open, TRY_CAST(high AS DOUBLE) AS high,
           TRY_CAST(low AS DOUBLE) AS low, TRY_CAST(close AS DOUBLE) AS close,
           CASE WHEN regexp_full_match(trim(volume), '[+-]?[0-9]+') THEN TRY_CAST(trim(volume) AS INTEGER) END AS volume
    FROM price_history
), candidates AS (
    SELECT symbol, make_timestamp(time_s * 1000000) AS bar_ts, open, high, low, close, volume,
           'history' AS source, line_id AS source_id, CAST(NULL AS TIMESTAMP) AS received_at, 1 AS trust
    FROM history
    UNION ALL
    SELECT symbol, bar_ts, TRY_CAST(open AS DOUBLE), TRY_CAST(high AS DOUBLE), TRY_CAST(low AS DOUBLE),
           TRY_CAST(close AS DOUBLE),
           CASE WHEN regexp_full_match(trim(volume), '[+-]?[0-9]+') THEN TRY_CAST(trim(volume) AS INTEGER) END,
           'response', response_id, fetched_at, 2
    FROM flat
    UNION ALL
    SELECT symbol, bar_ts, open, high, low, close, volume, 'message', msg_id, published_at, 3
    FROM messages
)
SELECT * EXCLUDE (trust) FROM candidates
WHERE symbol IS NOT NULL AND bar_ts IS NOT NULL AND NOT isnan(open) AND NOT isnan(high) AND NOT isnan(low) AND NOT isnan(close)
QUALIFY row_number() OVER (PARTITION BY symbol, bar_ts
                           ORDER BY received_at DESC NULLS LAST, trust DESC, source_id DESC) = 1
