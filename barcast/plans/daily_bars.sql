-- Final bars with all four prices, rolled up per symbol and UTC day.
WITH raw AS (
    SELECT msg_id, published_at AT TIME ZONE 'UTC' AS published_at, decode(value) AS t
    FROM bar_messages
), parsed AS (
    SELECT * REPLACE (CASE WHEN json_valid(t) THEN t END AS t),
           coalesce(json_valid(t), false) AS valid FROM raw
), typed AS (
    SELECT *, coalesce(json_type(t) = 'OBJECT', false) AS obj FROM parsed
), decoded AS (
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
), bars AS (
    SELECT symbol, bar_ts, msg_id, published_at, open, high, low, close, volume FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol, bar_ts ORDER BY published_at DESC, msg_id DESC) AS rn
        FROM decoded WHERE symbol IS NOT NULL AND bar_ts IS NOT NULL
    ) WHERE rn = 1
)
SELECT symbol, CAST(bar_ts AS DATE) AS bar_date,
       arg_min(open, bar_ts) AS open, max(high) AS high, min(low) AS low, arg_max(close, bar_ts) AS close,
       CAST(sum(volume) AS BIGINT) AS volume, count(*) AS n_bars
FROM bars
WHERE NOT (isnan(open) OR isnan(high) OR isnan(low) OR isnan(close))
GROUP BY ALL
