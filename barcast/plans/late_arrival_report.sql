-- Lateness of each timed message behind the newest bar time published before it.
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
), timed AS (
    SELECT msg_id, bar_ts,
           max(bar_ts) OVER (ORDER BY msg_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS running_max
    FROM decoded WHERE bar_ts IS NOT NULL
)
SELECT msg_id, bar_ts, running_max,
       CAST(greatest(coalesce(floor(epoch(running_max)) - floor(epoch(bar_ts)), 0), 0) AS BIGINT) AS lateness_s,
       greatest(coalesce(floor(epoch(running_max)) - floor(epoch(bar_ts)), 0), 0) > 600 AS late
FROM timed
