-- First failing check of every bar message, in check order.
WITH raw AS (
    SELECT msg_id, decode(value) AS t FROM bar_messages
), parsed AS (
    SELECT * REPLACE (CASE WHEN json_valid(t) THEN t END AS t),
           coalesce(json_valid(t), false) AS valid FROM raw
), typed AS (
    SELECT *, coalesce(json_type(t) = 'OBJECT', false) AS obj FROM parsed
), decoded AS (
    SELECT
        msg_id, obj,
        CASE WHEN obj THEN t ->> '$.symbol' END AS symbol,
        CASE WHEN obj AND json_type(t, '$."@timestamp"') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
             THEN CAST(json_extract(t, '$."@timestamp"') AS DOUBLE) END AS ts,
        CASE WHEN obj THEN TRY_CAST(t ->> '$.open' AS DOUBLE) END AS open,
        CASE WHEN obj THEN TRY_CAST(t ->> '$.high' AS DOUBLE) END AS high,
        CASE WHEN obj THEN TRY_CAST(t ->> '$.low' AS DOUBLE) END AS low,
        CASE WHEN obj THEN TRY_CAST(t ->> '$.close' AS DOUBLE) END AS close,
        CASE WHEN obj AND regexp_full_match(trim(t ->> '$.volume'), '[+-]?[0-9]+')
             THEN TRY_CAST(trim(t ->> '$.volume') AS INTEGER) END AS volume
    FROM typed
)
SELECT
    msg_id,
    CASE
        WHEN NOT obj THEN 'malformed'
        WHEN symbol IS NULL OR symbol = '' THEN 'no_symbol'
        WHEN ts IS NULL THEN 'no_time'
        WHEN open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL
             OR isnan(open) OR isnan(high) OR isnan(low) OR isnan(close) THEN 'bad_price'
        WHEN volume IS NULL THEN 'bad_volume'
        ELSE 'ok'
    END AS status
FROM decoded
