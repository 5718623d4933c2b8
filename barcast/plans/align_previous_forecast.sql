-- Scored bars paired with every forecast of their symbol exactly 5 minutes earlier.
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
), models AS (
    SELECT symbol, model_id, version, intercept,
           coefficients[1] AS c_open, coefficients[2] AS c_high,
           coefficients[3] AS c_low, coefficients[4] AS c_close
    FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol
                                     ORDER BY version DESC, created_at DESC, model_id DESC) AS rn
        FROM model_registry
        WHERE len(coefficients) = 4 AND list_count(coefficients) = 4
    ) WHERE rn = 1
), scored AS (
    SELECT d.msg_id, d.symbol, d.bar_ts, d.close, m.model_id,
           m.intercept + m.c_open * d.open + m.c_high * d.high + m.c_low * d.low + m.c_close * d.close AS forecast
    FROM decoded d JOIN models m ON d.symbol = m.symbol
    WHERE d.symbol IS NOT NULL AND d.bar_ts IS NOT NULL
)
SELECT a.msg_id, a.symbol, a.bar_ts, a.close, b.msg_id AS prev_msg_id, b.forecast AS prediction
FROM scored a LEFT JOIN scored b
  ON a.symbol = b.symbol AND a.bar_ts = b.bar_ts + INTERVAL 5 MINUTE
