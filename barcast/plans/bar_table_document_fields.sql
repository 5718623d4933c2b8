-- Forecast documents of the merged bar table (one final version per bar), every field but the run's processing time.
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
), merged AS (
    SELECT symbol, bar_ts, msg_id, published_at, open, high, low, close, volume FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, bar_ts ORDER BY published_at DESC, msg_id DESC) AS rn
    FROM decoded WHERE symbol IS NOT NULL AND bar_ts IS NOT NULL
) WHERE rn = 1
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
    SELECT b.msg_id, b.symbol, b.bar_ts, b.close,
           m.intercept + m.c_open * b.open + m.c_high * b.high + m.c_low * b.low + m.c_close * b.close AS forecast
    FROM merged b JOIN models m ON b.symbol = m.symbol
), aligned AS (
    SELECT a.symbol, a.bar_ts, a.close, p.forecast AS prediction
    FROM scored a LEFT JOIN scored p
      ON a.symbol = p.symbol AND a.bar_ts = p.bar_ts + INTERVAL 5 MINUTE
)
SELECT a.symbol, strftime(a.bar_ts, '%Y-%m-%dT%H:%M:%S.%g') || 'Z' AS original_timestamp,
       l.location, a.close, a.prediction, a.prediction - a.close AS difference
FROM aligned a JOIN symbol_locations l ON a.symbol = l.symbol
