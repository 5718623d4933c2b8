-- Forecast documents of the history lines, every field but the run's processing time.
WITH typed AS (
    SELECT line_id, regexp_replace(file_name, '_history\.csv$', '') AS symbol,
           CAST(floor(epoch(CASE WHEN regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(time, '%Y-%m-%d %H:%M:%S') END)) AS BIGINT) AS time_s,
           TRY_CAST(open AS DOUBLE) AS open, TRY_CAST(high AS DOUBLE) AS high,
           TRY_CAST(low AS DOUBLE) AS low, TRY_CAST(close AS DOUBLE) AS close,
           CASE WHEN regexp_full_match(trim(volume), '[+-]?[0-9]+') THEN TRY_CAST(trim(volume) AS INTEGER) END AS volume
    FROM price_history
), bars AS (
    SELECT line_id AS id, symbol, make_timestamp(time_s * 1000000) AS bar_ts, open, high, low, close
    FROM typed WHERE time_s IS NOT NULL AND symbol IS NOT NULL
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
    SELECT b.id, b.symbol, b.bar_ts, b.close,
           m.intercept + m.c_open * b.open + m.c_high * b.high + m.c_low * b.low + m.c_close * b.close AS forecast
    FROM bars b JOIN models m ON b.symbol = m.symbol
), aligned AS (
    SELECT a.symbol, a.bar_ts, a.close, p.forecast AS prediction
    FROM scored a LEFT JOIN scored p
      ON a.symbol = p.symbol AND a.bar_ts = p.bar_ts + INTERVAL 5 MINUTE
)
SELECT a.symbol, strftime(a.bar_ts, '%Y-%m-%dT%H:%M:%S.%g') || 'Z' AS original_timestamp,
       l.location, a.close, a.prediction, a.prediction - a.close AS difference
FROM aligned a JOIN symbol_locations l ON a.symbol = l.symbol
