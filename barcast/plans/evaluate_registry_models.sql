-- Registry model error per symbol over all its history examples.
WITH typed AS (
    SELECT line_id, regexp_replace(file_name, '_history\.csv$', '') AS symbol,
           CAST(floor(epoch(CASE WHEN regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(time, '%Y-%m-%d %H:%M:%S') END)) AS BIGINT) AS time_s,
           TRY_CAST(open AS DOUBLE) AS open, TRY_CAST(high AS DOUBLE) AS high,
           TRY_CAST(low AS DOUBLE) AS low, TRY_CAST(close AS DOUBLE) AS close,
           CASE WHEN regexp_full_match(trim(volume), '[+-]?[0-9]+') THEN TRY_CAST(trim(volume) AS INTEGER) END AS volume
    FROM price_history
), complete AS (
    SELECT * FROM typed
    WHERE time_s IS NOT NULL AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
      AND NOT isnan(open) AND NOT isnan(high) AND NOT isnan(low) AND NOT isnan(close)
), examples AS (
    SELECT line_id, symbol, time_s, open, high, low, close, label FROM (
        SELECT *, lag(close) OVER (PARTITION BY symbol ORDER BY time_s, open, high, low, close, volume NULLS FIRST, line_id) AS label FROM complete
    ) WHERE label IS NOT NULL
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
    SELECT e.*, m.model_id,
           m.intercept + m.c_open * e.open + m.c_high * e.high + m.c_low * e.low + m.c_close * e.close AS forecast
    FROM examples e JOIN models m ON e.symbol = m.symbol
)
SELECT symbol, first(model_id) AS model_id, count(*) AS n,
       sqrt(avg((forecast - label) * (forecast - label))) AS rmse, avg(abs(forecast - label)) AS mae
FROM scored GROUP BY symbol
