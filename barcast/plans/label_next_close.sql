-- Examples labelled with the next row's close per symbol.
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
)
SELECT line_id, symbol, time_s, open, high, low, close, label FROM (
    SELECT *, lead(close) OVER (PARTITION BY symbol ORDER BY time_s, open, high, low, close, volume NULLS FIRST, line_id) AS label FROM complete
) WHERE label IS NOT NULL
