-- History lines typed with the fixed schema; symbol from the file name.
WITH typed AS (
    SELECT line_id, regexp_replace(file_name, '_history\.csv$', '') AS symbol,
           CAST(floor(epoch(CASE WHEN regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(time, '%Y-%m-%d %H:%M:%S') END)) AS BIGINT) AS time_s,
           TRY_CAST(open AS DOUBLE) AS open, TRY_CAST(high AS DOUBLE) AS high,
           TRY_CAST(low AS DOUBLE) AS low, TRY_CAST(close AS DOUBLE) AS close,
           CASE WHEN regexp_full_match(trim(volume), '[+-]?[0-9]+') THEN TRY_CAST(trim(volume) AS INTEGER) END AS volume
    FROM price_history
)
SELECT * FROM typed
