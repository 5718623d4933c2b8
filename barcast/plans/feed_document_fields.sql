-- Forecast documents of the collector records, every field but the run's processing time.
WITH feeds AS (
    SELECT batch_id,
           CASE WHEN json_valid(body) AND json_type(body) = 'ARRAY'
                THEN json_transform(body, '[{"1. open": "VARCHAR", "2. high": "VARCHAR", "3. low": "VARCHAR", "4. close": "VARCHAR", "5. volume": "VARCHAR", "symbol": "VARCHAR", "event_time": "VARCHAR"}]')
           END AS recs
    FROM (SELECT batch_id, CASE WHEN json_valid(body) THEN body END AS body FROM quote_feeds)
), records AS (
    SELECT batch_id, CAST(generate_subscripts(recs, 1) - 1 AS INTEGER) AS record_pos, unnest(recs) AS r
    FROM feeds WHERE recs IS NOT NULL
), flat AS (
    SELECT batch_id, record_pos, r.symbol AS symbol, r.event_time AS event_time,
           CASE WHEN regexp_full_match(r.event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(r.event_time, '%Y-%m-%d %H:%M:%S') END AS bar_ts,
           r."1. open" AS open, r."2. high" AS high, r."3. low" AS low,
           r."4. close" AS close, r."5. volume" AS volume
    FROM records
), bars AS (
    SELECT batch_id * 1000000 + record_pos AS id, symbol, bar_ts,
           TRY_CAST(open AS DOUBLE) AS open, TRY_CAST(high AS DOUBLE) AS high,
           TRY_CAST(low AS DOUBLE) AS low, TRY_CAST(close AS DOUBLE) AS close
    FROM flat WHERE symbol IS NOT NULL AND bar_ts IS NOT NULL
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
