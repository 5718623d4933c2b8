-- Event-time parse of every collector record: exactly one space, valid time.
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
)
SELECT batch_id, record_pos, event_time, bar_ts, bar_ts IS NOT NULL AS ok FROM flat
