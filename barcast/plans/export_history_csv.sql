-- History CSV rows of the API bars: time text and the five original value texts.
WITH responses AS (
    SELECT response_id, fetched_at AT TIME ZONE 'UTC' AS fetched_at,
           split_part(file_name, '_', 1) AS symbol, body
    FROM (SELECT response_id, fetched_at, file_name, CASE WHEN json_valid(body) THEN body END AS body
          FROM quote_responses)
    WHERE json_type(body, '$."Time Series (5min)"') = 'OBJECT'
), entries AS (
    SELECT response_id, fetched_at, symbol, body,
           unnest(json_keys(body, '$."Time Series (5min)"')) AS bar_time
    FROM responses
), flat AS (
    SELECT response_id, fetched_at, symbol,
           CASE WHEN regexp_full_match(bar_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(bar_time, '%Y-%m-%d %H:%M:%S') END AS bar_ts,
           json_extract_string(body, '$."Time Series (5min)"."' || bar_time || '"."1. open"') AS open,
           json_extract_string(body, '$."Time Series (5min)"."' || bar_time || '"."2. high"') AS high,
           json_extract_string(body, '$."Time Series (5min)"."' || bar_time || '"."3. low"') AS low,
           json_extract_string(body, '$."Time Series (5min)"."' || bar_time || '"."4. close"') AS close,
           json_extract_string(body, '$."Time Series (5min)"."' || bar_time || '"."5. volume"') AS volume
    FROM entries
)
SELECT symbol, strftime(bar_ts, '%Y-%m-%d %H:%M:%S') AS time, open, high, low, close, volume FROM flat WHERE bar_ts IS NOT NULL
