-- Map points in range and viewport with scaled error and zoom-3 tile.
WITH docs AS (
    SELECT doc_id, index_name, symbol,
           CASE WHEN regexp_full_match(original_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z') THEN try_strptime(original_timestamp, '%Y-%m-%dT%H:%M:%S.%gZ') END AS bar_ts,
           location, close, prediction,
           CASE WHEN regexp_full_match(processing_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z') THEN try_strptime(processing_timestamp, '%Y-%m-%dT%H:%M:%S.%gZ') END AS processed_at,
           difference
    FROM forecast_docs
), bounds AS (SELECT min(bar_ts) AS t0, max(bar_ts) AS t1 FROM docs), ranged AS (SELECT d.* FROM docs d, bounds b WHERE d.bar_ts BETWEEN b.t0 AND b.t1), cells AS (
    SELECT *,
           regexp_replace(bits, '(.)(.)', '\1', 'g') AS lon_bits,
           regexp_replace(bits, '(.)(.?)', '\2', 'g') AS lat_bits
    FROM (
        SELECT *, CASE WHEN valid THEN array_to_string(list_transform(string_split(location, ''),
                  lambda c: lpad(bin(instr('0123456789bcdefghjkmnpqrstuvwxyz', c) - 1), 5, '0')), '') END AS bits
        FROM (SELECT *, coalesce(regexp_full_match(location, '[0-9b-hjkmnp-z]{1,12}'), false) AS valid FROM ranged)
    )
), bounded AS (
    SELECT *,
           -90.0 + CAST(('0b' || lat_bits) AS BIGINT) * (180.0 / pow(2.0, length(lat_bits))) AS lat_min,
           -180.0 + CAST(('0b' || lon_bits) AS BIGINT) * (360.0 / pow(2.0, length(lon_bits))) AS lon_min,
           180.0 / pow(2.0, length(lat_bits)) AS lat_w,
           360.0 / pow(2.0, length(lon_bits)) AS lon_w
    FROM cells
), points AS (
    SELECT * EXCLUDE (bits, lon_bits, lat_bits, lat_w, lon_w),
           lat_min + lat_w AS lat_max, lon_min + lon_w AS lon_max,
           (lat_min + (lat_min + lat_w)) / 2 AS lat, (lon_min + (lon_min + lon_w)) / 2 AS lon
    FROM bounded
), kept AS (SELECT * FROM points WHERE valid AND lat BETWEEN -90.0 AND 90.0), stats AS (
    SELECT greatest(min(difference), avg(difference) - 3 * stddev_pop(difference)) AS lo,
           least(max(difference), avg(difference) + 3 * stddev_pop(difference)) AS hi
    FROM kept
), scaled AS (
    SELECT d.*, CASE WHEN d.difference IS NULL THEN NULL
                     WHEN s.hi = s.lo THEN 0.5
                     ELSE 1.0 - least(greatest((d.difference - s.lo) / (s.hi - s.lo), 0.0), 1.0) END AS scaled
    FROM kept d, stats s
)
SELECT doc_id, symbol, location, lat, lon, difference, scaled, CAST(3 AS INTEGER) AS tile_z, CAST(least(greatest(floor((lon + 180.0) / 360.0 * pow(2.0, 3)), 0), pow(2.0, 3) - 1) AS INTEGER) AS tile_x, CAST(least(greatest(floor((1.0 - asinh(tan(radians(least(greatest(lat, -85.05113), 85.05113)))) / pi()) / 2.0 * pow(2.0, 3)), 0), pow(2.0, 3) - 1) AS INTEGER) AS tile_y FROM scaled
