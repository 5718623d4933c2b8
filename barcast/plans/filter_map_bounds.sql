-- Documents with a valid geohash point inside the whole-world viewport.
WITH cells AS (
    SELECT *,
           regexp_replace(bits, '(.)(.)', '\1', 'g') AS lon_bits,
           regexp_replace(bits, '(.)(.?)', '\2', 'g') AS lat_bits
    FROM (
        SELECT *, CASE WHEN valid THEN array_to_string(list_transform(string_split(location, ''),
                  lambda c: lpad(bin(instr('0123456789bcdefghjkmnpqrstuvwxyz', c) - 1), 5, '0')), '') END AS bits
        FROM (SELECT *, coalesce(regexp_full_match(location, '[0-9b-hjkmnp-z]{1,12}'), false) AS valid FROM forecast_docs)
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
)
SELECT doc_id, lat, lon FROM points WHERE valid AND lat BETWEEN -90.0 AND 90.0
