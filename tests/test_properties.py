"""Property tests against plain-Python brute force versions."""

import math

from hypothesis import given, settings
from hypothesis import strategies as st

from barcast.operators import reports

ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"


def brute_force_cell(gh):
    lat, lon = [-90.0, 90.0], [-180.0, 180.0]
    even = True
    for ch in gh:
        bits = ALPHABET.index(ch)
        for shift in range(4, -1, -1):
            bit = (bits >> shift) & 1
            box = lon if even else lat
            mid = (box[0] + box[1]) / 2
            if bit:
                box[0] = mid
            else:
                box[1] = mid
            even = not even
    return lat, lon


def brute_force_tile(lat, lon, z):
    n = 2 ** z
    phi = math.radians(max(-85.05113, min(85.05113, lat)))
    x = math.floor((lon + 180.0) / 360.0 * n)
    y = math.floor((1.0 - math.asinh(math.tan(phi)) / math.pi) / 2.0 * n)
    return max(0, min(n - 1, x)), max(0, min(n - 1, y))


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet=ALPHABET, min_size=1, max_size=12), min_size=1, max_size=40),
       st.integers(min_value=0, max_value=24))
def test_geohash_cells_and_tiles_match_brute_force(spark, hashes, zoom):
    df = spark.createDataFrame([("S", h) for h in hashes], "symbol string, location string")
    decoded = {r.location: r for r in reports.decode_locations(df).collect()}
    tiles = {r.location: (r.x, r.y) for r in reports.assign_map_tile(reports.decode_locations(df), zoom).collect()}
    for h in hashes:
        (lat_min, lat_max), (lon_min, lon_max) = brute_force_cell(h)
        r = decoded[h]
        assert r.valid
        assert (r.lat_min, r.lat_max, r.lon_min, r.lon_max) == (lat_min, lat_max, lon_min, lon_max)
        assert abs(r.lat - (lat_min + lat_max) / 2) < 1e-12 and abs(r.lon - (lon_min + lon_max) / 2) < 1e-12
        assert tiles[h] == brute_force_tile(r.lat, r.lon, zoom)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(st.none(), st.floats(min_value=-1e3, max_value=1e3)), min_size=1, max_size=60))
def test_interpolation_matches_brute_force(spark, values):
    import datetime as dt
    t0 = dt.datetime(2025, 6, 2, 23, 30)
    rows = [("A", t0 + dt.timedelta(minutes=i), v, None) for i, v in enumerate(values)]
    filled = spark.createDataFrame(rows, "symbol string, minute timestamp, real double, predicted double")
    out = sorted(reports.interpolate_gaps(filled).collect(), key=lambda r: r.minute)
    known = [i for i, v in enumerate(values) if v is not None]
    for i, r in enumerate(out):
        before = [k for k in known if k < i]
        after = [k for k in known if k > i]
        if values[i] is not None:
            assert r.real == values[i] and not r.real_filled
        elif before and after:
            a, b = before[-1], after[0]
            expect = values[a] + (values[b] - values[a]) * ((i - a) * 60) / ((b - a) * 60)
            assert r.real_filled and abs(r.real - expect) <= 1e-9 * max(1.0, abs(expect))
        else:
            assert r.real is None and not r.real_filled
        assert r.predicted is None and not r.predicted_filled
