"""Reference SQL (DuckDB dialect) for the batch jobs in ``batch``.

Each constant states what one job returns as plain SQL over the tables
registered under their own names (``fire_calls``, ``city_features``, ...).
The nearest-station statements pair every call with every station and take
the minimum by brute force, so they check the grid search independently.
Tests run these statements in DuckDB and compare the rows with the Spark jobs.
"""

from __future__ import annotations

# Full-match patterns of the two call-time layouts (RE2 syntax).
_SLASH_RE = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2}):(\d{2}) (AM|PM) (Z|[+-]\d{2}:?\d{2})$"
_DASH_RE = r"^(\d{4})-(\d{1,2})-(\d{1,2})T(\d{1,2}):(\d{2}):(\d{2}) (Z|[+-]\d{2}:?\d{2})$"


def _field(slash_group: int, dash_group: int) -> str:
    return (f"CASE fmt WHEN 's' THEN regexp_extract(datetime, '{_SLASH_RE}', {slash_group}) "
            f"WHEN 'd' THEN regexp_extract(datetime, '{_DASH_RE}', {dash_group}) END")


# Raw call rows with ``ts``: the UTC wall-clock time of their date text, or NULL.
PARSED_CALLS_SQL = f"""
WITH f AS (
  SELECT *,
    CASE WHEN strpos(datetime, '/') > 0 THEN CASE WHEN regexp_matches(datetime, '{_SLASH_RE}') THEN 's' END
         WHEN strpos(datetime, '-') > 0 THEN CASE WHEN regexp_matches(datetime, '{_DASH_RE}') THEN 'd' END
    END AS fmt
  FROM fire_calls
), g AS (
  SELECT *,
    CAST({_field(3, 1)} AS INT) AS _y, CAST({_field(1, 2)} AS INT) AS _mo,
    CAST({_field(2, 3)} AS INT) AS _d, CAST({_field(4, 4)} AS INT) AS _hh,
    CAST({_field(5, 5)} AS INT) AS _mi, CAST({_field(6, 6)} AS INT) AS _se,
    CASE fmt WHEN 's' THEN regexp_extract(datetime, '{_SLASH_RE}', 7) ELSE '' END AS _ampm,
    {_field(8, 7)} AS _off
  FROM f
), h AS (
  SELECT *,
    CASE WHEN fmt = 's' THEN CASE WHEN _hh BETWEEN 1 AND 12 THEN _hh % 12 + CASE WHEN _ampm = 'PM' THEN 12 ELSE 0 END END
         WHEN fmt = 'd' THEN CASE WHEN _hh BETWEEN 0 AND 23 THEN _hh END END AS _h24,
    CASE WHEN _off = 'Z' THEN 0
         WHEN CAST(substr(replace(_off, ':', ''), 4, 2) AS INT) <= 59
          AND CAST(substr(replace(_off, ':', ''), 2, 2) AS INT) * 3600
              + CAST(substr(replace(_off, ':', ''), 4, 2) AS INT) * 60 <= 64800
         THEN (CASE WHEN substr(_off, 1, 1) = '-' THEN -1 ELSE 1 END)
              * (CAST(substr(replace(_off, ':', ''), 2, 2) AS INT) * 3600
                 + CAST(substr(replace(_off, ':', ''), 4, 2) AS INT) * 60) END AS _off_s
  FROM g
)
SELECT * EXCLUDE (fmt, _y, _mo, _d, _hh, _mi, _se, _ampm, _off, _h24, _off_s),
  CASE WHEN fmt IS NOT NULL AND _h24 IS NOT NULL AND _mi <= 59 AND _se <= 59 AND _off_s IS NOT NULL
        AND try_cast(printf('%04d-%02d-%02d', _y, _mo, _d) AS DATE) IS NOT NULL
       THEN make_timestamp(_y, _mo, _d, _h24, _mi, _se) - to_seconds(_off_s) END AS ts
FROM h
"""

_CALENDAR = """CAST(day(ts) AS INT) AS Day, CAST(month(ts) AS INT) AS Month, CAST(year(ts) AS INT) AS Year,
  CAST(weekofyear(ts) AS INT) AS WeekNum, CAST(isodow(ts) AS INT) AS WeekDay,
  CAST(CASE WHEN ts IS NULL THEN NULL WHEN isodow(ts) >= 6 THEN 1 ELSE 0 END AS INT) AS Weekend, CAST(hour(ts) AS INT) AS HourOfDay"""

# Clean calls: complete rows with seven calendar fields.
CLEAN_CALLS_SQL = f"""
SELECT type AS Type, latitude AS Incident_Latitude, longitude AS Incident_Longitude,
  incident_number AS IncidentNumber, {_CALENDAR}
FROM ({PARSED_CALLS_SQL}) p
WHERE type IS NOT NULL AND incident_number IS NOT NULL AND latitude IS NOT NULL AND NOT isnan(latitude)
  AND longitude IS NOT NULL AND NOT isnan(longitude) AND ts IS NOT NULL
"""

# Every raw row with its instant and calendar fields.
PARSE_CALL_DATETIMES_SQL = f"""
SELECT incident_number, datetime, ts AS event_time, {_CALENDAR}
FROM ({PARSED_CALLS_SQL}) p
"""

# Complete fire-station rows.
LOAD_FIRE_STATIONS_SQL = """
SELECT feature_id AS Feature_ID, city_feature AS City_Feature, common_name AS Station_Name,
  address AS Address, website AS Website, latitude AS Station_Latitude,
  longitude AS Station_Longitude, location AS Location
FROM city_features
WHERE city_feature = 'Fire Stations' AND feature_id IS NOT NULL AND common_name IS NOT NULL
  AND address IS NOT NULL AND website IS NOT NULL AND location IS NOT NULL
  AND latitude IS NOT NULL AND NOT isnan(latitude) AND longitude IS NOT NULL AND NOT isnan(longitude)
"""


def _km(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    a = (f"(pow(sin((radians({lat2}) - radians({lat1})) / 2), 2) + cos(radians({lat1})) * cos(radians({lat2}))"
         f" * pow(sin((radians({lon2}) - radians({lon1})) / 2), 2))")
    return f"(2 * 6372.8 * asin(sqrt(CASE WHEN {a} > 1 THEN 1.0 ELSE {a} END)))"


_KM = _km("c.Incident_Latitude", "c.Incident_Longitude", "s.Station_Latitude", "s.Station_Longitude")

# Every clean call row with every station and its distance (brute force).
ALL_PAIRS_SQL = f"""
SELECT c.*, s.*, {_KM} AS km
FROM ({CLEAN_CALLS_SQL}) c CROSS JOIN ({LOAD_FIRE_STATIONS_SQL}) s
"""

# Matched pairs: pairs at the incident's least distance.
MATCHED_PAIRS_SQL = f"""
SELECT * FROM ({ALL_PAIRS_SQL}) p
QUALIFY km = min(km) OVER (PARTITION BY IncidentNumber)
"""

MATCH_CALLS_TO_STATIONS_SQL = f"""
SELECT IncidentNumber, Station_Name, Type, Month, Year FROM ({MATCHED_PAIRS_SQL}) m
"""

MIN_DISTANCE_PER_INCIDENT_SQL = f"""
SELECT IncidentNumber, min(km) AS MinDist FROM ({ALL_PAIRS_SQL}) p GROUP BY IncidentNumber
"""

MONTHLY_CALL_COUNTS_SQL = f"""
SELECT Year, Month, Type, Station_Name, count(IncidentNumber) AS Ocurrences
FROM ({MATCH_CALLS_TO_STATIONS_SQL}) m GROUP BY Year, Month, Type, Station_Name
"""

DEMAND_TRAINING_TABLE_SQL = f"""
SELECT Ocurrences, Month, Type, Station_Name FROM ({MONTHLY_CALL_COUNTS_SQL}) c
"""

TRAIN_VALID_SPLIT_SQL = f"""
SELECT *, CASE WHEN CAST(('0x' || substr(md5(concat_ws('|', '42', CAST(Year AS VARCHAR), CAST(Month AS VARCHAR),
  Type, Station_Name)), 1, 8)) AS UBIGINT) < 0.8 * 4294967296 THEN 'train' ELSE 'valid' END AS split
FROM ({MONTHLY_CALL_COUNTS_SQL}) c
"""

_YM = "(Year * 12 + Month - 1)"

ZERO_FILLED_MONTHLY_COUNTS_SQL = f"""
WITH c AS ({MONTHLY_CALL_COUNTS_SQL}),
months AS (SELECT range AS ym FROM range((SELECT min({_YM}) FROM c), (SELECT max({_YM}) FROM c) + 1)),
series AS (SELECT DISTINCT Type, Station_Name FROM c)
SELECT CAST(floor(ym / 12) AS INT) AS Year, CAST(ym % 12 + 1 AS INT) AS Month, s.Type, s.Station_Name,
  coalesce(c.Ocurrences, 0) AS Ocurrences
FROM months CROSS JOIN series s
LEFT JOIN c ON c.Type = s.Type AND c.Station_Name = s.Station_Name AND {_YM.replace('Year', 'c.Year').replace('Month', 'c.Month')} = ym
"""

ROLLING_THREE_MONTH_COUNTS_SQL = f"""
WITH c AS ({MONTHLY_CALL_COUNTS_SQL})
SELECT a.Year AS year, a.Month AS month, a.Type AS type, a.Station_Name AS station_name, a.Ocurrences AS calls,
  (SELECT sum(b.Ocurrences) FROM c b WHERE b.Type = a.Type AND b.Station_Name = a.Station_Name
     AND (b.Year * 12 + b.Month) BETWEEN (a.Year * 12 + a.Month) - 2 AND (a.Year * 12 + a.Month)) AS rolling_3m
FROM c a
"""

YEAR_OVER_YEAR_CHANGE_SQL = f"""
WITH c AS ({MONTHLY_CALL_COUNTS_SQL})
SELECT a.Year AS year, a.Month AS month, a.Type AS type, a.Station_Name AS station_name, a.Ocurrences AS calls,
  coalesce(b.Ocurrences, 0) AS prior_year_calls, a.Ocurrences - coalesce(b.Ocurrences, 0) AS change
FROM c a LEFT JOIN c b ON b.Type = a.Type AND b.Station_Name = a.Station_Name AND b.Month = a.Month
  AND b.Year = a.Year - 1
"""

_STATION_MONTH = f"""SELECT Year, Month, Station_Name, count(*) AS calls
FROM ({MATCH_CALLS_TO_STATIONS_SQL}) m GROUP BY Year, Month, Station_Name"""

STATION_MONTHLY_RANK_SQL = f"""
SELECT Year AS year, Month AS month, Station_Name AS station_name, calls,
  CAST(dense_rank() OVER (PARTITION BY Year, Month ORDER BY calls DESC) AS INT) AS dense_rank
FROM ({_STATION_MONTH}) s
"""

TOP_STATIONS_PER_MONTH_SQL = f"""
SELECT * FROM (
  SELECT Year AS year, Month AS month, Station_Name AS station_name, calls,
    CAST(rank() OVER (PARTITION BY Year, Month ORDER BY calls DESC) AS INT) AS rank
  FROM ({_STATION_MONTH}) s) r WHERE rank <= 3
"""

STATION_CUMULATIVE_CALLS_SQL = f"""
SELECT Station_Name AS station_name, Year AS year, Month AS month, calls,
  sum(calls) OVER (PARTITION BY Station_Name ORDER BY Year, Month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative
FROM ({_STATION_MONTH}) s
"""

STATION_SHARE_OF_MONTH_SQL = f"""
SELECT Year AS year, Month AS month, Station_Name AS station_name, calls,
  sum(calls) OVER (PARTITION BY Year, Month) AS month_total,
  calls / sum(calls) OVER (PARTITION BY Year, Month) AS share
FROM ({_STATION_MONTH}) s
"""

STATION_CALL_TOTALS_SQL = f"""
SELECT Station_Name AS station_name, count(*) AS calls, count(*) / sum(count(*)) OVER () AS share
FROM ({MATCH_CALLS_TO_STATIONS_SQL}) m GROUP BY Station_Name
"""

STATION_TYPE_MIX_SQL = f"""
SELECT Station_Name AS station_name, Type AS type, count(*) AS calls,
  count(*) / sum(count(*)) OVER (PARTITION BY Station_Name) AS share_of_station
FROM ({MATCH_CALLS_TO_STATIONS_SQL}) m GROUP BY Station_Name, Type
"""

DISTINCT_CALL_TYPES_PER_STATION_SQL = f"""
SELECT Station_Name AS station_name, count(DISTINCT Type) AS types, count(*) AS calls
FROM ({MATCH_CALLS_TO_STATIONS_SQL}) m GROUP BY Station_Name
"""

STATION_HOUR_PROFILE_SQL = f"""
SELECT Station_Name AS station_name, HourOfDay AS hour_of_day, count(*) AS calls,
  count(*) / sum(count(*)) OVER (PARTITION BY Station_Name) AS share_of_station
FROM ({MATCHED_PAIRS_SQL}) m GROUP BY Station_Name, HourOfDay
"""

BUSIEST_HOUR_PER_STATION_SQL = f"""
SELECT station_name, hour_of_day, calls FROM ({STATION_HOUR_PROFILE_SQL}) p
QUALIFY calls = max(calls) OVER (PARTITION BY station_name)
"""

STATION_WEEKEND_SHARE_SQL = f"""
SELECT Station_Name AS station_name, count(*) AS calls, sum(CASE WHEN Weekend = 1 THEN 1 ELSE 0 END) AS weekend_calls,
  sum(CASE WHEN Weekend = 1 THEN 1 ELSE 0 END) / count(*) AS weekend_share
FROM ({MATCHED_PAIRS_SQL}) m GROUP BY Station_Name
"""

WEEKLY_STATION_COUNTS_SQL = f"""
SELECT Year AS year, WeekNum AS week_num, Station_Name AS station_name, count(*) AS calls
FROM ({MATCHED_PAIRS_SQL}) m GROUP BY Year, WeekNum, Station_Name
"""

STATION_DISTANCE_STATS_SQL = f"""
SELECT Station_Name AS station_name, count(*) AS calls, min(km) AS min_km, avg(km) AS mean_km, max(km) AS max_km
FROM ({MATCHED_PAIRS_SQL}) m GROUP BY Station_Name
"""

STATION_CATCHMENT_SUMMARY_SQL = f"""
SELECT Station_Name AS station_name, count(*) AS calls, avg(Incident_Latitude) AS mean_lat,
  avg(Incident_Longitude) AS mean_lon, min(Incident_Latitude) AS min_lat, max(Incident_Latitude) AS max_lat,
  min(Incident_Longitude) AS min_lon, max(Incident_Longitude) AS max_lon
FROM ({MATCHED_PAIRS_SQL}) m GROUP BY Station_Name
"""

TIED_MATCHES_SQL = f"""
SELECT IncidentNumber AS incident_number, count(DISTINCT Feature_ID) AS stations, min(km) AS km,
  list_sort(list(DISTINCT Station_Name)) AS station_names
FROM ({MATCHED_PAIRS_SQL}) m GROUP BY IncidentNumber HAVING count(DISTINCT Feature_ID) >= 2
"""

FAR_CALLS_SQL = f"""
SELECT IncidentNumber AS incident_number, Station_Name AS station_name, Incident_Latitude AS incident_latitude,
  Incident_Longitude AS incident_longitude, km
FROM ({MATCHED_PAIRS_SQL}) m WHERE km > 20
"""

CITY_MONTHLY_TYPE_COUNTS_SQL = f"""
SELECT Year AS year, Month AS month, Type AS type, count(*) AS calls
FROM ({CLEAN_CALLS_SQL}) c GROUP BY Year, Month, Type
"""

MONTHLY_GROWTH_BY_TYPE_SQL = f"""
WITH c AS ({CITY_MONTHLY_TYPE_COUNTS_SQL})
SELECT a.year, a.month, a.type, a.calls, coalesce(b.calls, 0) AS prev_calls,
  CASE WHEN coalesce(b.calls, 0) <> 0 THEN (a.calls - b.calls) / b.calls END AS pct_change
FROM c a LEFT JOIN c b ON b.type = a.type AND b.year * 12 + b.month = a.year * 12 + a.month - 1
"""

SEASONAL_INDEX_BY_TYPE_SQL = f"""
WITH c AS ({CLEAN_CALLS_SQL}),
months AS (SELECT range AS ym FROM range((SELECT min({_YM}) FROM c), (SELECT max({_YM}) FROM c) + 1)),
types AS (SELECT DISTINCT Type FROM c),
per AS (SELECT Type, {_YM} AS ym, count(*) AS n FROM c GROUP BY Type, {_YM}),
grid AS (SELECT t.Type, m.ym, coalesce(p.n, 0) AS n FROM types t CROSS JOIN months m
         LEFT JOIN per p ON p.Type = t.Type AND p.ym = m.ym)
SELECT g.Type AS type, CAST(g.ym % 12 + 1 AS INT) AS month, avg(g.n) AS avg_calls,
  avg(g.n) / (SELECT avg(g2.n) FROM grid g2 WHERE g2.Type = g.Type) AS "index"
FROM grid g GROUP BY g.Type, g.ym % 12 + 1
"""

HOURLY_TYPE_WINDOWS_SQL = f"""
SELECT date_trunc('hour', ts) AS window_start, type, count(*) AS calls
FROM ({PARSED_CALLS_SQL}) p
WHERE type IS NOT NULL AND incident_number IS NOT NULL AND latitude IS NOT NULL AND NOT isnan(latitude)
  AND longitude IS NOT NULL AND NOT isnan(longitude) AND ts IS NOT NULL
GROUP BY 1, 2
"""

WEEKDAY_HOUR_HEATMAP_SQL = f"""
SELECT WeekDay AS weekday, HourOfDay AS hour_of_day, count(*) AS calls
FROM ({CLEAN_CALLS_SQL}) c GROUP BY WeekDay, HourOfDay
"""

CALL_GRID_DENSITY_SQL = f"""
SELECT CAST(floor(Incident_Latitude / 0.01) AS BIGINT) AS cell_lat,
  CAST(floor(Incident_Longitude / 0.01) AS BIGINT) AS cell_lon, count(*) AS calls
FROM ({CLEAN_CALLS_SQL}) c GROUP BY 1, 2
"""

_LOCATIONS = f"SELECT DISTINCT IncidentNumber, Incident_Latitude, Incident_Longitude FROM ({CLEAN_CALLS_SQL}) c0"

K_NEAREST_STATIONS_SQL = f"""
SELECT * FROM (
  SELECT c.IncidentNumber AS incident_number, c.Incident_Latitude AS incident_latitude,
    c.Incident_Longitude AS incident_longitude, s.Feature_ID AS feature_id, s.Station_Name AS station_name,
    {_KM} AS km,
    CAST(rank() OVER (PARTITION BY c.IncidentNumber, c.Incident_Latitude, c.Incident_Longitude ORDER BY {_KM}) AS INT) AS rank
  FROM ({_LOCATIONS}) c CROSS JOIN ({LOAD_FIRE_STATIONS_SQL}) s) r
WHERE rank <= 3
"""

SECOND_NEAREST_STATION_SQL = f"""
WITH r AS (
  SELECT c.IncidentNumber, c.Incident_Latitude, c.Incident_Longitude, {_KM} AS km,
    row_number() OVER (PARTITION BY c.IncidentNumber, c.Incident_Latitude, c.Incident_Longitude ORDER BY {_KM}) AS rn
  FROM ({_LOCATIONS}) c CROSS JOIN ({LOAD_FIRE_STATIONS_SQL}) s)
SELECT IncidentNumber AS incident_number, Incident_Latitude AS incident_latitude, Incident_Longitude AS incident_longitude,
  min(CASE WHEN rn = 1 THEN km END) AS nearest_km, min(CASE WHEN rn = 2 THEN km END) AS second_km,
  min(CASE WHEN rn = 2 THEN km END) - min(CASE WHEN rn = 1 THEN km END) AS gap_km
FROM r GROUP BY 1, 2, 3
"""

_FAC_KM = _km("c.Incident_Latitude", "c.Incident_Longitude", "f.latitude", "f.longitude")

NEAREST_FACILITY_BY_CATEGORY_SQL = f"""
SELECT c.IncidentNumber AS incident_number, c.Incident_Latitude AS incident_latitude,
  c.Incident_Longitude AS incident_longitude, f.city_feature AS category, f.feature_id,
  f.common_name AS facility_name, {_FAC_KM} AS km
FROM ({_LOCATIONS}) c CROSS JOIN (
  SELECT * FROM city_features WHERE city_feature IN ('Hospitals', 'Police Precincts', 'Fire Stations')
    AND common_name IS NOT NULL AND latitude IS NOT NULL AND NOT isnan(latitude)
    AND longitude IS NOT NULL AND NOT isnan(longitude)) f
QUALIFY {_FAC_KM} = min({_FAC_KM}) OVER (PARTITION BY c.IncidentNumber, c.Incident_Latitude, c.Incident_Longitude, f.city_feature)
"""

CALLS_WITHIN_RADIUS_PER_STATION_SQL = f"""
SELECT s.Feature_ID AS feature_id, s.Station_Name AS station_name,
  (SELECT count(*) FROM ({CLEAN_CALLS_SQL}) c WHERE {_KM} <= 1.0) AS calls_within
FROM ({LOAD_FIRE_STATIONS_SQL}) s
"""

_SS_KM = _km("a.Station_Latitude", "a.Station_Longitude", "b.Station_Latitude", "b.Station_Longitude")

STATION_NEAREST_NEIGHBOUR_SQL = f"""
SELECT a.Feature_ID AS feature_id, b.Feature_ID AS neighbour_id, b.Station_Name AS neighbour_name, {_SS_KM} AS km
FROM ({LOAD_FIRE_STATIONS_SQL}) a JOIN ({LOAD_FIRE_STATIONS_SQL}) b ON a.Feature_ID <> b.Feature_ID
QUALIFY {_SS_KM} = min({_SS_KM}) OVER (PARTITION BY a.Feature_ID)
"""

STATION_PAIR_DISTANCES_SQL = f"""
SELECT a.Feature_ID AS feature_id_a, b.Feature_ID AS feature_id_b, {_SS_KM} AS km
FROM ({LOAD_FIRE_STATIONS_SQL}) a JOIN ({LOAD_FIRE_STATIONS_SQL}) b ON a.Feature_ID < b.Feature_ID
"""

STATION_CLOSURE_IMPACT_SQL = f"""
WITH served AS (SELECT Incident_Latitude, Incident_Longitude, Feature_ID AS closed_id, Station_Name AS closed_name,
    km AS km_now, row_number() OVER () AS pair FROM ({MATCHED_PAIRS_SQL}) m),
others AS (SELECT c.*, s.Feature_ID AS taker_id, s.Station_Name AS taker_name, {_KM} AS km_after
  FROM served c JOIN ({LOAD_FIRE_STATIONS_SQL}) s ON s.Feature_ID != c.closed_id),
taken AS (SELECT * FROM others QUALIFY km_after = min(km_after) OVER (PARTITION BY pair))
SELECT closed_id, closed_name, taker_id, taker_name, count(*) AS calls, avg(km_now) AS km_now, avg(km_after) AS km_after,
  count(*) FILTER (km_now <= 5 AND km_after > 5) AS newly_far
FROM taken GROUP BY closed_id, closed_name, taker_id, taker_name
"""

# Monthly counts as if the feed held only the newest clean delivery of each incident.
CORRECTED_MONTHLY_COUNTS_SQL = f"""
WITH valid_calls AS (
  SELECT * EXCLUDE (ts) FROM ({PARSED_CALLS_SQL}) p
  WHERE type IS NOT NULL AND incident_number IS NOT NULL AND latitude IS NOT NULL AND NOT isnan(latitude)
    AND longitude IS NOT NULL AND NOT isnan(longitude) AND ts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY incident_number ORDER BY feed_time DESC, address NULLS FIRST, type, datetime,
    latitude, longitude, report_location NULLS FIRST) = 1)
{MONTHLY_CALL_COUNTS_SQL.replace("FROM fire_calls", "FROM valid_calls")}
"""

DATETIME_FORMAT_REPORT_SQL = f"""
SELECT CASE WHEN datetime IS NULL THEN 'null' WHEN ts IS NOT NULL AND strpos(datetime, '/') > 0 THEN 'slash'
  WHEN ts IS NOT NULL THEN 'dash' ELSE 'unreadable' END AS class, count(*) AS rows
FROM ({PARSED_CALLS_SQL}) p GROUP BY 1
"""

CALL_QUALITY_QUARANTINE_SQL = f"""
SELECT * FROM (
  SELECT address, type, datetime, latitude, longitude, report_location, incident_number, feed_time,
    CASE WHEN incident_number IS NULL THEN 'missing_incident_number' WHEN type IS NULL THEN 'missing_type'
      WHEN ts IS NULL THEN 'bad_datetime'
      WHEN latitude IS NULL OR isnan(latitude) OR longitude IS NULL OR isnan(longitude) THEN 'missing_coordinates'
    END AS reason
  FROM ({PARSED_CALLS_SQL}) p) q WHERE reason IS NOT NULL
"""

STATION_QUALITY_REPORT_SQL = """
SELECT feature_id, common_name AS station_name,
  len(list_filter([
    CASE WHEN feature_id IS NULL THEN 'feature_id' END, CASE WHEN city_feature IS NULL THEN 'city_feature' END,
    CASE WHEN common_name IS NULL THEN 'common_name' END, CASE WHEN address IS NULL THEN 'address' END,
    CASE WHEN website IS NULL THEN 'website' END, CASE WHEN latitude IS NULL OR isnan(latitude) THEN 'latitude' END,
    CASE WHEN longitude IS NULL OR isnan(longitude) THEN 'longitude' END, CASE WHEN location IS NULL THEN 'location' END
  ], lambda x: x IS NOT NULL)) = 0 AS kept,
  list_filter([
    CASE WHEN feature_id IS NULL THEN 'feature_id' END, CASE WHEN city_feature IS NULL THEN 'city_feature' END,
    CASE WHEN common_name IS NULL THEN 'common_name' END, CASE WHEN address IS NULL THEN 'address' END,
    CASE WHEN website IS NULL THEN 'website' END, CASE WHEN latitude IS NULL OR isnan(latitude) THEN 'latitude' END,
    CASE WHEN longitude IS NULL OR isnan(longitude) THEN 'longitude' END, CASE WHEN location IS NULL THEN 'location' END
  ], lambda x: x IS NOT NULL) AS missing
FROM city_features WHERE city_feature = 'Fire Stations'
"""

FACILITY_CATEGORY_COUNTS_SQL = """
SELECT city_feature, count(*) AS rows,
  sum(CASE WHEN feature_id IS NULL OR common_name IS NULL OR address IS NULL OR website IS NULL
    OR location IS NULL OR latitude IS NULL OR isnan(latitude) OR longitude IS NULL OR isnan(longitude)
    THEN 0 ELSE 1 END) AS complete
FROM city_features GROUP BY city_feature
"""

SHARED_STATION_NAMES_SQL = f"""
SELECT Station_Name AS station_name, count(*) AS stations,
  count(DISTINCT (Station_Latitude, Station_Longitude)) AS locations
FROM ({LOAD_FIRE_STATIONS_SQL}) s GROUP BY Station_Name HAVING count(*) >= 2
"""

DUPLICATE_CALL_ROWS_SQL = """
SELECT address, type, datetime, latitude, longitude, report_location, incident_number, feed_time, count(*) AS copies
FROM fire_calls GROUP BY ALL HAVING count(*) >= 2
"""

REPEATED_INCIDENT_NUMBERS_SQL = """
WITH v AS (SELECT address, type, datetime, latitude, longitude, report_location, incident_number, feed_time,
             count(*) AS n FROM fire_calls WHERE incident_number IS NOT NULL GROUP BY ALL)
SELECT incident_number, count(*) AS versions, sum(n) AS rows, min(feed_time) AS first_feed, max(feed_time) AS last_feed
FROM v GROUP BY incident_number HAVING count(*) >= 2
"""

LATEST_CALL_PER_INCIDENT_SQL = """
SELECT incident_number, address, type, datetime, latitude, longitude, report_location, feed_time
FROM fire_calls WHERE incident_number IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY incident_number ORDER BY feed_time DESC,
  address ASC NULLS FIRST, type ASC NULLS FIRST, datetime ASC NULLS FIRST, latitude ASC NULLS FIRST,
  longitude ASC NULLS FIRST, report_location ASC NULLS FIRST) = 1
"""

LATE_ARRIVALS_SQL = f"""
SELECT incident_number, ts AS event_time, feed_time,
  (epoch_us(feed_time) - epoch_us(timezone('UTC', ts))) / 3.6e9 AS delay_hours
FROM ({PARSED_CALLS_SQL}) p
WHERE ts IS NOT NULL AND (epoch_us(feed_time) - epoch_us(timezone('UTC', ts))) / 3.6e9 > 24
"""

FEED_VOLUME_BY_DAY_SQL = """
SELECT CAST(timezone('UTC', feed_time) AS DATE) AS feed_day, count(*) AS rows,
  count(DISTINCT incident_number) AS incidents,
  sum(CASE WHEN incident_number IS NULL THEN 1 ELSE 0 END) AS null_incidents
FROM fire_calls GROUP BY 1
"""

TOP_ADDRESSES_SQL = """
SELECT * FROM (
  SELECT address, count(*) AS calls, CAST(rank() OVER (ORDER BY count(*) DESC) AS INT) AS rank
  FROM fire_calls WHERE address IS NOT NULL GROUP BY address) r WHERE rank <= 20
"""

ENCODE_CATEGORICALS_SQL = """
WITH tv AS (SELECT type AS v, CAST(row_number() OVER (ORDER BY type) - 1 AS INT) AS i
            FROM (SELECT DISTINCT type FROM demand_samples WHERE fold = 'train' AND type IS NOT NULL)),
     sv AS (SELECT station_name AS v, CAST(row_number() OVER (ORDER BY station_name) - 1 AS INT) AS i
            FROM (SELECT DISTINCT station_name FROM demand_samples WHERE fold = 'train' AND station_name IS NOT NULL))
SELECT d.sample_id, d.month, coalesce(tv.i, CAST((SELECT count(*) FROM tv) AS INT)) AS type_index,
  coalesce(sv.i, CAST((SELECT count(*) FROM sv) AS INT)) AS station_index, d.fold
FROM demand_samples d LEFT JOIN tv ON tv.v = d.type LEFT JOIN sv ON sv.v = d.station_name
"""

MEAN_PREDICTOR_BASELINE_SQL = """
WITH m AS (SELECT avg(ocurrences) AS train_mean, count(*) AS n_train FROM demand_samples WHERE fold = 'train')
SELECT m.train_mean, avg((d.ocurrences - m.train_mean) * (d.ocurrences - m.train_mean)) AS valid_mse,
  m.n_train, count(*) AS n_valid
FROM demand_samples d, m WHERE d.fold = 'valid' GROUP BY m.train_mean, m.n_train
"""

# Query name -> reference SQL, for every batch job that has one.
# Layouts of the call-time texts, with the order of month and day where the numbers show it.
DATETIME_LAYOUTS_SQL = """
WITH t AS (
  SELECT regexp_replace(regexp_replace(datetime, '[0-9]+', '9', 'g'), '[A-Za-z]+', 'A', 'g') AS layout,
         regexp_extract_all(datetime, '[0-9]+') AS n
  FROM fire_calls WHERE datetime IS NOT NULL
), s AS (
  SELECT layout, count(*) AS rows, min(len(n)) AS numbers,
         bool_and(strlen(n[1]) = 4) AS y1, bool_and(strlen(n[2]) = 4) AS y2, bool_and(strlen(n[3]) = 4) AS y3,
         max(TRY_CAST(n[1] AS DOUBLE)) AS m1, max(TRY_CAST(n[2] AS DOUBLE)) AS m2, max(TRY_CAST(n[3] AS DOUBLE)) AS m3
  FROM t GROUP BY layout
), p AS (
  SELECT layout, rows, numbers, y1::INT + y2::INT + y3::INT AS years,
         CASE WHEN y1 THEN m2 ELSE m1 END > 12 AS a, CASE WHEN y3 THEN m2 ELSE m3 END > 12 AS b
  FROM s
)
SELECT layout, rows,
       CASE WHEN numbers < 3 OR years <> 1 THEN NULL WHEN a AND b THEN 'neither' WHEN a THEN 'day_month'
            WHEN b THEN 'month_day' ELSE 'unclear' END AS date_order
FROM p
"""

REFERENCE_SQL = {
    "clean_calls": CLEAN_CALLS_SQL,
    "parse_call_datetimes": PARSE_CALL_DATETIMES_SQL,
    "datetime_layouts": DATETIME_LAYOUTS_SQL,
    "load_fire_stations": LOAD_FIRE_STATIONS_SQL,
    "match_calls_to_stations": MATCH_CALLS_TO_STATIONS_SQL,
    "min_distance_per_incident": MIN_DISTANCE_PER_INCIDENT_SQL,
    "monthly_call_counts": MONTHLY_CALL_COUNTS_SQL,
    "demand_training_table": DEMAND_TRAINING_TABLE_SQL,
    "train_valid_split": TRAIN_VALID_SPLIT_SQL,
    "zero_filled_monthly_counts": ZERO_FILLED_MONTHLY_COUNTS_SQL,
    "rolling_three_month_counts": ROLLING_THREE_MONTH_COUNTS_SQL,
    "year_over_year_change": YEAR_OVER_YEAR_CHANGE_SQL,
    "station_monthly_rank": STATION_MONTHLY_RANK_SQL,
    "top_stations_per_month": TOP_STATIONS_PER_MONTH_SQL,
    "station_cumulative_calls": STATION_CUMULATIVE_CALLS_SQL,
    "station_share_of_month": STATION_SHARE_OF_MONTH_SQL,
    "station_call_totals": STATION_CALL_TOTALS_SQL,
    "station_type_mix": STATION_TYPE_MIX_SQL,
    "distinct_call_types_per_station": DISTINCT_CALL_TYPES_PER_STATION_SQL,
    "station_hour_profile": STATION_HOUR_PROFILE_SQL,
    "busiest_hour_per_station": BUSIEST_HOUR_PER_STATION_SQL,
    "station_weekend_share": STATION_WEEKEND_SHARE_SQL,
    "weekly_station_counts": WEEKLY_STATION_COUNTS_SQL,
    "station_distance_stats": STATION_DISTANCE_STATS_SQL,
    "station_catchment_summary": STATION_CATCHMENT_SUMMARY_SQL,
    "tied_matches": TIED_MATCHES_SQL,
    "far_calls": FAR_CALLS_SQL,
    "city_monthly_type_counts": CITY_MONTHLY_TYPE_COUNTS_SQL,
    "monthly_growth_by_type": MONTHLY_GROWTH_BY_TYPE_SQL,
    "seasonal_index_by_type": SEASONAL_INDEX_BY_TYPE_SQL,
    "hourly_type_windows": HOURLY_TYPE_WINDOWS_SQL,
    "weekday_hour_heatmap": WEEKDAY_HOUR_HEATMAP_SQL,
    "call_grid_density": CALL_GRID_DENSITY_SQL,
    "k_nearest_stations": K_NEAREST_STATIONS_SQL,
    "second_nearest_station": SECOND_NEAREST_STATION_SQL,
    "nearest_facility_by_category": NEAREST_FACILITY_BY_CATEGORY_SQL,
    "calls_within_radius_per_station": CALLS_WITHIN_RADIUS_PER_STATION_SQL,
    "station_nearest_neighbour": STATION_NEAREST_NEIGHBOUR_SQL,
    "station_pair_distances": STATION_PAIR_DISTANCES_SQL,
    "station_closure_impact": STATION_CLOSURE_IMPACT_SQL,
    "datetime_format_report": DATETIME_FORMAT_REPORT_SQL,
    "call_quality_quarantine": CALL_QUALITY_QUARANTINE_SQL,
    "station_quality_report": STATION_QUALITY_REPORT_SQL,
    "facility_category_counts": FACILITY_CATEGORY_COUNTS_SQL,
    "shared_station_names": SHARED_STATION_NAMES_SQL,
    "duplicate_call_rows": DUPLICATE_CALL_ROWS_SQL,
    "repeated_incident_numbers": REPEATED_INCIDENT_NUMBERS_SQL,
    "latest_call_per_incident": LATEST_CALL_PER_INCIDENT_SQL,
    "late_arrivals": LATE_ARRIVALS_SQL,
    "feed_volume_by_day": FEED_VOLUME_BY_DAY_SQL,
    "top_addresses": TOP_ADDRESSES_SQL,
    "encode_categoricals": ENCODE_CATEGORICALS_SQL,
    "mean_predictor_baseline": MEAN_PREDICTOR_BASELINE_SQL,
}
