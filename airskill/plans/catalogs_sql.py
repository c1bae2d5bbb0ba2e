"""The results of :mod:`airskill.plans.catalogs` in DuckDB SQL, but for the one that reads CSV files."""

from airskill.plans.common_sql import unnest_json_array

FORECAST_CODE = """
MAP {1: 'sulphur_dioxide', 3: 'nitrogen_dioxide', 6: 'ozone', 21: 'pm10', 23: 'pm2_5'}[indicator_id]"""

_SEEDED_AT = "TIMESTAMPTZ '2025-10-30 16:00:00+00'"
_ORDER_BY_LATEST = "ORDER BY loaded_at DESC, payload_id DESC, position DESC"
_INTEGER_ID = "CASE WHEN json_type(item, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(item ->> 'id' AS BIGINT) END"

# CSV does not preserve JSON types, so accept both numeric and quoted integer IDs.
_EXPORTED_ID = "TRY_CAST(regexp_extract(item ->> 'id', '^[-+]?[0-9]+$') AS BIGINT)"

_DOCUMENTS_CTE = """
documents AS (
    SELECT DISTINCT feed, payload_id, loaded_at, CASE WHEN json_valid(payload) THEN payload END::JSON AS doc
    FROM (SELECT 'stations' AS feed, * FROM station_payloads
          UNION ALL SELECT 'indicators', * FROM indicator_payloads))"""

_RECORDS_CTE = f"""
{_DOCUMENTS_CTE},
listed AS (
    SELECT *, CASE json_type(doc) WHEN 'ARRAY' THEN doc WHEN 'OBJECT' THEN coalesce(
        list_filter(json_extract(doc, '$.*'), lambda v: json_type(v) = 'ARRAY')[1], json_array(doc)) END AS items
    FROM documents),
records AS (SELECT feed, payload_id, loaded_at, {unnest_json_array("items")} FROM listed)"""

ENTRIES_CTE = f"""
{_DOCUMENTS_CTE},
features AS (
    SELECT *, {_INTEGER_ID} AS station_id, (item ->> '$.properties.name') AS station_name,
           (item ->> '$.properties.station_code') AS station_code, (item ->> '$.properties.type') AS station_type,
           (item ->> '$.properties.indicators') AS indicators,
           CASE WHEN json_type(item, '$.geometry.coordinates') = 'ARRAY' THEN list_transform(
               json_extract(item, '$.geometry.coordinates[*]'), lambda c: TRY_CAST(c::TEXT AS DOUBLE))
           END AS coordinates
    FROM (SELECT payload_id, loaded_at, {unnest_json_array("(doc -> 'features')")} FROM documents WHERE feed = 'stations')),
usable AS (
    SELECT *, coordinates[2] AS lat, coordinates[1] AS lon FROM features
    WHERE station_id IS NOT NULL AND station_name IS NOT NULL AND lat + lon IS NOT NULL),
pollutants AS (
    SELECT *, {_INTEGER_ID} AS indicator_id, (item ->> 'unit') AS unit
    FROM (SELECT payload_id, loaded_at, {unnest_json_array("doc")} FROM documents WHERE feed = 'indicators')
    WHERE indicator_id IN (1, 3, 6, 21, 23))"""

SEEDED_DIMENSIONS_CTE = f"""
{ENTRIES_CTE},
fresh_stations AS (SELECT * FROM usable QUALIFY row_number() OVER (PARTITION BY station_id {_ORDER_BY_LATEST}) = 1),
seeded_stations AS (
    SELECT * FROM dim_station ANTI JOIN fresh_stations USING (station_id)
    UNION ALL
    SELECT station_id, f.station_name, f.station_code, f.station_type, f.lat, f.lon, coalesce(is_active, true),
           {_SEEDED_AT}
    FROM fresh_stations f LEFT JOIN dim_station USING (station_id)),
fresh_indicators AS (
    SELECT * FROM pollutants WHERE (item ->> 'name') IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY indicator_id {_ORDER_BY_LATEST}) = 1),
seeded_indicators AS (
    SELECT * FROM dim_indicator ANTI JOIN fresh_indicators USING (indicator_id)
    UNION ALL
    SELECT indicator_id, item ->> 'name', item ->> 'formula', unit,
           {FORECAST_CODE}, item ->> 'description', {_SEEDED_AT}
    FROM fresh_indicators)"""

SEED_STATION_DIMENSION = f"WITH {SEEDED_DIMENSIONS_CTE} SELECT * FROM seeded_stations"

SEED_INDICATOR_DIMENSION = (
    f"WITH {SEEDED_DIMENSIONS_CTE} SELECT * FROM seeded_indicators"
)

EXPORT_STATION_CATALOG = f"""
WITH {ENTRIES_CTE}
SELECT payload_id, position, {_EXPORTED_ID} AS station_id, coordinates,
       nullif(station_type, '') AS station_type,
       nullif(station_name, '') AS station_name, nullif(item ->> '$.properties.description', '') AS description,
       nullif(item ->> '$.properties.image', '') AS image, nullif(station_code, '') AS station_code,
       nullif(indicators, '') AS indicators
FROM features"""

EXPORT_INDICATOR_CATALOG = f"""
WITH {_RECORDS_CTE}
SELECT payload_id, position, {_EXPORTED_ID} AS indicator_id, nullif(item ->> 'name', '') AS indicator_name,
       nullif(item ->> 'formula', '') AS formula, nullif(item ->> 'unit', '') AS unit,
       nullif(item ->> 'description', '') AS description,
       CASE WHEN json_type(item, '$.levels') = 'ARRAY'
            THEN list_transform(json_extract(item, '$.levels[*]'), lambda l: (l ->> 'limit')::DOUBLE)
       END AS level_limits
FROM records WHERE feed = 'indicators'"""

CATALOG_FIELD_PROFILE = f"""
WITH RECURSIVE {_RECORDS_CTE},
objects AS (SELECT * FROM records WHERE json_type(item) = 'OBJECT'),
fields(feed, record, loaded_at, field_name, item) AS (
    SELECT feed, [payload_id, position], loaded_at, NULL::TEXT, item FROM objects
    UNION ALL
    SELECT feed, record, loaded_at, concat_ws('.', field_name, unnest(json_keys(item))),
           unnest(json_extract(item, '$.*'))
    FROM fields WHERE json_type(item) = 'OBJECT'),
leaves AS (
    SELECT *, CASE json_type(item) WHEN 'ARRAY' THEN 'array' WHEN 'BOOLEAN' THEN 'boolean'
                                   WHEN 'VARCHAR' THEN 'string' ELSE 'number' END AS kind
    FROM fields WHERE json_type(item) NOT IN ('OBJECT', 'NULL'))
SELECT feed, field_name, (SELECT count(*) FROM objects o WHERE o.feed = l.feed) AS n_records,
       count(DISTINCT record) AS n_filled, string_agg(DISTINCT kind, ',' ORDER BY kind) AS kinds,
       min(loaded_at) AS first_seen
FROM leaves l GROUP BY feed, field_name"""

INDICATOR_UNIT_CHECK = f"""
WITH {ENTRIES_CTE}
SELECT payload_id, position, indicator_id, unit,
       translate(trim(unit, ' '), chr(181) || chr(956) || '³ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                 'uu3abcdefghijklmnopqrstuvwxyz') AS normal_unit,
       if(normal_unit = 'ug/m3', 'passed', 'failed') AS status
FROM pollutants"""

STATION_CATALOG_CHANGES = f"""
WITH {ENTRIES_CTE},
snapshots AS (
    SELECT *, (station_name, station_code, station_type, lat, lon) AS state FROM usable
    QUALIFY row_number() OVER (PARTITION BY station_id, loaded_at {_ORDER_BY_LATEST}) = 1),
changes AS (
    SELECT * FROM snapshots QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY station_id ORDER BY loaded_at))
SELECT station_id, (row_number() OVER history)::INT AS version, station_name, station_code, station_type, lat, lon,
       loaded_at AS valid_from, lead(loaded_at) OVER history AS valid_to
FROM changes WINDOW history AS (PARTITION BY station_id ORDER BY loaded_at)"""

STATION_INDICATOR_PAIRS = f"""
WITH {ENTRIES_CTE},
newest AS (
    SELECT * FROM features WHERE station_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY station_id {_ORDER_BY_LATEST}) = 1),
tokens AS (
    SELECT station_id, trim(unnest(string_split(
        if(json_type(item, '$.properties.indicators') = 'ARRAY', indicators[2:-2], indicators), ',')), ' ') AS token
    FROM newest),
advertised AS (
    SELECT station_id, TRY_CAST(token AS BIGINT) AS indicator_id,
           list_has_all(list(indicator_id) OVER station, [1, 3, 6, 21, 23]) AS has_all_five
    FROM tokens WHERE token <> '' WINDOW station AS (PARTITION BY station_id)
    QUALIFY bool_and(regexp_full_match(token, '[-+]?[0-9]+')) OVER station)
SELECT station_id, indicator_id, count(*) AS times_listed, has_all_five FROM advertised GROUP BY ALL"""

STATION_TYPE_COUNTS = """
SELECT station_type, count(*) AS n_stations, (row_number() OVER (ORDER BY count(*) DESC, station_type))::INT AS position
FROM dim_station WHERE station_type IS NOT NULL GROUP BY station_type"""
