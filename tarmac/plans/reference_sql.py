"""Reference SQL (DuckDB dialect) stating what the named jobs return.

Each constant is a whole query over the tables registered as views under
their own names (``airport_feed``, ``airport_master``, ``airport_staging``).
They restate the rules independently of the Spark code and are used by the
tests to check the jobs. New master rows are numbered in key order, as the
jobs do: ``max(id) + row_number() OVER (ORDER BY key, attributes, s_id)``
with NULLs first.
"""

# Whole-text number patterns (DuckDB's regexp_full_match anchors itself).
_INT = "'[+-]?[0-9]+'"
_FLOAT = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"


def _int(x: str) -> str:
    return f"CASE WHEN regexp_full_match({x}, {_INT}) THEN TRY_CAST({x} AS BIGINT) END"


def _dbl(x: str) -> str:
    return (f"CASE WHEN regexp_full_match({x}, {_FLOAT}) AND isfinite(TRY_CAST({x} AS DOUBLE))"
            f" THEN TRY_CAST({x} AS DOUBLE) END")


def _warn_int(x: str) -> str:
    return f"({x} <> '' AND ({_int(x)}) IS NULL)"


def _warn_dbl(x: str) -> str:
    return f"({x} <> '' AND ({_dbl(x)}) IS NULL)"


def _province(region: str, country: str) -> str:
    return (f"NULLIF(substr(upper(NULLIF({region}, '')), length(NULLIF({country}, '')) + 2), '')")


_TEXT = ("ident", "type", "name", "continent", "iso_country", "iso_region", "municipality",
         "scheduled_service", "gps_code", "iata_code", "local_code", "home_link",
         "wikipedia_link", "keywords")

_RECORDS = "SELECT DISTINCT * FROM airport_feed"
_RECORDS_D = "SELECT DISTINCT * FROM airport_feed WHERE snapshot_date = DATE '2026-03-01'"

# The 18 typed columns in staging order.
_STAGING_SELECT = ", ".join([
    f"{_int('id')} AS id", "NULLIF(ident, '') AS ident", "NULLIF(type, '') AS type",
    "NULLIF(name, '') AS name", f"{_dbl('latitude_deg')} AS latitude_deg",
    f"{_dbl('longitude_deg')} AS longitude_deg", f"{_int('elevation_ft')} AS elevation_ft",
    "NULLIF(continent, '') AS continent", "NULLIF(iso_country, '') AS iso_country",
    "NULLIF(iso_region, '') AS iso_region", "NULLIF(municipality, '') AS municipality",
    "NULLIF(scheduled_service, '') AS scheduled_service", "NULLIF(gps_code, '') AS gps_code",
    "NULLIF(iata_code, '') AS iata_code", "NULLIF(local_code, '') AS local_code",
    "NULLIF(home_link, '') AS home_link", "NULLIF(wikipedia_link, '') AS wikipedia_link",
    "NULLIF(keywords, '') AS keywords"])

_NORMALIZE_SELECT = (
    "id AS s_id, NULLIF(ident, '') AS identifier, upper(NULLIF(name, '')) AS name, "
    "latitude_deg AS latitude, longitude_deg AS longitude, "
    "upper(NULLIF(municipality, '')) AS city, "
    f"{_province('iso_region', 'iso_country')} AS province, "
    "upper(NULLIF(iso_country, '')) AS country")

_MASTER_COLS = ("id, identifier, name, latitude, longitude, city, province, country, "
                "created, modified, version")

_CHANGED = ("coalesce(coalesce(t.name, ' ') <> s.name OR coalesce(t.city, ' ') <> s.city "
            "OR coalesce(t.province, ' ') <> s.province "
            "OR coalesce(t.country, ' ') <> s.country "
            "OR t.latitude <> s.latitude OR t.longitude <> s.longitude, false)")

_INSERT_ORDER = ("s.identifier NULLS FIRST, s.name NULLS FIRST, s.latitude NULLS FIRST, "
                 "s.longitude NULLS FIRST, s.city NULLS FIRST, s.province NULLS FIRST, "
                 "s.country NULLS FIRST, s.s_id NULLS FIRST")


def _merge(source_cte: str, target: str, run_ts: str) -> str:
    """The merged master with action, or no rows when the merge must fail."""
    ts = f"TIMESTAMP '{run_ts}'"
    return f"""
WITH s AS ({source_cte}),
t AS (SELECT * FROM {target}),
bad AS (
  SELECT s.identifier FROM s WHERE s.identifier IS NOT NULL
  GROUP BY s.identifier HAVING count(*) > 1
  INTERSECT SELECT identifier FROM t),
j AS (
  SELECT t.*, s.s_id AS s_s_id, s.name AS s_name, s.latitude AS s_latitude,
         s.longitude AS s_longitude, s.city AS s_city, s.province AS s_province,
         s.country AS s_country, s.identifier IS NOT NULL AS matched,
         s.identifier IS NOT NULL AND {_CHANGED} AS changed
  FROM t LEFT JOIN s ON t.identifier = s.identifier),
kept AS (
  SELECT id, identifier,
         CASE WHEN changed THEN s_name ELSE name END AS name,
         CASE WHEN changed THEN s_latitude ELSE latitude END AS latitude,
         CASE WHEN changed THEN s_longitude ELSE longitude END AS longitude,
         CASE WHEN changed THEN s_city ELSE city END AS city,
         CASE WHEN changed THEN s_province ELSE province END AS province,
         CASE WHEN changed THEN s_country ELSE country END AS country,
         created,
         CASE WHEN changed THEN {ts} ELSE modified END AS modified,
         CASE WHEN changed THEN version + 1 ELSE version END AS version,
         CASE WHEN NOT matched THEN 'retained' WHEN changed THEN 'update'
              ELSE 'unchanged' END AS action
  FROM j),
ins AS (
  SELECT CAST((SELECT coalesce(max(id), 0) FROM t) + row_number() OVER (ORDER BY {_INSERT_ORDER})
              AS BIGINT) AS id,
         s.identifier, s.name, s.latitude, s.longitude, s.city, s.province, s.country,
         {ts} AS created, {ts} AS modified, CAST(0 AS BIGINT) AS version,
         'insert' AS action
  FROM s
  WHERE s.identifier IS NULL
     OR NOT EXISTS (SELECT 1 FROM t WHERE t.identifier = s.identifier)),
merged AS (SELECT * FROM kept UNION ALL SELECT * FROM ins)
SELECT * FROM merged WHERE NOT EXISTS (SELECT 1 FROM bad)
"""


_STAGING_SOURCE = f"SELECT {_NORMALIZE_SELECT} FROM airport_staging"
_FEED_SOURCE_D = (f"SELECT {_NORMALIZE_SELECT} FROM (SELECT {_STAGING_SELECT} FROM "
                  f"({_RECORDS_D}) r) st WHERE id IS NOT NULL")

PARSE_INT = f"""
SELECT feed_file, line_no, {_int('id')} AS id_value, {_int('elevation_ft')} AS elevation_value
FROM ({_RECORDS}) r
"""

PARSE_DOUBLE = f"""
SELECT feed_file, line_no, {_dbl('latitude_deg')} AS latitude_value,
       {_dbl('longitude_deg')} AS longitude_value
FROM ({_RECORDS}) r
"""

EMPTY_TO_NULL = ("SELECT feed_file, line_no, "
                 + ", ".join(f"NULLIF({c}, '') AS {c}" for c in _TEXT)
                 + f" FROM ({_RECORDS}) r")

UPPER_TEXT = f"""
SELECT feed_file, line_no, upper(NULLIF(name, '')) AS name,
       upper(NULLIF(municipality, '')) AS municipality,
       upper(NULLIF(iso_region, '')) AS iso_region, upper(NULLIF(iso_country, '')) AS iso_country
FROM ({_RECORDS}) r
"""

PROVINCE_FROM_REGION = f"""
SELECT feed_file, line_no, {_province('iso_region', 'iso_country')} AS province
FROM ({_RECORDS}) r
"""

NULL_DEFAULT = """
SELECT id, coalesce(name, ' ') AS name, coalesce(city, ' ') AS city,
       coalesce(province, ' ') AS province, coalesce(country, ' ') AS country
FROM airport_master
"""

REJECT_INVALID_ID = f"""
SELECT feed_file, line_no, id AS raw_id, ident FROM ({_RECORDS}) r WHERE ({_int('id')}) IS NULL
"""

TYPED_PROJECTION = f"""
SELECT * FROM (SELECT feed_file, line_no, {_STAGING_SELECT} FROM ({_RECORDS}) r)
WHERE id IS NOT NULL
"""

PARSE_DIAGNOSTICS = f"""
WITH r AS ({_RECORDS}), k AS (SELECT * FROM r WHERE ({_int('id')}) IS NOT NULL)
SELECT feed_file, line_no, 'id' AS column_name, ident, id AS raw_value, 'rejected' AS action
FROM r WHERE ({_int('id')}) IS NULL
UNION ALL
SELECT feed_file, line_no, 'latitude_deg', ident, latitude_deg, 'nulled'
FROM k WHERE {_warn_dbl('latitude_deg')}
UNION ALL
SELECT feed_file, line_no, 'longitude_deg', ident, longitude_deg, 'nulled'
FROM k WHERE {_warn_dbl('longitude_deg')}
UNION ALL
SELECT feed_file, line_no, 'elevation_ft', ident, elevation_ft, 'nulled'
FROM k WHERE {_warn_int('elevation_ft')}
"""

LOAD_COUNTS = f"""
WITH r AS ({_RECORDS}),
f AS (SELECT feed_file, ({_int('id')}) IS NULL AS bad,
             CAST({_warn_dbl('latitude_deg')} AS INT) + CAST({_warn_dbl('longitude_deg')} AS INT)
             + CAST({_warn_int('elevation_ft')} AS INT) AS w
      FROM r)
SELECT feed_file, CAST(count(*) AS BIGINT) AS records,
       CAST(count(*) FILTER (WHERE bad) AS BIGINT) AS rejected,
       CAST(count(*) FILTER (WHERE NOT bad) AS BIGINT) AS staged,
       CAST(coalesce(sum(CASE WHEN bad THEN 0 ELSE w END), 0) AS BIGINT) AS warnings
FROM f GROUP BY feed_file
"""

NORMALIZE_SOURCE = _STAGING_SOURCE

MATCH_JOIN = f"""
WITH s AS ({_STAGING_SOURCE})
SELECT t.id AS t_id, s.s_id, t.identifier FROM airport_master t
JOIN s ON t.identifier = s.identifier
"""

CHANGE_PREDICATE = f"""
WITH s AS ({_STAGING_SOURCE})
SELECT t.id AS t_id, s.s_id, t.identifier, {_CHANGED} AS changed FROM airport_master t
JOIN s ON t.identifier = s.identifier
"""

NEW_ROWS_ANTI_JOIN = f"""
WITH s AS ({_STAGING_SOURCE})
SELECT * FROM s WHERE identifier IS NULL
   OR NOT EXISTS (SELECT 1 FROM airport_master t WHERE t.identifier = s.identifier)
"""

RETAIN_TARGET_ONLY = f"""
WITH s AS ({_STAGING_SOURCE})
SELECT {_MASTER_COLS} FROM airport_master t WHERE identifier IS NULL
   OR NOT EXISTS (SELECT 1 FROM s WHERE t.identifier = s.identifier)
"""

MERGE_CARDINALITY_CHECK = f"""
WITH s AS ({_STAGING_SOURCE}),
sc AS (SELECT identifier, count(*) AS n FROM s WHERE identifier IS NOT NULL GROUP BY 1),
tc AS (SELECT identifier, count(*) AS n FROM airport_master WHERE identifier IS NOT NULL
       GROUP BY 1)
SELECT tc.identifier, CAST(tc.n AS BIGINT) AS target_rows, CAST(sc.n AS BIGINT) AS source_rows
FROM tc JOIN sc ON tc.identifier = sc.identifier WHERE sc.n > 1
"""

MERGE_UPSERT = _merge(_STAGING_SOURCE, "airport_master", "2026-03-02 00:00:00")

MERGE_UPDATE = f"""
WITH s0 AS ({_STAGING_SOURCE}),
once AS (SELECT identifier FROM s0 WHERE identifier IS NOT NULL GROUP BY 1 HAVING count(*) = 1),
s AS (SELECT * FROM s0 WHERE identifier IN (SELECT identifier FROM once))
SELECT t.id, t.identifier, s.name, s.latitude, s.longitude, s.city, s.province, s.country,
       t.created, TIMESTAMP '2026-03-02 00:00:00' AS modified, t.version + 1 AS version
FROM airport_master t JOIN s ON t.identifier = s.identifier WHERE {_CHANGED}
"""

MERGE_INSERT = f"""
WITH s AS ({_STAGING_SOURCE}), t AS (SELECT * FROM airport_master)
SELECT CAST((SELECT coalesce(max(id), 0) FROM t) + row_number() OVER (ORDER BY {_INSERT_ORDER})
            AS BIGINT) AS id,
       s.identifier, s.name, s.latitude, s.longitude, s.city, s.province, s.country,
       TIMESTAMP '2026-03-02 00:00:00' AS created, TIMESTAMP '2026-03-02 00:00:00' AS modified,
       CAST(0 AS BIGINT) AS version
FROM s WHERE s.identifier IS NULL
   OR NOT EXISTS (SELECT 1 FROM t WHERE t.identifier = s.identifier)
"""

SURROGATE_KEYS = f"""
WITH s AS ({_STAGING_SOURCE}), t AS (SELECT * FROM airport_master)
SELECT s.s_id, s.identifier,
       CAST((SELECT coalesce(max(id), 0) FROM t) + row_number() OVER (ORDER BY {_INSERT_ORDER})
            AS BIGINT) AS id
FROM s WHERE s.identifier IS NULL
   OR NOT EXISTS (SELECT 1 FROM t WHERE t.identifier = s.identifier)
"""

AUDIT_COLUMNS = f"""
SELECT identifier, action, created, modified, version
FROM ({_merge(_STAGING_SOURCE, 'airport_master', '2026-03-02 00:00:00')})
"""

MERGE_COUNTS = f"""
WITH m AS ({_merge(_STAGING_SOURCE, 'airport_master', '2026-03-02 00:00:00')})
SELECT CAST(count(*) FILTER (WHERE action = 'update') AS BIGINT) AS updated,
       CAST(count(*) FILTER (WHERE action = 'insert') AS BIGINT) AS inserted,
       CAST(count(*) FILTER (WHERE action = 'unchanged') AS BIGINT) AS unchanged,
       CAST(count(*) FILTER (WHERE action = 'retained') AS BIGINT) AS retained,
       CAST(count(*) FILTER (WHERE action IN ('update', 'insert')) AS BIGINT) AS affected
FROM m HAVING count(*) > 0
"""

CHANGED_ATTRIBUTES = f"""
WITH s AS ({_STAGING_SOURCE}),
u AS (SELECT t.id AS t_id, t.identifier, t.name AS o_name, s.name AS n_name, t.city AS o_city,
             s.city AS n_city, t.province AS o_province, s.province AS n_province,
             t.country AS o_country, s.country AS n_country, t.latitude AS o_lat,
             s.latitude AS n_lat, t.longitude AS o_lon, s.longitude AS n_lon
      FROM airport_master t JOIN s ON t.identifier = s.identifier WHERE {_CHANGED}
      AND NOT EXISTS (SELECT 1 FROM s d WHERE d.identifier IN (SELECT identifier FROM airport_master)
                      GROUP BY d.identifier HAVING count(*) > 1))
SELECT t_id, identifier, 'name' AS column_name, o_name AS old_text, n_name AS new_text,
       CAST(NULL AS DOUBLE) AS old_number, CAST(NULL AS DOUBLE) AS new_number
FROM u WHERE o_name IS DISTINCT FROM n_name
UNION ALL SELECT t_id, identifier, 'city', o_city, n_city, NULL, NULL FROM u
  WHERE o_city IS DISTINCT FROM n_city
UNION ALL SELECT t_id, identifier, 'province', o_province, n_province, NULL, NULL FROM u
  WHERE o_province IS DISTINCT FROM n_province
UNION ALL SELECT t_id, identifier, 'country', o_country, n_country, NULL, NULL FROM u
  WHERE o_country IS DISTINCT FROM n_country
UNION ALL SELECT t_id, identifier, 'latitude', NULL, NULL, o_lat, n_lat FROM u
  WHERE o_lat IS DISTINCT FROM n_lat
UNION ALL SELECT t_id, identifier, 'longitude', NULL, NULL, o_lon, n_lon FROM u
  WHERE o_lon IS DISTINCT FROM n_lon
"""

MASTER_DUPLICATE_KEYS = """
SELECT identifier, CAST(count(*) AS BIGINT) AS rows, list_sort(list(id)) AS ids
FROM airport_master WHERE identifier IS NOT NULL GROUP BY identifier HAVING count(*) > 1
"""

SOURCE_DUPLICATE_KEYS = f"""
WITH st AS (SELECT feed_file, NULLIF(ident, '') AS identifier FROM ({_RECORDS}) r
            WHERE ({_int('id')}) IS NOT NULL),
d AS (SELECT feed_file, identifier, count(*) AS n FROM st WHERE identifier IS NOT NULL
      GROUP BY 1, 2 HAVING count(*) > 1)
SELECT feed_file, identifier, CAST(n AS BIGINT) AS rows,
       EXISTS (SELECT 1 FROM airport_master t WHERE t.identifier = d.identifier) AS in_master
FROM d
"""

STAGING_REFRESH = f"""
SELECT * FROM (SELECT {_STAGING_SELECT} FROM ({_RECORDS_D}) r) WHERE id IS NOT NULL
"""

AIRPORT_ENRICH = _merge(_FEED_SOURCE_D, "airport_master", "2026-03-02 00:00:00")

MASTER_PUBLISH = f"SELECT {_MASTER_COLS} FROM ({AIRPORT_ENRICH})"

INITIAL_LOAD = f"""
SELECT {_MASTER_COLS} FROM ({_merge(_FEED_SOURCE_D, '(SELECT * FROM airport_master WHERE false)',
                                    '2026-03-02 00:00:00')})
"""

RUN_REPORT = f"""
WITH r AS ({_RECORDS_D}),
m AS ({AIRPORT_ENRICH})
SELECT CAST(count(DISTINCT feed_file) AS BIGINT) AS files,
       CAST(count(*) + count(DISTINCT feed_file) AS BIGINT) AS lines_read,
       CAST(count(*) FILTER (WHERE ({_int('id')}) IS NOT NULL) AS BIGINT) AS staged,
       CAST(count(*) FILTER (WHERE ({_int('id')}) IS NULL) AS BIGINT) AS rejected,
       (SELECT CASE WHEN count(*) > 0 THEN CAST(count(*) FILTER (WHERE action IN ('update', 'insert'))
               AS BIGINT) END FROM m) AS affected
FROM r
"""

STAGING_RESUME_MERGE = _merge(_STAGING_SOURCE, "airport_master", "2026-03-01 01:00:00")

NEAR_MISS_KEYS = f"""
WITH st AS (SELECT feed_file, NULLIF(ident, '') AS identifier FROM ({_RECORDS}) r
            WHERE ({_int('id')}) IS NOT NULL),
mk AS (SELECT DISTINCT identifier FROM airport_master WHERE identifier IS NOT NULL),
sk AS (SELECT feed_file, identifier AS ident, count(*) AS n FROM st
       WHERE identifier IS NOT NULL AND identifier NOT IN (SELECT identifier FROM mk)
       GROUP BY 1, 2)
SELECT sk.feed_file, sk.ident, mk.identifier,
       CASE WHEN upper(sk.ident) = upper(mk.identifier) THEN 'case'
            WHEN trim(sk.ident) = trim(mk.identifier) THEN 'spaces'
            ELSE 'case_and_spaces' END AS kind,
       CAST(sk.n AS BIGINT) AS rows
FROM sk JOIN mk ON upper(trim(sk.ident)) = upper(trim(mk.identifier))
"""

#: Reference SQL by job name.
AIRPORT_DIRECTORY = f"""
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY ident ORDER BY snapshot_date DESC, landed_at DESC,
                               feed_file DESC, line_no DESC) AS newest
  FROM ({_RECORDS}) WHERE ({_int('id')}) IS NOT NULL AND ident <> '')
SELECT t.id, t.identifier, t.name, t.latitude, t.longitude, t.city, t.province, t.country,
       NULLIF(r.type, '') AS type, {_int('r.elevation_ft')} AS elevation_ft,
       NULLIF(continent, '') AS continent, NULLIF(scheduled_service, '') AS scheduled_service,
       NULLIF(gps_code, '') AS gps_code, NULLIF(iata_code, '') AS iata_code,
       NULLIF(local_code, '') AS local_code, NULLIF(home_link, '') AS home_link,
       NULLIF(wikipedia_link, '') AS wikipedia_link, NULLIF(keywords, '') AS keywords,
       snapshot_date AS last_listed
FROM airport_master t LEFT JOIN r ON t.identifier = r.ident AND newest = 1
"""

REKEYED_AIRPORTS = f"""
WITH m AS ({AIRPORT_ENRICH})
SELECT * FROM (
  SELECT o.id, o.identifier AS old_identifier, n.identifier AS new_identifier, n.name,
         2 * 6371.0088 * asin(sqrt(least(1,
           power(sin(radians(n.latitude - o.latitude) / 2), 2)
           + cos(radians(o.latitude)) * cos(radians(n.latitude))
             * power(sin(radians(n.longitude - o.longitude) / 2), 2)))) AS distance_km
  FROM m o JOIN m n ON upper(o.name) = upper(n.name) AND o.action = 'retained' AND n.action = 'insert')
WHERE distance_km <= 1
"""

UNRESOLVED_DIFFERENCES = f"""
WITH s AS ({_FEED_SOURCE_D}),
u AS (SELECT t.id, t.identifier, t.name AS m_name, s.name AS f_name, t.city AS m_city, s.city AS f_city,
             t.province AS m_province, s.province AS f_province, t.country AS m_country,
             s.country AS f_country, t.latitude AS m_lat, s.latitude AS f_lat, t.longitude AS m_lon,
             s.longitude AS f_lon
      FROM airport_master t JOIN s ON t.identifier = s.identifier
      WHERE NOT {_CHANGED} AND EXISTS (FROM ({AIRPORT_ENRICH}))),
v AS (SELECT id, identifier, 'name' AS column_name, m_name AS master_text, f_name AS feed_text,
             CAST(NULL AS DOUBLE) AS master_number, CAST(NULL AS DOUBLE) AS feed_number FROM u
      UNION ALL SELECT id, identifier, 'city', m_city, f_city, NULL, NULL FROM u
      UNION ALL SELECT id, identifier, 'province', m_province, f_province, NULL, NULL FROM u
      UNION ALL SELECT id, identifier, 'country', m_country, f_country, NULL, NULL FROM u
      UNION ALL SELECT id, identifier, 'latitude', NULL, NULL, m_lat, f_lat FROM u
      UNION ALL SELECT id, identifier, 'longitude', NULL, NULL, m_lon, f_lon FROM u)
SELECT * FROM v
WHERE master_text IS DISTINCT FROM feed_text OR master_number IS DISTINCT FROM feed_number
"""

BY_NAME = {
    "airport_directory": AIRPORT_DIRECTORY,
    "rekeyed_airports": REKEYED_AIRPORTS,
    "unresolved_differences": UNRESOLVED_DIFFERENCES,
    "parse_int": PARSE_INT,
    "parse_double": PARSE_DOUBLE,
    "empty_to_null": EMPTY_TO_NULL,
    "upper_text": UPPER_TEXT,
    "province_from_region": PROVINCE_FROM_REGION,
    "null_default": NULL_DEFAULT,
    "reject_invalid_id": REJECT_INVALID_ID,
    "typed_projection": TYPED_PROJECTION,
    "parse_diagnostics": PARSE_DIAGNOSTICS,
    "load_counts": LOAD_COUNTS,
    "normalize_source": NORMALIZE_SOURCE,
    "match_join": MATCH_JOIN,
    "change_predicate": CHANGE_PREDICATE,
    "new_rows_anti_join": NEW_ROWS_ANTI_JOIN,
    "retain_target_only": RETAIN_TARGET_ONLY,
    "merge_cardinality_check": MERGE_CARDINALITY_CHECK,
    "merge_update": MERGE_UPDATE,
    "merge_insert": MERGE_INSERT,
    "surrogate_keys": SURROGATE_KEYS,
    "merge_upsert": MERGE_UPSERT,
    "audit_columns": AUDIT_COLUMNS,
    "merge_counts": MERGE_COUNTS,
    "changed_attributes": CHANGED_ATTRIBUTES,
    "master_duplicate_keys": MASTER_DUPLICATE_KEYS,
    "source_duplicate_keys": SOURCE_DUPLICATE_KEYS,
    "staging_refresh": STAGING_REFRESH,
    "airport_enrich": AIRPORT_ENRICH,
    "master_publish": MASTER_PUBLISH,
    "initial_load": INITIAL_LOAD,
    "run_report": RUN_REPORT,
    "staging_resume_merge": STAGING_RESUME_MERGE,
    "near_miss_keys": NEAR_MISS_KEYS,
}


def merge_sql(source_sql: str, target: str, run_ts: str) -> str:
    """The merge of normalised source rows into ``target`` (a table or subquery)."""
    return _merge(source_sql, target, run_ts)


def feed_source_sql(where: str) -> str:
    """Normalised staged rows of the distinct feed records that satisfy ``where``."""
    return (f"SELECT {_NORMALIZE_SELECT} FROM (SELECT {_STAGING_SELECT} FROM "
            f"(SELECT DISTINCT * FROM airport_feed WHERE {where}) r) st WHERE id IS NOT NULL")
