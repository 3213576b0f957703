"""Expected results of the named jobs, stated as SQL for DuckDB over the raw tables.

Each constant states, in plain SQL over the tables `daily`, `stations`, `inventory`,
`countries` and `states` (the last four one text line per row, column `line`), the rows a job
in `wxarchive.plans.queries` returns. The tests run both and compare. The SQL is deliberately
naive (all pairs, recursive reachability, brute-force sets): it is a statement of the result,
not a plan for computing it at scale.
"""

from __future__ import annotations

CORE_LIST = "('PRCP', 'SNOW', 'SNWD', 'TMAX', 'TMIN')"


def _field(start: int, length: int) -> str:
    return f"NULLIF(trim(substring(line, {start}, {length})), '')"


STATIONS_PARSED = f"""stations_parsed AS (
  SELECT {_field(1, 11)} AS id,
         TRY_CAST({_field(13, 8)} AS DOUBLE) AS latitude,
         TRY_CAST({_field(22, 9)} AS DOUBLE) AS longitude,
         TRY_CAST({_field(32, 6)} AS DOUBLE) AS elevation,
         {_field(39, 2)} AS state,
         {_field(42, 30)} AS name,
         {_field(73, 3)} AS gsn_flag,
         {_field(77, 3)} AS hcn_crn_flag,
         {_field(81, 5)} AS wmo_id
  FROM stations
)"""

INVENTORY_PARSED = f"""inventory_parsed AS (
  SELECT {_field(1, 11)} AS id,
         TRY_CAST({_field(13, 8)} AS DOUBLE) AS latitude,
         TRY_CAST({_field(22, 9)} AS DOUBLE) AS longitude,
         {_field(32, 4)} AS element,
         TRY_CAST({_field(37, 4)} AS INTEGER) AS first_year,
         TRY_CAST({_field(42, 4)} AS INTEGER) AS last_year
  FROM inventory
)"""

COUNTRIES_PARSED = f"""countries_parsed AS (
  SELECT {_field(1, 2)} AS code, {_field(4, 47)} AS name FROM countries
)"""

STATES_PARSED = f"""states_parsed AS (
  SELECT {_field(1, 2)} AS code, {_field(4, 47)} AS name FROM states
)"""

DAILY_TYPED = """daily_typed AS (
  SELECT id,
         CASE WHEN regexp_full_match(obs_date, '[0-9]{8}')
              THEN CAST(try_strptime(obs_date, '%Y%m%d') AS DATE) END AS obs_date,
         element, value, measurement_flag, quality_flag, source_flag, observation_time, file_year
  FROM daily
)"""

STATIONS_DISTINCT = """stations_distinct AS (
  SELECT DISTINCT * FROM stations_parsed WHERE id IS NOT NULL
)"""

INVENTORY_SUMMARY = f"""inventory_summary AS (
  SELECT id,
         CAST(min(first_year) AS INTEGER) AS first_year,
         CAST(max(last_year) AS INTEGER) AS last_year,
         CAST(count(DISTINCT element) AS INTEGER) AS num_elements,
         CAST(count(DISTINCT CASE WHEN element IN {CORE_LIST} THEN element END) AS INTEGER) AS num_core_elements,
         coalesce(bool_or(element = 'PRCP'), false) AS has_prcp,
         CAST(count(DISTINCT element) - count(DISTINCT CASE WHEN element IN {CORE_LIST} THEN element END) AS INTEGER)
           AS num_other_elements
  FROM inventory_parsed WHERE id IS NOT NULL GROUP BY id
)"""

CATALOG = """catalog AS (
  SELECT s.id, substring(s.id, 1, 2) AS country_code, s.latitude, s.longitude, s.elevation, s.state, s.name,
         s.gsn_flag, s.hcn_crn_flag, s.wmo_id, c.name AS country_name, t.name AS state_name,
         i.first_year, i.last_year, i.num_elements, i.num_core_elements, i.has_prcp, i.num_other_elements
  FROM stations_distinct s
  LEFT JOIN countries_parsed c ON substring(s.id, 1, 2) = c.code
  LEFT JOIN states_parsed t ON s.state = t.code
  LEFT JOIN inventory_summary i ON s.id = i.id
)"""

CATALOG_CTES = [STATIONS_PARSED, INVENTORY_PARSED, COUNTRIES_PARSED, STATES_PARSED, STATIONS_DISTINCT, INVENTORY_SUMMARY, CATALOG]


def _with(ctes, body: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n" + body.strip()


def _cosines(a1, b1, a2, b2) -> str:
    x = f"(sin(radians({a1})) * sin(radians({a2})) + cos(radians({a1})) * cos(radians({a2})) * cos(radians({b2}) - radians({b1})))"
    return f"6373.0 * acos(CASE WHEN {x} < -1 THEN -1.0 WHEN {x} > 1 THEN 1.0 ELSE {x} END)"


def _haversine(a1, b1, a2, b2) -> str:
    h = (
        f"(pow(sin((radians({a2}) - radians({a1})) / 2), 2) + cos(radians({a1})) * cos(radians({a2})) "
        f"* pow(sin((radians({b2}) - radians({b1})) / 2), 2))"
    )
    hc = f"(CASE WHEN {h} < 0 THEN 0.0 WHEN {h} > 1 THEN 1.0 ELSE {h} END)"
    return f"2 * 6373.0 * atan2(sqrt({hc}), sqrt(1 - {hc}))"


def _catalog_filter(cond: str) -> str:
    return _with(CATALOG_CTES, f"SELECT * FROM catalog WHERE coalesce({cond}, false)")


COUNTRY_PAIRS = _with(
    CATALOG_CTES,
    f"""
SELECT a.id AS id1, a.name AS name1, a.latitude AS latitude1, a.longitude AS longitude1,
       b.id AS id2, b.name AS name2, b.latitude AS latitude2, b.longitude AS longitude2,
       {_cosines('a.latitude', 'a.longitude', 'b.latitude', 'b.longitude')} AS distance_km
FROM catalog a JOIN catalog b ON a.country_name = 'New Zealand' AND b.country_name = 'New Zealand' AND a.id <> b.id
""",
)

RAINFALL_BY_COUNTRY_YEAR = _with(
    [DAILY_TYPED],
    """
SELECT substring(id, 1, 2) AS country_code, CAST(year(obs_date) AS INTEGER) AS year, avg(value) AS mean_rainfall
FROM daily_typed WHERE element = 'PRCP' AND obs_date IS NOT NULL GROUP BY 1, 2
""",
)

UNPAIRED_TEMPERATURE_DAYS = _with(
    [DAILY_TYPED],
    """
SELECT id, obs_date FROM daily_typed WHERE element IN ('TMIN', 'TMAX') GROUP BY id, obs_date
HAVING bool_or(element = 'TMIN') AND NOT bool_or(element = 'TMAX')
""",
)

COUNTRY_TEMPERATURE_SERIES = _with(
    [DAILY_TYPED], "SELECT * FROM daily_typed WHERE starts_with(id, 'NZ') AND element IN ('TMAX', 'TMIN')"
)

COUNTRY_DAILY_MEAN = _with(
    [DAILY_TYPED],
    """
SELECT obs_date, element, avg(value) AS mean_value FROM daily_typed
WHERE starts_with(id, 'NZ') AND element IN ('TMAX', 'TMIN') GROUP BY obs_date, element
""",
)

ALL_DAILY = _with([DAILY_TYPED], "SELECT * FROM daily_typed")

STATION_CATALOG = _with(CATALOG_CTES, "SELECT * FROM catalog")

# Distance of two ids' closest listings, where it is under 500 km.
STATIONS_APART = f"""places AS (
  SELECT DISTINCT id, latitude, longitude FROM stations_parsed
  WHERE id IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
),
apart AS (
  SELECT id, neighbour, min(km) AS km FROM (
    SELECT a.id, b.id AS neighbour, {_cosines('a.latitude', 'a.longitude', 'b.latitude', 'b.longitude')} AS km
    FROM places a JOIN places b ON a.id <> b.id
  ) WHERE km < 500 GROUP BY id, neighbour
)"""

EXPECTED_SQL = {
    "parse_stations": _with([STATIONS_PARSED], "SELECT * FROM stations_parsed"),
    "parse_inventory": _with([INVENTORY_PARSED], "SELECT * FROM inventory_parsed"),
    "parse_countries": _with([COUNTRIES_PARSED], "SELECT * FROM countries_parsed"),
    "parse_states": _with([STATES_PARSED], "SELECT * FROM states_parsed"),
    "load_daily_observations": ALL_DAILY,
    "incremental_daily_load": ALL_DAILY,
    "stream_daily_ingest": ALL_DAILY,
    "preview_daily": _with(
        [DAILY_TYPED],
        """
SELECT * FROM daily_typed WHERE file_year = 2017
ORDER BY id NULLS FIRST, obs_date NULLS FIRST, element NULLS FIRST, value NULLS FIRST, source_flag NULLS FIRST,
         measurement_flag NULLS FIRST, quality_flag NULLS FIRST, observation_time NULLS FIRST
LIMIT 1000
""",
    ),
    "select_element_observations": _with([DAILY_TYPED], f"SELECT * FROM daily_typed WHERE element IN {CORE_LIST}"),
    "inventory_summary": _with([INVENTORY_PARSED, INVENTORY_SUMMARY], "SELECT * FROM inventory_summary"),
    "stations_with_country": _with(
        [STATIONS_PARSED, COUNTRIES_PARSED, STATIONS_DISTINCT],
        """
SELECT s.*, substring(s.id, 1, 2) AS country_code, c.name AS country_name
FROM stations_distinct s LEFT JOIN countries_parsed c ON substring(s.id, 1, 2) = c.code
""",
    ),
    "stations_with_state": _with(
        [STATIONS_PARSED, STATES_PARSED, STATIONS_DISTINCT],
        "SELECT s.*, t.name AS state_name FROM stations_distinct s LEFT JOIN states_parsed t ON s.state = t.code",
    ),
    "station_catalog": STATION_CATALOG,
    "observations_with_station": _with(
        [DAILY_TYPED] + CATALOG_CTES,
        """
SELECT d.*, c.country_code, c.country_name, c.latitude, c.longitude, c.elevation, c.state, c.name, c.gsn_flag, c.hcn_crn_flag
FROM daily_typed d LEFT JOIN catalog c ON d.id = c.id
""",
    ),
    "stations_per_country": _with(
        [STATIONS_PARSED, COUNTRIES_PARSED],
        """
SELECT c.code, c.name, CAST(coalesce(n.num_stations, 0) AS BIGINT) AS num_stations
FROM countries_parsed c LEFT JOIN (
  SELECT substring(id, 1, 2) AS code, count(DISTINCT id) AS num_stations FROM stations_parsed WHERE id IS NOT NULL GROUP BY 1
) n ON c.code = n.code
""",
    ),
    "stations_per_state": _with(
        [STATIONS_PARSED, STATES_PARSED],
        """
SELECT t.code, t.name, CAST(coalesce(n.num_stations, 0) AS BIGINT) AS num_stations
FROM states_parsed t LEFT JOIN (
  SELECT state AS code, count(DISTINCT id) AS num_stations FROM stations_parsed
  WHERE id IS NOT NULL AND state IS NOT NULL GROUP BY 1
) n ON t.code = n.code
""",
    ),
    "station_census": _with(
        CATALOG_CTES,
        """
SELECT measure, CAST(num_stations AS BIGINT) AS num_stations FROM (
  SELECT 'all' AS measure, count(DISTINCT id) AS num_stations FROM catalog
  UNION ALL SELECT 'no_wmo_id', count(DISTINCT id) FILTER (WHERE wmo_id IS NULL) FROM catalog
  UNION ALL SELECT 'all_core', count(DISTINCT id) FILTER (WHERE num_core_elements = 5) FROM catalog
  UNION ALL SELECT 'precipitation_only', count(DISTINCT id) FILTER (WHERE num_elements = 1 AND has_prcp) FROM catalog
  UNION ALL SELECT 'other_elements', count(DISTINCT id) FILTER (WHERE num_other_elements >= 1) FROM catalog
  UNION ALL SELECT 'active_since', count(DISTINCT id) FILTER (WHERE last_year >= 2017) FROM catalog
  UNION ALL SELECT 'gsn', count(DISTINCT id) FILTER (WHERE gsn_flag = 'GSN') FROM catalog
  UNION ALL SELECT 'hcn', count(DISTINCT id) FILTER (WHERE hcn_crn_flag = 'HCN') FROM catalog
  UNION ALL SELECT 'crn', count(DISTINCT id) FILTER (WHERE hcn_crn_flag = 'CRN') FROM catalog
  UNION ALL SELECT 'two_networks', count(DISTINCT id) FILTER (WHERE gsn_flag IS NOT NULL AND hcn_crn_flag IS NOT NULL) FROM catalog
  UNION ALL SELECT 'any_network', count(DISTINCT id) FILTER (WHERE gsn_flag IS NOT NULL OR hcn_crn_flag IS NOT NULL) FROM catalog
  UNION ALL SELECT 'southern', count(DISTINCT id) FILTER (WHERE latitude < 0) FROM catalog
  UNION ALL SELECT 'in_country', count(DISTINCT id) FILTER (WHERE country_name = 'United States') FROM catalog
)
""",
    ),
    "stations_without_wmo_id": _catalog_filter("wmo_id IS NULL"),
    "stations_with_all_core_elements": _catalog_filter("num_core_elements = 5"),
    "precipitation_only_stations": _catalog_filter("num_elements = 1 AND has_prcp"),
    "stations_with_other_elements": _catalog_filter("num_other_elements >= 1"),
    "stations_active_since": _catalog_filter("last_year >= 2017"),
    "network_stations": _catalog_filter("gsn_flag = 'GSN'"),
    "multi_network_stations": _catalog_filter("gsn_flag IS NOT NULL AND hcn_crn_flag IS NOT NULL"),
    "any_network_stations": _catalog_filter("gsn_flag IS NOT NULL OR hcn_crn_flag IS NOT NULL"),
    "southern_hemisphere_stations": _catalog_filter("latitude < 0"),
    "stations_in_country": _catalog_filter("country_name = 'New Zealand'"),
    "network_coverage_by_country": _with(
        CATALOG_CTES,
        """
SELECT c.code, c.name,
       CAST(coalesce(n.gsn, 0) AS BIGINT) AS gsn_stations, CAST(coalesce(n.hcn, 0) AS BIGINT) AS hcn_stations,
       CAST(coalesce(n.crn, 0) AS BIGINT) AS crn_stations, CAST(coalesce(n.anynet, 0) AS BIGINT) AS any_network_stations
FROM countries_parsed c LEFT JOIN (
  SELECT country_code,
         count(DISTINCT id) FILTER (WHERE gsn_flag = 'GSN') AS gsn,
         count(DISTINCT id) FILTER (WHERE hcn_crn_flag = 'HCN') AS hcn,
         count(DISTINCT id) FILTER (WHERE hcn_crn_flag = 'CRN') AS crn,
         count(DISTINCT id) FILTER (WHERE gsn_flag IS NOT NULL OR hcn_crn_flag IS NOT NULL) AS anynet
  FROM catalog GROUP BY country_code
) n ON c.code = n.country_code
""",
    ),
    "distinct_station_count": _with(
        [STATIONS_PARSED, INVENTORY_PARSED],
        """
SELECT 'daily' AS source, CAST(count(DISTINCT id) + max(CASE WHEN id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS num_stations FROM daily
UNION ALL
SELECT 'stations', CAST(count(DISTINCT id) + max(CASE WHEN id IS NULL THEN 1 ELSE 0 END) AS BIGINT) FROM stations_parsed
UNION ALL
SELECT 'inventory', CAST(count(DISTINCT id) + max(CASE WHEN id IS NULL THEN 1 ELSE 0 END) AS BIGINT) FROM inventory_parsed
""",
    ),
    "rainfall_by_country_year": RAINFALL_BY_COUNTRY_YEAR,
    "stream_rainfall_by_country_year": RAINFALL_BY_COUNTRY_YEAR,
    "core_element_counts": _with(
        [DAILY_TYPED],
        f"SELECT element, count(*) AS num_observations FROM daily_typed WHERE element IN {CORE_LIST} GROUP BY element",
    ),
    "country_temperature_series": COUNTRY_TEMPERATURE_SERIES,
    "daily_mean_by_element": _with(
        [DAILY_TYPED], "SELECT obs_date, element, avg(value) AS mean_value FROM daily_typed GROUP BY obs_date, element"
    ),
    "country_daily_mean": COUNTRY_DAILY_MEAN,
    "stream_country_daily_mean_with_lateness": _with(
        [DAILY_TYPED],
        """
SELECT obs_date, element, avg(value) AS mean_value FROM daily_typed
WHERE starts_with(id, 'NZ') AND element IN ('TMAX', 'TMIN') AND obs_date IS NOT NULL AND file_year <= year(obs_date) + 1
GROUP BY obs_date, element
""",
    ),
    "years_covered": _with(
        [DAILY_TYPED],
        """
SELECT count(DISTINCT year(obs_date)) AS num_years FROM daily_typed
WHERE starts_with(id, 'NZ') AND element IN ('TMAX', 'TMIN')
""",
    ),
    "archive_profile": """
SELECT file_year, count(*) AS num_rows, count(*) / sum(count(*)) OVER () AS share_of_rows FROM daily GROUP BY file_year
""".strip(),
    "daily_row_counts": f"""
SELECT 'all' AS measure, count(*) AS num_rows FROM daily
UNION ALL SELECT 'core', count(*) FROM daily WHERE element IN {CORE_LIST}
UNION ALL SELECT 'files_2010_2017', count(*) FROM daily WHERE file_year IN (2010, 2017)
UNION ALL SELECT 'files_2010_to_2015', count(*) FROM daily WHERE file_year BETWEEN 2010 AND 2015
""".strip(),
    "element_counts_by_year": "SELECT file_year, element, count(*) AS num_observations FROM daily GROUP BY file_year, element",
    "country_element_counts": """
SELECT substring(id, 1, 2) AS country_code, element, count(*) AS num_observations, count(DISTINCT id) AS num_stations
FROM daily GROUP BY 1, 2
""".strip(),
    "country_year_reporting_stations": _with(
        [DAILY_TYPED],
        """
SELECT substring(id, 1, 2) AS country_code, CAST(year(obs_date) AS INTEGER) AS year, count(DISTINCT id) AS num_stations
FROM daily_typed WHERE obs_date IS NOT NULL GROUP BY 1, 2
""",
    ),
    "quality_flag_summary": """
SELECT element, quality_flag, count(*) AS num_observations,
       count(*) / sum(count(*)) OVER (PARTITION BY element) AS share_of_element
FROM daily GROUP BY element, quality_flag
""".strip(),
    "late_arriving_rows": _with(
        [DAILY_TYPED],
        """
SELECT file_year, CAST(year(obs_date) AS INTEGER) AS obs_year, CAST(file_year - year(obs_date) AS INTEGER) AS delay_years,
       count(*) AS num_rows
FROM daily_typed WHERE obs_date IS NOT NULL AND year(obs_date) <> file_year GROUP BY 1, 2, 3
""",
    ),
    "top_reporting_stations": """
SELECT CAST(row_number() OVER (ORDER BY num_rows DESC, id) AS INTEGER) AS rank, id, num_rows,
       num_rows / (SELECT count(*) FROM daily) AS share_of_rows
FROM (SELECT id, count(*) AS num_rows FROM daily GROUP BY id)
ORDER BY num_rows DESC, id LIMIT 10
""".strip(),
    "station_year_completeness": _with(
        [DAILY_TYPED],
        """
SELECT id, CAST(year(obs_date) AS INTEGER) AS year, element,
       count(DISTINCT obs_date) FILTER (WHERE value IS NOT NULL) AS days_observed,
       CAST(CASE WHEN (year(obs_date) % 4 = 0 AND year(obs_date) % 100 <> 0) OR year(obs_date) % 400 = 0 THEN 366 ELSE 365 END
            AS INTEGER) AS days_in_year,
       count(DISTINCT obs_date) FILTER (WHERE value IS NOT NULL)
         / CASE WHEN (year(obs_date) % 4 = 0 AND year(obs_date) % 100 <> 0) OR year(obs_date) % 400 = 0 THEN 366 ELSE 365 END
         AS completeness
FROM daily_typed WHERE obs_date IS NOT NULL GROUP BY id, year(obs_date), element
""",
    ),
    "station_element_gaps": _with(
        [DAILY_TYPED],
        """
, days AS (
  SELECT DISTINCT id, element, obs_date, CAST(year(obs_date) AS INTEGER) AS year FROM daily_typed
  WHERE obs_date IS NOT NULL AND value IS NOT NULL AND value <> -9999
),
gaps AS (
  SELECT *, coalesce(
           obs_date - lag(obs_date) OVER (PARTITION BY id, element, year ORDER BY obs_date) - 1,
           obs_date - make_date(year, 1, 1)) AS gap
  FROM days
),
heard AS (
SELECT id, element, year, count(*) AS days_observed, min(obs_date) AS first_day, max(obs_date) AS last_day,
       CAST(greatest(max(gap), make_date(year, 12, 31) - max(obs_date)) AS INTEGER) AS longest_gap_days
FROM gaps GROUP BY id, element, year
),
spans AS (SELECT id, element, unnest(range(min(year), max(year) + 1)) AS year FROM heard GROUP BY id, element)
SELECT s.id, s.element, CAST(s.year AS INTEGER) AS year, coalesce(h.days_observed, 0) AS days_observed, h.first_day, h.last_day,
       coalesce(h.longest_gap_days, CAST(make_date(s.year + 1, 1, 1) - make_date(s.year, 1, 1) AS INTEGER)) AS longest_gap_days
FROM spans s LEFT JOIN heard h USING (id, element, year)
""",
    ),
    "station_record_highs": _with(
        [DAILY_TYPED],
        """
, ranked AS (
  SELECT id, CAST(month(obs_date) AS INTEGER) AS month, CAST(day(obs_date) AS INTEGER) AS day, value,
         CAST(year(obs_date) AS INTEGER) AS year,
         row_number() OVER (PARTITION BY id, month(obs_date), day(obs_date) ORDER BY value DESC, year(obs_date)) AS rn,
         count(*) OVER (PARTITION BY id, month(obs_date), day(obs_date)) AS num_values
  FROM daily_typed
  WHERE element = 'TMAX' AND obs_date IS NOT NULL AND value IS NOT NULL AND value <> -9999 AND quality_flag IS NULL
)
SELECT id, month, day, value AS record_tmax, year AS record_year, num_values FROM ranked WHERE rn = 1
""",
    ),
    "station_climate_normals": _with(
        [DAILY_TYPED],
        """
, days AS (
  SELECT id, element, obs_date, avg(value) AS day_value FROM daily_typed
  WHERE element IN ('TMAX', 'TMIN', 'PRCP') AND obs_date IS NOT NULL AND value IS NOT NULL AND value <> -9999 AND quality_flag IS NULL
    AND year(obs_date) BETWEEN 1991 AND 2020
  GROUP BY id, element, obs_date
),
months AS (
  SELECT id, element, year(obs_date) AS year, CAST(month(obs_date) AS INTEGER) AS month, count(*) AS num_days,
         CASE WHEN element = 'PRCP' THEN sum(day_value) ELSE avg(day_value) END AS month_value
  FROM days GROUP BY id, element, year(obs_date), month(obs_date)
)
SELECT id, element, month, avg(month_value) AS normal_value, count(*) AS num_years
FROM months WHERE num_days >= 24 GROUP BY id, element, month HAVING count(*) >= 10
""",
    ),
    "station_snow_season": _with(
        [DAILY_TYPED] + CATALOG_CTES,
        """
, snow AS (
  SELECT DISTINCT id, obs_date FROM daily_typed
  WHERE element = 'SNWD' AND obs_date IS NOT NULL AND value IS NOT NULL AND value <> -9999 AND value > 0
),
sides AS (SELECT id, max(latitude) < 0 AS south FROM catalog WHERE latitude IS NOT NULL GROUP BY id),
seasons AS (
  SELECT s.id, s.obs_date,
         CAST(CASE WHEN d.south THEN year(s.obs_date) WHEN month(s.obs_date) >= 7 THEN year(s.obs_date)
                   ELSE year(s.obs_date) - 1 END AS INTEGER) AS season
  FROM snow s JOIN sides d ON s.id = d.id
)
SELECT id, season, min(obs_date) AS first_snow, max(obs_date) AS last_snow, count(*) AS snow_days,
       CAST(max(obs_date) - min(obs_date) + 1 AS INTEGER) AS season_days
FROM seasons GROUP BY id, season
""",
    ),
    "tmin_above_tmax_days": _with(
        [DAILY_TYPED],
        """
SELECT id, obs_date, max(value) FILTER (WHERE element = 'TMIN') AS max_tmin, min(value) FILTER (WHERE element = 'TMAX') AS min_tmax
FROM daily_typed WHERE obs_date IS NOT NULL AND value IS NOT NULL AND element IN ('TMAX', 'TMIN')
GROUP BY id, obs_date
HAVING max(value) FILTER (WHERE element = 'TMIN') > min(value) FILTER (WHERE element = 'TMAX')
""",
    ),
    "country_year_temperature_extremes": _with(
        [DAILY_TYPED],
        """
SELECT substring(id, 1, 2) AS country_code, CAST(year(obs_date) AS INTEGER) AS year,
       max(value) FILTER (WHERE element = 'TMAX') AS max_tmax, min(value) FILTER (WHERE element = 'TMIN') AS min_tmin
FROM daily_typed
WHERE obs_date IS NOT NULL AND value IS NOT NULL AND value <> -9999 AND element IN ('TMAX', 'TMIN')
GROUP BY 1, 2
""",
    ),
    "station_monthly_temperature_means": _with(
        [DAILY_TYPED],
        """
SELECT id, CAST(year(obs_date) AS INTEGER) AS year, CAST(month(obs_date) AS INTEGER) AS month, element,
       count(value) AS num_values, avg(value) AS mean_value
FROM daily_typed WHERE obs_date IS NOT NULL AND element IN ('TMAX', 'TMIN')
GROUP BY 1, 2, 3, 4
""",
    ),
    "stream_unpaired_temperature_days": UNPAIRED_TEMPERATURE_DAYS,
    "daily_weather_table": _with(
        [DAILY_TYPED],
        f"""
, usable AS (
  SELECT DISTINCT id, obs_date, element, value FROM daily_typed
  WHERE element IN {CORE_LIST} AND obs_date IS NOT NULL AND value <> -9999 AND quality_flag IS NULL
),
means AS (SELECT id, obs_date, element, avg(value) AS v, count(*) AS n FROM usable GROUP BY ALL)
SELECT id, obs_date, max(v) FILTER (element = 'PRCP') AS prcp, max(v) FILTER (element = 'SNOW') AS snow,
       max(v) FILTER (element = 'SNWD') AS snwd, max(v) FILTER (element = 'TMAX') AS tmax,
       max(v) FILTER (element = 'TMIN') AS tmin, CAST(count(*) FILTER (n > 1) AS INTEGER) AS conflicting_elements
FROM means GROUP BY id, obs_date
""",
    ),
    "station_frost_days": _with(
        [DAILY_TYPED, STATIONS_PARSED],
        """
, days AS (
  SELECT id, obs_date, min(value) < 0 AS frost FROM daily_typed
  WHERE element = 'TMIN' AND obs_date IS NOT NULL AND value <> -9999 AND quality_flag IS NULL GROUP BY id, obs_date
),
sides AS (
  SELECT id, CASE WHEN min(latitude) >= 0 THEN 'N' WHEN max(latitude) < 0 THEN 'S' END AS side
  FROM stations_parsed WHERE latitude IS NOT NULL GROUP BY id
)
SELECT d.id, CAST(year(obs_date) AS INTEGER) AS year, count(*) AS days_observed, count(*) FILTER (frost) AS frost_days,
       CASE any_value(side) WHEN 'N' THEN max(obs_date) FILTER (frost AND month(obs_date) < 7)
                            WHEN 'S' THEN max(obs_date) FILTER (frost) END AS last_spring_frost,
       CASE any_value(side) WHEN 'N' THEN min(obs_date) FILTER (frost AND month(obs_date) >= 7)
                            WHEN 'S' THEN min(obs_date) FILTER (frost) END AS first_autumn_frost
FROM days d LEFT JOIN sides s ON d.id = s.id GROUP BY d.id, year(obs_date)
""",
    ),
    "global_temperature_anomalies": _with(
        [DAILY_TYPED, STATIONS_PARSED],
        """
, months AS (
  SELECT id, year(obs_date) AS year, month(obs_date) AS month,
         (avg(value) FILTER (element = 'TMAX') + avg(value) FILTER (element = 'TMIN')) / 2 AS t
  FROM daily_typed WHERE obs_date IS NOT NULL AND value <> -9999 AND quality_flag IS NULL GROUP BY ALL
),
normals AS (SELECT id, month, avg(t) AS normal FROM months WHERE year BETWEEN 1991 AND 2020 GROUP BY ALL HAVING count(t) >= 10),
cells AS (
  SELECT DISTINCT id, least(floor(latitude / 5), 17) AS r, CASE WHEN longitude = 180 THEN -36 ELSE floor(longitude / 5) END AS c
  FROM stations_parsed WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
),
placed AS (
  SELECT year, month, id, r, c, t - normal AS a FROM months JOIN normals USING (id, month) JOIN cells USING (id) WHERE t IS NOT NULL
),
means AS (SELECT year, month, r, c, avg(a) AS a FROM placed GROUP BY ALL)
SELECT CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, sum(a * cos(radians(r * 5 + 2.5))) / sum(cos(radians(r * 5 + 2.5))) AS anomaly,
       (SELECT count(DISTINCT id) FROM placed p WHERE p.year = m.year AND p.month = m.month) AS num_stations, count(*) AS num_cells
FROM means m GROUP BY year, month
""",
    ),
    "rainfall_deficiency": _with(
        [DAILY_TYPED],
        """
, readings AS (
  SELECT id, year(obs_date) * 12 + month(obs_date) - 1 AS m, value FROM daily_typed
  WHERE element = 'PRCP' AND obs_date IS NOT NULL AND value <> -9999 AND quality_flag IS NULL
),
seasons AS (
  SELECT id, m + later AS last, avg(value) AS rain FROM readings, (VALUES (0), (1), (2)) v(later)
  GROUP BY id, m + later HAVING count(DISTINCT later) = 3
),
compared AS (
  SELECT a.id, a.last, a.rain, count(*) AS num_years, count(*) FILTER (b.rain <= a.rain) / count(*) AS percentile
  FROM seasons a JOIN seasons b ON a.id = b.id AND a.last % 12 = b.last % 12 GROUP BY ALL HAVING count(*) >= 10
)
SELECT id, CAST(last // 12 AS INTEGER) AS year, CAST(last % 12 + 1 AS INTEGER) AS month, rain AS rainfall_3m, num_years, percentile, percentile <= 0.1 AS deficient
FROM compared
""",
    ),
    "rainfall_return_levels": _with(
        [DAILY_TYPED],
        """
, maxima AS (
  SELECT id, max(value) AS most FROM daily_typed
  WHERE element = 'PRCP' AND obs_date IS NOT NULL AND value <> -9999 AND quality_flag IS NULL GROUP BY id, year(obs_date)
),
fitted AS (SELECT id, count(*) AS num_years, avg(most) AS m, stddev_samp(most) * sqrt(6) / pi() AS b FROM maxima GROUP BY id HAVING count(*) >= 10)
SELECT id, t AS return_period, num_years, m - 0.5772156649 * b - b * ln(-ln(1 - 1 / t)) AS return_level
FROM fitted, (VALUES (10), (50), (100)) v(t)
""",
    ),
    "source_agreement": _with(
        [DAILY_TYPED],
        """
, readings AS (
  SELECT id, obs_date, element, source_flag, min(value) AS v FROM daily_typed
  WHERE obs_date IS NOT NULL AND value <> -9999 AND quality_flag IS NULL AND source_flag IS NOT NULL
  GROUP BY id, obs_date, element, source_flag HAVING min(value) = max(value)
)
SELECT a.element, a.source_flag AS source_a, b.source_flag AS source_b, count(*) AS shared_readings,
       count(*) FILTER (a.v = b.v) AS equal_readings, avg(b.v - a.v) AS mean_difference, avg(abs(b.v - a.v)) AS mean_abs_difference
FROM readings a JOIN readings b ON a.id = b.id AND a.obs_date = b.obs_date AND a.element = b.element AND a.source_flag < b.source_flag
GROUP BY ALL
""",
    ),
    "station_heat_waves": _with(
        [DAILY_TYPED],
        """
, days AS (
  SELECT id, obs_date, max(value) AS most FROM daily_typed
  WHERE element = 'TMAX' AND obs_date IS NOT NULL AND value <> -9999 AND quality_flag IS NULL GROUP BY id, obs_date
),
above AS (SELECT *, most - avg(most) OVER (PARTITION BY id, month(obs_date)) AS above FROM days),
runs AS (
  SELECT *, obs_date - CAST(row_number() OVER (PARTITION BY id ORDER BY obs_date) AS INTEGER) AS run FROM above WHERE above > 50
)
SELECT id, min(obs_date) AS start_date, max(obs_date) AS end_date, CAST(count(*) AS INTEGER) AS num_days,
       max(most) AS peak_tmax, avg(above) AS mean_excess
FROM runs GROUP BY id, run HAVING count(*) >= 3
""",
    ),
    "stream_heavy_rain_alerts": _with(
        [DAILY_TYPED],
        """
, days AS (
  SELECT id, obs_date, max(value) AS rain FROM daily_typed
  WHERE element = 'PRCP' AND obs_date IS NOT NULL AND value <> -9999 AND quality_flag IS NULL GROUP BY id, obs_date
)
SELECT a.id, a.obs_date, sum(b.rain) AS rain_3d, CAST(count(*) AS INTEGER) AS days_observed
FROM days a JOIN days b ON a.id = b.id AND b.obs_date BETWEEN a.obs_date - 2 AND a.obs_date
GROUP BY ALL HAVING sum(b.rain) >= 500
""",
    ),
    "station_growing_season": _with(
        [DAILY_TYPED, STATIONS_PARSED],
        """
, days AS (
  SELECT id, obs_date, min(value) < 0 AS frost FROM daily_typed
  WHERE element = 'TMIN' AND obs_date IS NOT NULL AND value <> -9999 AND quality_flag IS NULL GROUP BY id, obs_date
),
north AS (SELECT id FROM stations_parsed WHERE latitude IS NOT NULL GROUP BY id HAVING min(latitude) >= 0),
south AS (SELECT id FROM stations_parsed WHERE latitude IS NOT NULL GROUP BY id HAVING max(latitude) < 0),
frosts AS (SELECT id, year(obs_date) AS y, obs_date AS d, month(obs_date) < 7 AS early FROM days WHERE frost),
seasons AS (
  SELECT id, y, max(d) FILTER (early) AS a, min(d) FILTER (NOT early) AS b FROM frosts SEMI JOIN north USING (id) GROUP BY id, y
  UNION ALL
  SELECT s.id, s.y, max(s.d), min(n.d) FROM frosts s JOIN frosts n ON s.id = n.id AND n.y = s.y + 1 SEMI JOIN south ON south.id = s.id GROUP BY s.id, s.y
)
SELECT id, CAST(y AS INTEGER) AS year, a AS last_spring_frost, b AS first_autumn_frost, CAST(b - a - 1 AS INTEGER) AS frost_free_days,
       (SELECT count(*) FROM days d WHERE d.id = seasons.id AND d.obs_date > a AND d.obs_date < b) AS days_observed
FROM seasons WHERE a IS NOT NULL AND b IS NOT NULL
""",
    ),
    "climate_extreme_indices": _with(
        [DAILY_TYPED],
        """
, days AS (
  SELECT id, obs_date AS d, year(obs_date) AS y, max(value) FILTER (element = 'TMAX') AS hi, min(value) FILTER (element = 'TMIN') AS lo,
         max(value) FILTER (element = 'PRCP') AS rain
  FROM daily_typed WHERE element IN ('TMAX', 'TMIN', 'PRCP') AND obs_date IS NOT NULL AND value <> -9999 AND quality_flag IS NULL
  GROUP BY id, obs_date
),
rained AS (
  SELECT id, y, d, rain, rain >= 10 AS wet, d - CAST(row_number() OVER (PARTITION BY id, y, rain >= 10 ORDER BY d) AS INTEGER) AS run
  FROM days WHERE rain IS NOT NULL
),
spells AS (SELECT id, y, wet, count(*) AS n FROM rained GROUP BY id, y, wet, run),
five AS (
  SELECT a.id, a.y, a.d, sum(b.rain) AS total FROM rained a JOIN rained b ON a.id = b.id AND a.y = b.y AND b.d BETWEEN a.d - 4 AND a.d
  GROUP BY a.id, a.y, a.d HAVING count(*) = 5
)
SELECT id, CAST(y AS INTEGER) AS year,
       CASE WHEN count(hi) > 0 THEN count(*) FILTER (hi > 250) END AS summer_days,
       CASE WHEN count(hi) > 0 THEN count(*) FILTER (hi < 0) END AS icing_days,
       CASE WHEN count(lo) > 0 THEN count(*) FILTER (lo > 200) END AS tropical_nights,
       CASE WHEN count(rain) > 0 THEN count(*) FILTER (rain >= 100) END AS heavy_rain_days,
       CASE WHEN count(rain) > 0 THEN coalesce((SELECT max(n) FROM spells s WHERE s.id = days.id AND s.y = days.y AND NOT wet), 0) END AS longest_dry_spell,
       CASE WHEN count(rain) > 0 THEN coalesce((SELECT max(n) FROM spells s WHERE s.id = days.id AND s.y = days.y AND wet), 0) END AS longest_wet_spell,
       (SELECT max(total) FROM five f WHERE f.id = days.id AND f.y = days.y) AS wettest_5_days
FROM days GROUP BY id, y
""",
    ),
    "state_degree_days": _with(
        [DAILY_TYPED, STATIONS_PARSED, STATES_PARSED],
        """
, days AS (
  SELECT id, obs_date AS d, (max(value) FILTER (element = 'TMAX') + min(value) FILTER (element = 'TMIN')) / 2 AS t
  FROM daily_typed WHERE obs_date IS NOT NULL AND value <> -9999 AND quality_flag IS NULL GROUP BY id, obs_date
),
placed AS (SELECT DISTINCT id, state FROM stations_parsed WHERE state IS NOT NULL)
SELECT p.state, any_value(s.name) AS state_name, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, count(*) AS num_station_days,
       avg(greatest(183 - t, 0)) * any_value(day(last_day(d))) / 10 AS heating_degree_days,
       avg(greatest(t - 183, 0)) * any_value(day(last_day(d))) / 10 AS cooling_degree_days
FROM days JOIN placed p USING (id) LEFT JOIN states_parsed s ON s.code = p.state
WHERE t IS NOT NULL GROUP BY p.state, year(d), month(d)
""",
    ),
    "station_temperature_trends": _with(
        [DAILY_TYPED],
        """
, months AS (
  SELECT id, year(obs_date) AS y, month(obs_date) AS m, (avg(value) FILTER (element = 'TMAX') + avg(value) FILTER (element = 'TMIN')) / 2 AS t
  FROM daily_typed WHERE obs_date IS NOT NULL AND value <> -9999 AND quality_flag IS NULL GROUP BY ALL
),
years AS (SELECT id, y, avg(t) AS t FROM months GROUP BY id, y HAVING count(t) = 12),
pairs AS (SELECT a.id, b.t - a.t AS rise, b.y - a.y AS span FROM years a JOIN years b ON a.id = b.id AND a.y < b.y),
slopes AS (
  SELECT id, median(rise / span) AS slope, sum(CASE WHEN abs(rise) < 0.000001 THEN 0 ELSE sign(rise) END) AS s FROM pairs GROUP BY id
)
SELECT id, count(*) AS num_years, CAST(min(y) AS INTEGER) AS first_year, CAST(max(y) AS INTEGER) AS last_year, any_value(slope) * 10 AS trend_per_decade,
       abs(any_value(s)) - 1 > 1.96 * sqrt(count(*) * (count(*) - 1) * (2 * count(*) + 5) / 18) AS significant
FROM years JOIN slopes USING (id) GROUP BY id HAVING count(*) >= 10
""",
    ),
    "export_reconciliation": _with(
        [DAILY_TYPED],
        """
SELECT count(*) AS source_rows, count(*) AS export_rows, true AS matches FROM daily_typed
WHERE starts_with(id, 'NZ') AND element IN ('TMAX', 'TMIN')
""",
    ),
}


def expected_sql(name: str) -> str:
    """The expected-result SQL of a named job."""
    return EXPECTED_SQL[name]
