"""DuckDB SQL equivalents of the queries in :mod:`citydesk.plans.ingestion`."""

EXTRACT_REQUESTS = "SELECT * FROM requests WHERE partition_date BETWEEN DATE '2023-01-01' AND DATE '2024-12-31'"

EXTRACT_TERRITORIES = """
    SELECT 'districts' AS table_name, district_id AS territory_id, district AS territory_name, planning_area, area_m2
    FROM districts
    UNION ALL SELECT 'planning_areas', planning_area, area_name, planning_area, NULL FROM planning_areas
    UNION ALL SELECT 'admin_regions', admin_region_id, admin_region, planning_area, NULL FROM admin_regions
    UNION ALL SELECT 'boroughs', borough_id, borough, NULL, NULL FROM boroughs"""

_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIMESTAMP_PATTERN = _DATE_PATTERN + "[ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_DECIMAL_PATTERN = " *[-+]?[0-9]+([.][0-9]+)? *"


def _safe_cast_sql(expr: str, pattern: str, data_type: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN try_cast({expr} AS {data_type}) END"


INGEST_WEATHER = f"""
    WITH answers AS (
        SELECT DISTINCT payload_id, site_id, fetched_at, CASE WHEN json_valid(body) THEN body -> 'daily' END AS daily
        FROM weather_payloads WHERE http_status = 200),
    arrays AS (
        SELECT payload_id, site_id, fetched_at,
               try_cast(daily -> 'time' AS VARCHAR[]) AS dates,
               try_cast(daily -> 'temperature_2m_max' AS DOUBLE[]) AS highs,
               try_cast(daily -> 'temperature_2m_min' AS DOUBLE[]) AS lows,
               try_cast(daily -> 'temperature_2m_mean' AS DOUBLE[]) AS means,
               try_cast(daily -> 'precipitation_sum' AS DOUBLE[]) AS precipitation,
               try_cast(daily -> 'rain_sum' AS DOUBLE[]) AS rain,
               try_cast(daily -> 'windspeed_10m_max' AS DOUBLE[]) AS wind,
               try_cast(daily -> 'weathercode' AS INT[]) AS codes
        FROM answers),
    positions AS (
        SELECT *, generate_subscripts(dates, 1) AS i FROM arrays
        WHERE len(highs) = len(dates) AND len(lows) = len(dates) AND len(means) = len(dates)
          AND len(precipitation) = len(dates) AND len(rain) = len(dates) AND len(wind) = len(dates)
          AND len(codes) = len(dates)
          AND list_count(list_transform(dates, lambda d: {_safe_cast_sql("d", _DATE_PATTERN, "DATE")})) = len(dates))
    SELECT site_id, dates[i]::DATE AS weather_date, highs[i] AS temp_max, lows[i] AS temp_min, means[i] AS temp_mean,
           precipitation[i] AS precipitation_sum, rain[i] AS rain_sum, wind[i] AS windspeed_max,
           codes[i] AS weather_code, payload_id
    FROM positions
    QUALIFY row_number() OVER (PARTITION BY site_id, dates[i] ORDER BY fetched_at DESC, payload_id DESC, i DESC) = 1"""

INGEST_HOLIDAYS = f"""
    WITH answers AS (
        SELECT payload_id, country_code, calendar_year, CASE WHEN json_valid(body) THEN body::JSON END AS answer
        FROM holiday_payloads WHERE http_status = 200 AND calendar_year IN (2023, 2024)),
    elements AS (
        SELECT * EXCLUDE (answer), unnest(json_extract(answer, '$[*]')) AS element FROM answers)
    SELECT payload_id, country_code, calendar_year, {_safe_cast_sql("(element ->> 'date')", _DATE_PATTERN, "DATE")} AS holiday_date,
           element ->> 'localName' AS local_name, try_cast(element ->> 'global' AS BOOLEAN) AS nationwide
    FROM elements
    QUALIFY bool_and(coalesce(json_type(element) = 'OBJECT', false)) OVER (PARTITION BY payload_id)"""

# Deduplicated, typed feed messages, each with its first validation error, if any.
MESSAGES = f"""(
    SELECT * EXCLUDE (closed_text),
           CASE WHEN request_id IS NULL THEN 'no_request_id'
                WHEN opened_at IS NULL THEN 'bad_opened_at'
                WHEN partition_date IS NULL THEN 'bad_partition_date'
                WHEN closed_at IS NULL AND closed_text <> '' THEN 'bad_closed_at' END AS problem
    FROM (
        SELECT DISTINCT * REPLACE (
                   {_safe_cast_sql("opened_at", _TIMESTAMP_PATTERN, "TIMESTAMP")} AS opened_at,
                   {_safe_cast_sql("closed_at", _TIMESTAMP_PATTERN, "TIMESTAMP")} AS closed_at,
                   {_safe_cast_sql("partition_date", f"{_DATE_PATTERN}|{_TIMESTAMP_PATTERN}", "TIMESTAMP")}::DATE AS partition_date,
                   {_safe_cast_sql("latitude", _DECIMAL_PATTERN, "DOUBLE")} AS latitude,
                   {_safe_cast_sql("longitude", _DECIMAL_PATTERN, "DOUBLE")} AS longitude),
               request_feed.closed_at AS closed_text
        FROM request_feed))"""

LOAD_REQUEST_FEED = f"""
    SELECT feed_id, request_id, changed_at, opened_at, closed_at, partition_date, latitude, longitude, problem
    FROM {MESSAGES}"""

MERGE_REQUEST_FEED = f"""
    WITH winners AS (
        SELECT * FROM {MESSAGES} WHERE problem IS NULL
        QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY changed_at DESC, feed_id DESC) = 1),
    known AS (SELECT DISTINCT * FROM requests)
    SELECT *, NULL::BIGINT AS feed_id, 'kept' AS merge_action FROM known ANTI JOIN winners USING (request_id)
    UNION ALL BY NAME
    SELECT winners.* EXCLUDE (changed_at, received_at, problem), known.description,
           if(known.request_id IS NULL, 'inserted', 'updated') AS merge_action
    FROM winners LEFT JOIN known ON winners.request_id = known.request_id"""

_NULLABLE_COLUMNS = "closed_at request_type subtype agency category status district_id latitude longitude description".split()

REQUEST_WAREHOUSE_JOB = f"""
    SELECT partition_date, count(*) AS n_rows, count(DISTINCT request_id) AS n_requests,
           min(opened_at) AS first_opened_at, max(opened_at) AS last_opened_at,
           {", ".join(f"count(*) - count({column}) AS {column}_nulls" for column in _NULLABLE_COLUMNS)},
           (SELECT count(*) FROM requests) AS table_rows
    FROM requests WHERE year(partition_date) IN (2023, 2024) GROUP BY partition_date"""
