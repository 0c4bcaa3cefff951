"""Input table schemas. Timestamps are local wall-clock times without a time zone."""

REQUESTS = """
    request_id bigint, opened_at timestamp_ntz, closed_at timestamp_ntz, partition_date date,
    request_type string, subtype string, agency string, category string, status string, district_id string,
    latitude double, longitude double, description string"""

REQUEST_FEED = """
    feed_id bigint, request_id bigint, changed_at timestamp_ntz, received_at timestamp_ntz,
    opened_at string, closed_at string, partition_date string,
    request_type string, subtype string, agency string, category string, status string, district_id string,
    latitude string, longitude string"""

MODEL_SCORES = "request_id bigint, model_name string, y_proba double"

WEATHER = """
    weather_date date, temp_max double, temp_min double, temp_mean double,
    precipitation_sum double, rain_sum double, windspeed_max double, weather_code int"""

WEATHER_PAYLOADS = "payload_id bigint, site_id bigint, fetched_at timestamp_ntz, http_status int, body string"

HOLIDAYS = "holiday_date date, local_name string, nationwide boolean"

HOLIDAY_PAYLOADS = "payload_id bigint, country_code string, calendar_year int, http_status int, body string"

DISTRICTS = """
    district_id string, district string, planning_area string, admin_region_id string, admin_region string,
    borough string, area_m2 double, geometry_wkt string, geometry_wkb binary"""

PLANNING_AREAS = "planning_area string, area_name string, geometry_wkt string"

ADMIN_REGIONS = "admin_region_id string, admin_region string, planning_area string, geometry_wkt string"

BOROUGHS = "borough_id string, borough string, geometry_wkt string"

SCHEMAS_BY_TABLE = {
    "requests": REQUESTS,
    "request_feed": REQUEST_FEED,
    "model_scores": MODEL_SCORES,
    "weather": WEATHER,
    "weather_payloads": WEATHER_PAYLOADS,
    "holidays": HOLIDAYS,
    "holiday_payloads": HOLIDAY_PAYLOADS,
    "districts": DISTRICTS,
    "planning_areas": PLANNING_AREAS,
    "admin_regions": ADMIN_REGIONS,
    "boroughs": BOROUGHS,
}

GEOMETRY_COLUMNS = ("geometry_wkt", "geometry_wkb")
