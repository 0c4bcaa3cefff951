"""DuckDB SQL equivalents of the queries in :mod:`citydesk.plans.features` that do not use randomness."""

from citydesk.plans.shared_sql import LABELLED, WEATHER_MEASURES

RESOLUTION_LABELS = f"""
    SELECT request_id, (epoch_us(closed_at) - epoch_us(opened_at)) / 1e6 / 86400 AS days_to_close, resolved, split
    FROM {LABELLED}"""

CLASS_BALANCE = f"""
    SELECT year(opened_at)::INT AS opened_year,
           CASE opened_year WHEN 2023 THEN 'train' WHEN 2024 THEN 'test' END AS split,
           count(*) AS n_requests, count(*) - count(resolved) AS n_open, count(*) FILTER (resolved = 1) AS n_resolved,
           count(*) FILTER (resolved = 0) AS n_delayed, n_resolved / nullif(count(resolved), 0) AS resolved_rate,
           count(resolved) / nullif(sum(count(resolved)) OVER (), 0) AS closed_share
    FROM {LABELLED} GROUP BY opened_year"""

CALENDAR_FEATURES = f"""
    SELECT request_id, hour(opened_at)::INT AS hour_of_day, (isodow(opened_at) - 1)::INT AS day_of_week,
           day(opened_at)::INT AS day_of_month, month(opened_at)::INT AS month_of_year,
           quarter(opened_at)::INT AS quarter_of_year, (day_of_week >= 5)::INT AS is_weekend,
           (opened_at::DATE IN (SELECT holiday_date FROM holidays))::INT AS is_holiday,
           (day_of_week < 5 AND hour_of_day BETWEEN 8 AND 17)::INT AS is_business_hours,
           coalesce(opened_at::DATE - (SELECT max(holiday_date) FROM holidays WHERE holiday_date <= opened_at::DATE),
                    365)::INT AS days_since_last_holiday,
           coalesce((SELECT min(holiday_date) FROM holidays WHERE holiday_date >= opened_at::DATE) - opened_at::DATE,
                    365)::INT AS days_until_next_holiday
    FROM {LABELLED}"""

WEATHER_FEATURES = f"""
    SELECT *, coalesce(precipitation_sum > rain_threshold, false)::INT AS is_extreme_rain,
           coalesce(temp_max > 35, false)::INT AS is_extreme_heat
    FROM (
        SELECT request_id, {WEATHER_MEASURES},
               (SELECT round(quantile_cont(precipitation_sum, 0.95), 6) FROM weather
                WHERE weather_date IN (SELECT opened_at::DATE FROM {LABELLED} WHERE split = 'train')) AS rain_threshold
        FROM {LABELLED} LEFT JOIN weather ON weather_date = opened_at::DATE)"""

_ENCODINGS = {
    "district_id": "district_encoded",
    "admin_region": "admin_region_encoded",
    "planning_area": "planning_area_encoded",
    "borough": "borough_encoded",
    "request_type": "type_encoded",
    "subtype": "subtype_encoded",
    "agency": "agency_encoded",
}
_FILLED_CATEGORIES = ", ".join(
    f"coalesce({column}, 'unknown') AS {column}" for column in _ENCODINGS
)

TERRITORY_FEATURES = f"""
    SELECT request_id, {_FILLED_CATEGORIES},
           if(isnan(latitude), NULL, latitude) AS latitude, if(isnan(longitude), NULL, longitude) AS longitude,
           coalesce(isnan(latitude), true)::INT AS coords_missing,
           coalesce(contains(lower(category), 'reclam'), false)::INT AS is_complaint
    FROM {LABELLED} LEFT JOIN districts USING (district_id)"""

LOOKBACK_COUNTS = f"""
    SELECT request_id, count(*) OVER same_district AS same_district_last_7d,
           count(*) OVER same_type AS same_type_last_7d
    FROM {LABELLED}
    WINDOW same_district AS (PARTITION BY coalesce(district_id, 'unknown') ORDER BY opened_at
                             RANGE BETWEEN INTERVAL 168 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING),
           same_type AS (PARTITION BY coalesce(request_type, 'unknown') ORDER BY opened_at
                         RANGE BETWEEN INTERVAL 168 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)"""

_CATEGORY_VALUES = f"""(
    SELECT request_id, opened_at, resolved, split, column_name, category_value
    FROM (SELECT * FROM ({TERRITORY_FEATURES}) UNPIVOT (category_value FOR column_name IN ({", ".join(_ENCODINGS)})))
    JOIN {LABELLED} USING (request_id))"""

_PRIOR = f"(SELECT avg(resolved) FROM {LABELLED} WHERE split = 'train')"

CATEGORY_ENCODINGS = f"""
    SELECT *, n_resolved / n_requests AS raw_rate, (n_resolved + 10 * prior) / (n_requests + 10) AS encoded
    FROM (
        SELECT column_name, category_value, count(*) AS n_requests, sum(resolved)::BIGINT AS n_resolved,
               {_PRIOR} AS prior
        FROM {_CATEGORY_VALUES} WHERE split = 'train' GROUP BY column_name, category_value)"""

_ENCODED_COLUMNS = ", ".join(
    f"coalesce(max(encoded) FILTER (column_name = '{column}'), {_PRIOR}) AS {feature}"
    for column, feature in _ENCODINGS.items()
)

# Requests from all years, target-encoded with rates fitted on the full training year.
ENCODED_REQUESTS = f"""(
    SELECT request_id, {_ENCODED_COLUMNS},
           coalesce(max(raw_rate) FILTER (column_name = 'district_id'), {_PRIOR}) AS district_rate
    FROM {_CATEGORY_VALUES} LEFT JOIN ({CATEGORY_ENCODINGS}) USING (column_name, category_value) GROUP BY request_id)"""

ENCODE_NEW_REQUESTS = f"""
    SELECT * FROM {ENCODED_REQUESTS}
    WHERE request_id IN (SELECT request_id FROM requests WHERE year(opened_at) >= 2024)"""

_FEATURE_VALUES = f"""(
    SELECT * FROM (
        SELECT opened_at, split, calendar.* EXCLUDE (request_id), climate.* EXCLUDE (request_id, rain_threshold),
               place.latitude, place.longitude, coords_missing, is_complaint, workload.* EXCLUDE (request_id),
               district_rate
        FROM {LABELLED} JOIN ({CALENDAR_FEATURES}) calendar USING (request_id)
        JOIN ({WEATHER_FEATURES}) climate USING (request_id) JOIN ({TERRITORY_FEATURES}) place USING (request_id)
        JOIN ({LOOKBACK_COUNTS}) workload USING (request_id) JOIN {ENCODED_REQUESTS} USING (request_id))
    UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(* EXCLUDE (opened_at, split)))))"""

FEATURE_FIT_STATISTICS = f"""
    SELECT feature, count(*) AS n_train, count(*) - count(x) AS n_missing, n_missing * 20 > n_train AS flagged,
           median(x) AS median_value, avg(filled) AS mean_value, stddev_pop(filled) AS sd_population,
           stddev_samp(filled) AS sd_sample, min(filled) AS min_value, max(filled) AS max_value
    FROM (
        SELECT feature, x, coalesce(x, median(x) OVER (PARTITION BY feature)) AS filled
        FROM {_FEATURE_VALUES} WHERE split = 'train')
    GROUP BY feature"""

MONTHLY_FEATURE_DRIFT = f"""
    SELECT date_trunc('month', opened_at)::DATE AS month_start, feature, count(*) AS n_requests,
           (count(*) - count(x)) / count(*) AS missing_share,
           avg(coalesce(x, median_value)) FILTER (median_value IS NOT NULL) AS mean_value,
           avg((coalesce(x, median_value) - fitted.mean_value) / if(sd_population < 1e-12, 1, sd_population))
               AS mean_shift
    FROM {_FEATURE_VALUES} JOIN ({FEATURE_FIT_STATISTICS}) fitted USING (feature)
    WHERE year(opened_at) >= 2024 GROUP BY month_start, feature"""
