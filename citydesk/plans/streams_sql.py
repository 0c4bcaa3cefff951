"""Expected final outputs of :mod:`citydesk.plans.streams`, expressed as batch queries in DuckDB SQL."""

from citydesk.plans.ingestion_sql import INGEST_WEATHER, MESSAGES
from citydesk.plans.priority_sql import PRIORITIZATION_JOB, SCORED_REQUESTS

STREAM_DAILY_DEMAND = """
    SELECT opened_at::DATE AS opened_date, coalesce(request_type, 'unknown') AS request_type,
           count(DISTINCT request_id) AS n_requests,
           count(DISTINCT request_id) FILTER (partition_date > opened_at::DATE) AS n_late
    FROM requests GROUP BY ALL"""

STREAM_DISTRICT_LOAD = """
    SELECT coalesce(district_id, 'unknown') AS district_id, opened_at::DATE + days_later::INT AS window_end,
           count(DISTINCT request_id) AS n_requests
    FROM (SELECT *, unnest(range(1, 8)) AS days_later FROM requests) GROUP BY ALL"""

STREAM_REQUEST_OUTCOMES = f"""
    SELECT request_id, feed_id, count(*) OVER (PARTITION BY request_id) AS n_versions, opened_at, closed_at,
           CASE WHEN closed_at > opened_at + INTERVAL 168 HOUR THEN 'delayed'
                WHEN closed_at IS NOT NULL THEN 'resolved'
                WHEN max(changed_at) OVER () > opened_at + INTERVAL 168 HOUR THEN 'overdue'
                ELSE 'pending' END AS outcome
    FROM {MESSAGES} WHERE problem IS NULL
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY changed_at DESC, feed_id DESC) = 1"""

STREAM_PRIORITY_SCORING = f"""
    SELECT request_id, priority_score,
           coalesce(priority_score >= (SELECT min(priority_score) FROM ({PRIORITIZATION_JOB}) WHERE selected), false)
               AS flagged
    FROM {SCORED_REQUESTS}"""

STREAM_WEATHER_ALERTS = f"""
    SELECT * FROM (
        SELECT site_id, weather_date, payload_id, precipitation_sum, temp_max,
               coalesce(precipitation_sum > (SELECT round(quantile_cont(precipitation_sum, 0.95), 6) FROM weather),
                        false)::INT AS is_extreme_rain,
               coalesce(temp_max > 35, false)::INT AS is_extreme_heat
        FROM ({INGEST_WEATHER}))
    WHERE is_extreme_rain + is_extreme_heat > 0"""
