"""Shared SQL fragments for the DuckDB equivalents of the named queries."""

WEATHER_MEASURES = (
    "temp_max, temp_min, temp_mean, precipitation_sum, rain_sum, windspeed_max"
)

# Deduplicated requests with their label and train/test split.
LABELLED = """(
    SELECT *, CASE WHEN resolved IS NOT NULL THEN
                  CASE year(opened_at) WHEN 2023 THEN 'train' WHEN 2024 THEN 'test' END END AS split
    FROM (SELECT DISTINCT *, (closed_at <= opened_at + INTERVAL 168 HOUR)::INT AS resolved FROM requests))"""


def histogram_sql(source_sql: str, group_keys: str, bins: int) -> str:
    """Build a query for an equal-width histogram of column ``x`` per ``group_keys``, including empty bins."""
    return f"""
        WITH observations AS ({source_sql}),
        ranges AS (
            SELECT {group_keys}, min(x) - if(min(x) = max(x), 0.5, 0) AS lo, max(x) + if(min(x) = max(x), 0.5, 0) AS hi
            FROM observations GROUP BY ALL),
        counted AS (
            SELECT {group_keys}, least(floor(round({bins} * (x - lo) / (hi - lo), 9)), {bins - 1})::INT AS bin_index,
                   count(*) AS n
            FROM observations JOIN ranges USING ({group_keys}) GROUP BY ALL),
        bins AS (SELECT *, unnest(range({bins}))::INT AS bin_index FROM ranges)
        SELECT {group_keys}, bin_index, lo + bin_index * (hi - lo) / {bins} AS bin_low,
               lo + (bin_index + 1) * (hi - lo) / {bins} AS bin_high, coalesce(n, 0) AS n_requests
        FROM bins LEFT JOIN counted USING ({group_keys}, bin_index)"""


def min_max_scale_sql(
    expr: str, fallback: float = 0.5, among: str = "true", window: str = ""
) -> str:
    """Build SQL that min-max scales ``expr`` using bounds from the rows matching the ``among`` predicate."""
    min_expr, max_expr = (
        f"{agg}({expr}) FILTER (WHERE {among}) OVER ({window})"
        for agg in ("min", "max")
    )
    return f"CASE WHEN {min_expr} = {max_expr} THEN {fallback} ELSE (({expr}) - {min_expr}) / ({max_expr} - {min_expr}) END"
