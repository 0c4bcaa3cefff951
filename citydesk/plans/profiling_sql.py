"""DuckDB SQL equivalents of the exact (non-approximate) queries in :mod:`citydesk.plans.profiling`."""

REQUEST_PREVIEW = """
    SELECT DISTINCT request_id, opened_at, closed_at, request_type, subtype, status, district_id
    FROM requests ORDER BY request_id LIMIT 5"""


def _column_profile_sql(
    column: str, value: str | None = None, day: str = "NULL"
) -> str:
    return f"""
        SELECT '{column}' AS column_name, count(*) AS n_rows, count(*) - count(x) AS n_missing,
               (count(*) - count(x)) / nullif(count(*), 0) AS missing_share, count(DISTINCT x) AS n_distinct,
               min({day}::DATE) AS first_day, max({day}::DATE) AS last_day
        FROM (SELECT {value or column} AS x FROM requests)"""


_SIMPLE_COLUMNS = (
    "request_id",
    "request_type",
    "subtype",
    "agency",
    "category",
    "status",
    "district_id",
    "description",
)

REQUEST_PROFILE = " UNION ALL ".join(
    [
        *[_column_profile_sql(column) for column in _SIMPLE_COLUMNS],
        *[
            _column_profile_sql(column, day="x")
            for column in ("opened_at", "closed_at", "partition_date")
        ],
        *[
            _column_profile_sql(coord, value=f"if(isnan({coord}), NULL, {coord})")
            for coord in ("latitude", "longitude")
        ],
    ]
)
