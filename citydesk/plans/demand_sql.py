"""DuckDB SQL equivalents of the queries in :mod:`citydesk.plans.demand`. P-values use numerical integration."""

from citydesk.plans.shared_sql import WEATHER_MEASURES

DAILY_DEMAND = f"""
    WITH flagged AS (
        SELECT demand_date, n_requests, {WEATHER_MEASURES}, rain_p95,
               coalesce(precipitation_sum > rain_p95 OR temp_max > 35, false)::INT AS is_extreme,
               (demand_date IN (SELECT holiday_date FROM holidays))::INT AS is_holiday
        FROM (SELECT partition_date AS demand_date, count(*) AS n_requests FROM requests GROUP BY ALL)
        JOIN (SELECT *, round(quantile_cont(precipitation_sum, 0.95) OVER (), 6) AS rain_p95 FROM weather)
        ON weather_date = demand_date)
    SELECT *, ['normal', 'holiday', 'extreme', 'extreme_holiday'][1 + is_holiday + 2 * is_extreme] AS day_class
    FROM flagged"""

TOP_REQUEST_TYPES = """
    SELECT request_type, count(*) AS n_requests FROM requests WHERE request_type IS NOT NULL
    GROUP BY ALL ORDER BY n_requests DESC, request_type LIMIT 10"""

RANKED_TYPES = f"""(
    SELECT request_type, row_number() OVER (ORDER BY n_requests DESC, request_type)::INT AS type_rank
    FROM ({TOP_REQUEST_TYPES}))"""

DAILY_TYPE_COUNTS = f"""
    WITH top_types AS {RANKED_TYPES},
    counted AS (
        SELECT partition_date AS demand_date, request_type, count(*) AS n
        FROM requests SEMI JOIN top_types USING (request_type) GROUP BY ALL),
    cells AS (
        SELECT demand_date, unnest((SELECT list(request_type) FROM top_types)) AS request_type
        FROM (SELECT DISTINCT demand_date FROM counted))
    SELECT demand_date, request_type, type_rank, coalesce(n, 0) AS n_requests
    FROM cells JOIN top_types USING (request_type) LEFT JOIN counted USING (demand_date, request_type)"""


def _rolling_aggregate_sql(
    agg_func: str, column: str, window_size: int, partition_clause: str = ""
) -> str:
    window = (
        f"({partition_clause} ORDER BY demand_date ROWS {window_size - 1} PRECEDING)"
    )
    return f"CASE WHEN count({column}) OVER {window} = {window_size} THEN {agg_func}({column}) OVER {window} END"


_HISTORY_COLUMNS = ", ".join(
    [
        *[
            f"lag(n_requests, {offset}) OVER (ORDER BY demand_date) AS lag_{offset}"
            for offset in (1, 2, 3, 7)
        ],
        *[
            f"{_rolling_aggregate_sql('avg', 'n_requests', size)} AS mean_{size}"
            for size in (7, 14, 30)
        ],
        *[
            f"{_rolling_aggregate_sql('sum', 'precipitation_sum', size)} AS rain_{size}"
            for size in range(1, 6)
        ],
    ]
)

DEMAND_LAGS_AND_WINDOWS = (
    f"SELECT demand_date, n_requests, {_HISTORY_COLUMNS} FROM ({DAILY_DEMAND})"
)


def _correlations_sql(pairs_sql: str, keys: str) -> str:
    def average_rank(column: str) -> str:
        tie_count = f"count(*) OVER (PARTITION BY {keys}, {column})"
        return f"rank() OVER (PARTITION BY {keys} ORDER BY {column}) + ({tie_count} - 1) / 2"

    return f"""(
        WITH pairs AS ({pairs_sql}),
        ranked AS (
            SELECT *, {average_rank("x")} AS x_rank, {average_rank("y")} AS y_rank
            FROM pairs WHERE x IS NOT NULL AND y IS NOT NULL),
        fitted AS (
            SELECT {keys}, count(*) AS n, min(x) < max(x) AND min(y) < max(y) AS varies,
                   if(varies, corr(x, y), NULL) AS pearson, if(varies, corr(x_rank, y_rank), NULL) AS spearman,
                   if(n > 2, regr_slope(y, x), NULL) AS slope, if(n > 2, regr_intercept(y, x), NULL) AS intercept
            FROM ranked GROUP BY {keys})
        SELECT *, coalesce(n, 0) AS n_days FROM (SELECT DISTINCT {keys} FROM pairs) LEFT JOIN fitted USING ({keys}))"""


def _simpson_integral_sql(
    integrand: str, start: str, width: str, steps: int = 20_000
) -> str:
    """Build a SQL expression that integrates a function of ``u`` using Simpson's rule."""
    points = f"list_transform(range({steps + 1}), lambda step: {start} + ({width}) * step / {steps})"
    weight = f"CASE WHEN i IN (1, {steps + 1}) THEN 1 WHEN i % 2 = 0 THEN 4 ELSE 2 END"
    return f"(list_sum(list_transform({points}, lambda u, i: {weight} * {integrand})) * ({width}) / {3 * steps})"


def _correlation_p_value_sql(r: str) -> str:
    """Build the p-value SQL. Under H0, the angle between two centred series has density proportional to sin^(n - 3)."""
    density = "pow(sin(u), n_days - 3)"
    p_value = f"{_simpson_integral_sql(density, '0', f'acos(least(abs({r}), 1))')} / {_simpson_integral_sql(density, '0', 'pi() / 2')}"
    return f"CASE WHEN {r} IS NOT NULL AND n_days > 2 THEN if({p_value} < 1e-300, 0, {p_value}) END"


def _unpivot_sql(
    source_sql: str, columns: str, name_column: str, value_column: str
) -> str:
    return f"(SELECT * FROM ({source_sql}) UNPIVOT INCLUDE NULLS ({value_column} FOR {name_column} IN ({columns})))"


_VARIABLES = f"SELECT demand_date, n_requests::DOUBLE AS n_requests, {WEATHER_MEASURES} FROM ({DAILY_DEMAND})"
_VARIABLE_PAIRS = f"""
    SELECT * FROM {_unpivot_sql(_VARIABLES, f"n_requests, {WEATHER_MEASURES}", "variable_a", "x")}
    JOIN {_unpivot_sql(_VARIABLES, f"n_requests, {WEATHER_MEASURES}", "variable_b", "y")} USING (demand_date)"""

DEMAND_WEATHER_MATRIX = f"""
    SELECT variable_a, variable_b, n_days, pearson, spearman
    FROM {_correlations_sql(_VARIABLE_PAIRS, "variable_a, variable_b")}"""

_TYPE_DAYS = f"""
    SELECT demand_date, request_type, n_requests AS y, weather_date, {WEATHER_MEASURES}
    FROM ({DAILY_TYPE_COUNTS}) LEFT JOIN weather ON weather_date = demand_date"""

TYPE_WEATHER_CORRELATION = f"""
    SELECT request_type, measure, n_days, pearson, {_correlation_p_value_sql("pearson")} AS pearson_p,
           spearman, {_correlation_p_value_sql("spearman")} AS spearman_p
    FROM {_correlations_sql(_unpivot_sql(_TYPE_DAYS, WEATHER_MEASURES, "measure", "x"), "request_type, measure")}"""

RAIN_SENSITIVE_TYPES = f"""
    SELECT request_type,
           row_number() OVER (ORDER BY round(abs(spearman), 9) DESC, request_type)::INT AS sensitivity_rank,
           n_days, spearman, slope, intercept
    FROM {_correlations_sql(f"SELECT *, precipitation_sum AS x FROM ({_TYPE_DAYS})", "request_type")}
    WHERE spearman IS NOT NULL QUALIFY sensitivity_rank <= 5"""


def _rain_windows_sql(daily_sql: str, partition_clause: str = "") -> str:
    sums = {
        size: _rolling_aggregate_sql("sum", "precipitation_sum", size, partition_clause)
        for size in range(1, 6)
    }
    queries = [
        f"SELECT *, {size} AS window_days, round({sum_sql}, 6) AS x FROM days"
        for size, sum_sql in sums.items()
    ]
    return f"WITH days AS ({daily_sql}) {' UNION ALL '.join(queries)}"


RAIN_WINDOW_CORRELATION = f"""
    SELECT window_days, n_days, spearman, {_correlation_p_value_sql("spearman")} AS p_value,
           spearman IS NOT NULL
               AND row_number() OVER (ORDER BY round(abs(spearman), 9) DESC NULLS LAST, window_days) = 1 AS is_best
    FROM {_correlations_sql(_rain_windows_sql(f"SELECT *, n_requests AS y FROM ({DAILY_DEMAND})"), "window_days")}"""

_RAIN_SENSITIVE_TYPE_DAYS = f"""
    SELECT * FROM ({_TYPE_DAYS}) WHERE weather_date IS NOT NULL
    AND request_type IN (SELECT request_type FROM ({RAIN_SENSITIVE_TYPES}) WHERE sensitivity_rank <= 4)"""

BEST_RAIN_WINDOW_BY_TYPE = f"""
    SELECT request_type, window_days, coalesce(spearman, 0) AS spearman
    FROM {_correlations_sql(_rain_windows_sql(_RAIN_SENSITIVE_TYPE_DAYS, "PARTITION BY request_type"), "request_type, window_days")}
    QUALIFY row_number() OVER (
        PARTITION BY request_type ORDER BY round(abs(coalesce(spearman, 0)), 9) DESC, window_days) = 1"""


def _mann_whitney_sql(source_sql: str, column: str = "n_requests") -> str:
    """Build SQL that computes Mann-Whitney tests from rank sums for each ``series``."""
    return f"""(
        WITH samples AS (
            SELECT * FROM (SELECT *, unnest(['holiday', 'extreme']) AS tested FROM ({source_sql}))
            WHERE day_class IN ('normal', tested)),
        ranked AS (
            SELECT *, day_class = 'normal' AS normal, count(*) OVER (PARTITION BY series, tested, {column}) AS ties,
                   rank() OVER (PARTITION BY series, tested ORDER BY {column}) + (ties - 1) / 2 AS mean_rank
            FROM samples),
        sums AS (
            SELECT series, tested, count(*) FILTER (normal) AS a, count(*) FILTER (NOT normal) AS b,
                   avg({column}) FILTER (normal) AS mean_normal, avg({column}) FILTER (NOT normal) AS mean_special,
                   sum(mean_rank) FILTER (normal) - a * (a + 1) / 2 AS u_statistic,
                   a * b / 12 * (a + b + 1 - sum(ties * ties - 1) / ((a + b) * (a + b - 1))) AS spread
            FROM ranked GROUP BY series, tested HAVING a > 0 AND b > 0),
        scores AS (SELECT *, if(spread = 0, 0, (abs(u_statistic - a * b / 2) - 0.5) / sqrt(spread)) AS z FROM sums)
        SELECT series, tested AS day_class, a AS n_normal, b AS n_special, mean_normal, mean_special, u_statistic,
               if(z <= 0, 1, {_simpson_integral_sql("exp(-u * u / 2)", "z", "9")} * sqrt(2 / pi())) AS p_value
        FROM scores)"""


SPECIAL_DAY_TESTS = f"""
    SELECT * EXCLUDE (series), p_value < 0.05 AS significant
    FROM {_mann_whitney_sql(f"SELECT 'city' AS series, day_class, n_requests FROM ({DAILY_DEMAND})")}"""

_CLASSIFIED_TYPE_DAYS = f"""
    SELECT request_type AS series, day_class, counts.n_requests
    FROM ({DAILY_TYPE_COUNTS}) counts JOIN ({DAILY_DEMAND}) USING (demand_date)"""

SPECIAL_DAY_TESTS_BY_TYPE = f"""
    SELECT * RENAME (series AS request_type), p_value < 0.05 AS significant FROM {_mann_whitney_sql(_CLASSIFIED_TYPE_DAYS)}"""

_CLOSING_TIMES = """
    WITH days AS (
        SELECT weather_date, (weather_date IN (SELECT holiday_date FROM holidays))::INT AS is_holiday,
               coalesce(precipitation_sum > rain_p95 OR temp_max > 35, false)::INT AS is_extreme
        FROM (SELECT *, round(quantile_cont(precipitation_sum, 0.95) OVER (), 6) AS rain_p95 FROM weather))
    SELECT coalesce(agency, 'unknown') AS series, (epoch_us(closed_at) - epoch_us(opened_at)) / 86400e6 AS days_taken,
           ['normal', 'holiday', 'extreme', 'extreme_holiday'][1 + is_holiday + 2 * is_extreme] AS day_class
    FROM (SELECT DISTINCT request_id, agency, opened_at, closed_at FROM requests WHERE closed_at IS NOT NULL)
    JOIN days ON weather_date = opened_at::DATE"""

SPECIAL_DAY_CLOSING_TESTS = f"""
    SELECT * RENAME (series AS agency), p_value < 0.05 AS significant,
           1 - u_statistic / (n_normal * n_special) AS slower_share
    FROM {_mann_whitney_sql(_CLOSING_TIMES, "days_taken")}"""

DAY_CLASS_BOX_STATS = f"""
    WITH days AS ({DAILY_DEMAND}),
    boxes AS (
        SELECT day_class, quantile_cont(n_requests, 0.25) AS q1, quantile_cont(n_requests, 0.5) AS q2,
               quantile_cont(n_requests, 0.75) AS q3, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi
        FROM days GROUP BY day_class)
    SELECT day_class, count(*) AS n_days, count(*) / (SELECT count(*) FROM days) AS day_share,
           avg(n_requests) AS mean_requests, q1, q2, q3,
           least(min(n_requests) FILTER (n_requests >= lo), q1) AS whisker_low,
           greatest(max(n_requests) FILTER (n_requests <= hi), q3) AS whisker_high,
           count(*) FILTER (n_requests < lo OR n_requests > hi) AS n_outliers
    FROM days JOIN boxes USING (day_class) GROUP BY day_class, q1, q2, q3"""

TYPE_RATE_BY_DAY_CLASS = f"""
    WITH days AS ({DAILY_DEMAND}),
    cells AS (
        SELECT *, unnest((SELECT list(request_type) FROM {RANKED_TYPES} WHERE type_rank <= 5)) AS request_type
        FROM (SELECT day_class, count(*) AS n_days FROM days GROUP BY ALL)),
    counted AS (
        SELECT request_type, day_class, count(*) AS n FROM requests JOIN days ON demand_date = partition_date
        GROUP BY ALL)
    SELECT request_type, day_class, coalesce(n, 0) AS n_requests, n_days, n_requests / n_days AS requests_per_day
    FROM cells LEFT JOIN counted USING (request_type, day_class)"""
