"""DuckDB SQL equivalents of the :mod:`citydesk.plans.priority` queries that use no randomness or fitted model."""

from citydesk.plans.features_sql import ENCODED_REQUESTS, WEATHER_FEATURES
from citydesk.plans.shared_sql import LABELLED, histogram_sql, min_max_scale_sql

_TEST_SPLIT_FILTER = "split = 'test'"
_CONTEXT_SCORE = (
    "0.35::DOUBLE * is_extreme_rain + 0.35::DOUBLE * is_extreme_heat + 0.30 * wetness"
)
_WEIGHTED_SCORE = "0.40 * p_delay + 0.20 * urgency + 0.25 * equity + 0.15 * context"

# All requests scored by the deployed model, min-max scaled using bounds from the scored test requests.
SCORED_REQUESTS = f"""(
    WITH described AS (
        SELECT * FROM {LABELLED} JOIN {ENCODED_REQUESTS} USING (request_id)
        JOIN ({WEATHER_FEATURES}) USING (request_id)),
    predicted AS (
        SELECT *, coalesce(precipitation_sum, (SELECT median(precipitation_sum) FROM described WHERE split = 'train'))
                      AS rain
        FROM described JOIN (SELECT DISTINCT * FROM model_scores WHERE model_name = 'deployed') USING (request_id)),
    rescaled AS (
        SELECT *, 1 - y_proba AS p_delay, {min_max_scale_sql("1 - subtype_encoded", among=_TEST_SPLIT_FILTER)} AS urgency,
               {min_max_scale_sql("1 - district_rate", among=_TEST_SPLIT_FILTER)} AS equity,
               {min_max_scale_sql("rain", among=_TEST_SPLIT_FILTER)} AS wetness
        FROM predicted),
    components AS (SELECT *, {min_max_scale_sql(_CONTEXT_SCORE, among=_TEST_SPLIT_FILTER)} AS context FROM rescaled)
    SELECT *, resolved = 0 AS delayed, round({min_max_scale_sql(_WEIGHTED_SCORE, 0, among=_TEST_SPLIT_FILTER)}, 9) AS priority_score
    FROM components)"""

_RANKED = f"""(
    SELECT *, row_number() OVER (ORDER BY priority_score DESC, request_id) AS priority_rank, count(*) OVER () AS n
    FROM {SCORED_REQUESTS} WHERE {_TEST_SPLIT_FILTER})"""

PRIORITY_COMPONENTS = (
    f"SELECT request_id, p_delay, urgency, equity, context FROM {_RANKED}"
)

PRIORITIZATION_JOB = f"""
    SELECT request_id, priority_score, priority_rank, priority_rank <= n // 5 AS selected, delayed FROM {_RANKED}"""

EQUITY_FROM_RATES = f"""
    WITH placed AS (
        SELECT request_id, coalesce(district_id, 'unknown') AS district_id, resolved, split FROM {LABELLED}),
    rates AS (SELECT district_id, avg(resolved) AS known FROM placed WHERE split = 'train' GROUP BY ALL),
    rated AS (
        SELECT request_id, known IS NOT NULL AS has_history, coalesce(known, (SELECT avg(known) FROM rates)) AS rate
        FROM placed LEFT JOIN rates USING (district_id) WHERE {_TEST_SPLIT_FILTER})
    SELECT *, {min_max_scale_sql("1 - rate")} AS equity FROM rated"""

COMPONENT_SUMMARY = f"""
    SELECT component, count(*) AS n_scored, avg(x) AS mean_value, median(x) AS median_value,
           quantile_cont(x, 0.8) AS p80_value, stddev_samp(x) AS sd_sample, min(x) AS min_value, max(x) AS max_value
    FROM {_RANKED} UNPIVOT (x FOR component IN (p_delay, urgency, equity, context, priority_score)) GROUP BY ALL"""

COMPONENT_HISTOGRAMS = histogram_sql(
    f"SELECT * FROM ({PRIORITY_COMPONENTS}) UNPIVOT (x FOR component IN (p_delay, urgency, equity, context))",
    "component",
    50,
)

SCORE_BY_OUTCOME = f"""
    WITH scores AS (SELECT delayed, priority_score AS x FROM {_RANKED})
    SELECT *, (SELECT quantile_cont(x, 0.8) FROM scores) AS cutoff
    FROM ({histogram_sql("SELECT * FROM scores", "delayed", 50)})"""

CUMULATIVE_GAIN = f"""
    SELECT priority_rank, request_id, count(*) FILTER (delayed) OVER (ORDER BY priority_rank) AS delayed_so_far,
           priority_rank / n AS fraction_selected, delayed_so_far / nullif(count(*) FILTER (delayed) OVER (), 0) AS gain
    FROM {_RANKED}"""

_BASE_WEIGHTS = {"p_delay": 0.40, "urgency": 0.20, "equity": 0.25, "context": 0.15}
_VARIED_WEIGHTS = {
    name: f"if(component = '{name}', share, {weight} * (1 - share) / (1 - base))"
    for name, weight in _BASE_WEIGHTS.items()
}
_VARIED_WEIGHTED_SCORE = " + ".join(
    f"{name} * {weight}" for name, weight in _VARIED_WEIGHTS.items()
)

WEIGHT_SENSITIVITY = f"""
    WITH varied AS (
        SELECT request_id, delayed, n, p_delay, urgency, equity, context,
               unnest({list(_BASE_WEIGHTS)}) AS component, unnest({list(_BASE_WEIGHTS.values())}) AS base
        FROM {_RANKED}),
    scenarios AS (
        SELECT *, weight_percent / 100 AS share
        FROM (SELECT *, unnest(range(0, 61, 5)) AS weight_percent FROM varied)),
    placed AS (
        SELECT *, row_number() OVER (
            PARTITION BY component, weight_percent ORDER BY round({_VARIED_WEIGHTED_SCORE}, 9) DESC, request_id
        ) <= n // 5 AS selected
        FROM scenarios)
    SELECT component, weight_percent::INT AS weight_percent, count(*) FILTER (selected) AS n_selected,
           count(*) FILTER (selected AND delayed) AS hits, hits / nullif(count(*) FILTER (delayed), 0) AS recall
    FROM placed GROUP BY component, weight_percent"""

WEIGHT_REVIEW_JOB = f"""
    WITH placed AS (
        SELECT request_id, opened_at, delayed, planning_area, p_delay, urgency, equity, context,
               date_trunc('quarter', opened_at)::DATE AS own_quarter
        FROM {_RANKED} LEFT JOIN districts USING (district_id)),
    scenarios AS (
        SELECT *, unnest(range(0, 61, 5)) AS weight_percent, unnest(range(0, 61, 5)) / 100 AS share
        FROM (SELECT *, unnest({list(_BASE_WEIGHTS)}) AS component, unnest({list(_BASE_WEIGHTS.values())}) AS base
              FROM (SELECT DISTINCT own_quarter AS quarter_start FROM placed))),
    tried AS (
        SELECT *, row_number() OVER (trial ORDER BY round({_VARIED_WEIGHTED_SCORE}, 9) DESC, request_id)
                      <= count(request_id) OVER trial // 5 AS selected
        FROM scenarios LEFT JOIN placed
        ON own_quarter = quarter_start - INTERVAL 3 MONTH AND opened_at + INTERVAL 168 HOUR < quarter_start
        WINDOW trial AS (PARTITION BY quarter_start, component, weight_percent)),
    winners AS (
        SELECT quarter_start, component, share, base, count(request_id) AS n_review,
               (count(DISTINCT planning_area) FILTER (selected))::INT AS review_areas,
               count(*) FILTER (selected AND delayed) AS review_hits
        FROM tried GROUP BY quarter_start, component, share, base, weight_percent
        QUALIFY 1 = row_number() OVER (
            PARTITION BY quarter_start ORDER BY review_areas DESC, review_hits DESC, abs(weight_percent - 100 * base),
            list_position({list(_BASE_WEIGHTS)}, component), weight_percent)),
    applied AS (
        SELECT *, count(*) OVER own // 5 AS budget,
               row_number() OVER (own ORDER BY round({_VARIED_WEIGHTED_SCORE}, 9) DESC, request_id) <= budget AS selected,
               row_number() OVER (own ORDER BY round({_WEIGHTED_SCORE}, 9) DESC, request_id) <= budget AS by_standard
        FROM winners JOIN placed ON own_quarter = quarter_start WINDOW own AS (PARTITION BY quarter_start))
    SELECT quarter_start, n_review,
           {", ".join(f"{weight} AS {name}_weight" for name, weight in _VARIED_WEIGHTS.items())},
           review_areas, review_hits, count(*) AS n_scored, count(*) FILTER (delayed) AS n_delayed,
           budget AS n_selected, (count(DISTINCT planning_area) FILTER (selected))::INT AS n_areas,
           count(*) FILTER (selected AND delayed) AS hits, count(*) FILTER (by_standard AND delayed) AS standard_hits
    FROM applied GROUP BY ALL"""

BOROUGH_REVIEW_JOB = f"""
    WITH chosen AS (
        SELECT request_id, coalesce(borough, 'unknown') AS borough, priority_rank, request_type, subtype,
               [{", ".join(f"round({weight} * {name}, 9)" for name, weight in _BASE_WEIGHTS.items())}] AS parts,
               list_position(parts, list_max(parts)) AS main
        FROM {_RANKED} LEFT JOIN districts USING (district_id) WHERE priority_rank <= n // 5)
    SELECT request_id, borough, row_number() OVER (PARTITION BY borough ORDER BY priority_rank) AS borough_rank,
           priority_rank, left(request_type, 60) AS type_label, left(subtype, 60) AS subtype_label,
           {list(_BASE_WEIGHTS)}[main] AS main_component, parts[main] / nullif(list_sum(parts), 0) AS main_share,
           ['Delay risk', 'Urgency', 'Territorial equity', 'Weather context'][main] AS reason
    FROM chosen"""

EQUITY_TRADE_OFF = f"""
    WITH scenarios AS (
        SELECT request_id, district_id, delayed, n,
               unnest(['standard', 'without_equity', 'delay_risk_only']) AS weighting,
               unnest([{_WEIGHTED_SCORE}, (0.40 * p_delay + 0.20 * urgency + 0.15 * context) / 0.75, p_delay]) AS score
        FROM {_RANKED}),
    placed AS (
        SELECT *, row_number() OVER (PARTITION BY weighting ORDER BY round(score, 9) DESC, request_id) <= n // 5
                      AS selected
        FROM scenarios)
    SELECT weighting, planning_area, count(*) AS n_scored, count(*) FILTER (delayed) AS n_delayed,
           count(*) FILTER (selected) AS n_selected, count(*) FILTER (selected AND delayed) AS hits,
           hits / nullif(n_delayed, 0) AS recall
    FROM placed LEFT JOIN districts USING (district_id) GROUP BY weighting, planning_area"""

MONTHLY_EQUITY_MONITOR = f"""
    WITH placed AS (
        SELECT date_trunc('month', opened_at)::DATE AS month_start, district_id, delayed,
               row_number() OVER (PARTITION BY month_start ORDER BY priority_rank)
                   <= count(*) OVER (PARTITION BY month_start) // 5 AS selected
        FROM {_RANKED})
    SELECT month_start, planning_area, count(*) AS n_scored, count(*) FILTER (selected) AS n_selected,
           count(*) FILTER (delayed) AS n_delayed, n_selected / n_scored AS selected_rate,
           avg(selected::INT) FILTER (delayed) AS recall, n_selected = 0 AS left_out
    FROM placed JOIN districts USING (district_id) WHERE planning_area IS NOT NULL
    GROUP BY month_start, planning_area"""

DAILY_CRISIS_BUDGET = f"""
    WITH placed AS (
        SELECT opened_at::DATE AS opened_date, is_extreme_rain + is_extreme_heat > 0 AS is_crisis, delayed,
               priority_score, row_number() OVER (PARTITION BY opened_date ORDER BY priority_rank)
                   <= if(is_crisis, 3, 2) * count(*) OVER (PARTITION BY opened_date) // 10 AS selected
        FROM {_RANKED})
    SELECT opened_date, is_crisis, count(*) AS n_scored, count(*) FILTER (selected) AS n_selected,
           count(*) FILTER (delayed) AS n_delayed, count(*) FILTER (selected AND delayed) AS hits,
           min(priority_score) FILTER (selected) AS cutoff
    FROM placed GROUP BY ALL"""

_DAILY_WINDOW = "PARTITION BY run_date"

BACKLOG_REPLAY_JOB = f"""
    WITH days AS (
        SELECT (t - INTERVAL 1 DAY)::DATE AS run_date, t
        FROM generate_series(TIMESTAMP '2024-01-02', TIMESTAMP '2025-01-01', INTERVAL 1 DAY) AS midnights(t)),
    backlog AS (
        SELECT run_date, request_id, opened_at + INTERVAL 168 HOUR < t AS overdue
        FROM days JOIN {LABELLED} ON opened_at < t AND coalesce(closed_at, TIMESTAMP '9999-01-01') >= t),
    rescaled AS (
        SELECT run_date, request_id, overdue, resolved, is_extreme_rain, is_extreme_heat, p_delay,
               {min_max_scale_sql("1 - subtype_encoded", window=_DAILY_WINDOW)} AS urgency,
               {min_max_scale_sql("1 - district_rate", window=_DAILY_WINDOW)} AS equity,
               {min_max_scale_sql("rain", window=_DAILY_WINDOW)} AS wetness
        FROM backlog JOIN {SCORED_REQUESTS} USING (request_id)),
    components AS (SELECT *, {min_max_scale_sql(_CONTEXT_SCORE, window=_DAILY_WINDOW)} AS context FROM rescaled),
    scored AS (SELECT *, round({min_max_scale_sql(_WEIGHTED_SCORE, 0, window=_DAILY_WINDOW)}, 9) AS score FROM components),
    chosen AS (
        SELECT * FROM scored
        QUALIFY row_number() OVER ({_DAILY_WINDOW} ORDER BY score DESC, request_id) <= count(*) OVER ({_DAILY_WINDOW}) // 5),
    marked AS (SELECT *, run_date = min(run_date) OVER (PARTITION BY request_id) AS is_first FROM chosen)
    SELECT run_date, count(backlog.request_id) AS n_open, count(*) FILTER (backlog.overdue) AS n_overdue,
           count(scored.score) AS n_scored, count(marked.score) AS n_selected, min(marked.score) AS cutoff,
           count(*) FILTER (is_first) AS n_first,
           count(*) FILTER (is_first AND NOT backlog.overdue AND marked.resolved IS DISTINCT FROM 1) AS n_in_time
    FROM days LEFT JOIN backlog USING (run_date) LEFT JOIN scored USING (run_date, request_id)
    LEFT JOIN marked USING (run_date, request_id) GROUP BY run_date"""
