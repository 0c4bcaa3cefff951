"""DuckDB SQL equivalent of the feature table in :mod:`citydesk.plans.forecasting`."""

from citydesk.plans.demand_sql import DAILY_DEMAND
from citydesk.plans.shared_sql import WEATHER_MEASURES

_LAGS = ", ".join(
    f"lag(n_requests, {offset}) OVER by_date AS lag_{offset}" for offset in (1, 2, 3, 7)
)
_PRIOR_MEANS = ", ".join(
    f"""CASE WHEN row_number() OVER by_date > {size}
        THEN avg(n_requests) OVER (by_date ROWS BETWEEN {size} PRECEDING AND 1 PRECEDING) END AS prior_mean_{size}"""
    for size in (7, 14, 30)
)

FORECAST_FEATURES = f"""
    SELECT * FROM (
        SELECT demand_date, CASE year(demand_date) WHEN 2023 THEN 'train' WHEN 2024 THEN 'test' END AS split,
               n_requests, month(demand_date)::INT AS month_of_year, (isodow(demand_date) - 1)::INT AS day_of_week,
               day(demand_date)::INT AS day_of_month, week(demand_date)::INT AS week_of_year,
               (isodow(demand_date) >= 6)::INT AS is_weekend, is_holiday, is_extreme, {WEATHER_MEASURES},
               {_LAGS}, {_PRIOR_MEANS}
        FROM ({DAILY_DEMAND}) WINDOW by_date AS (ORDER BY demand_date))
    WHERE COLUMNS(*) IS NOT NULL"""
