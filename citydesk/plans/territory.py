"""Queries on the geographic distribution of requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citydesk.demand import territory
from citydesk.demand.daily import aggregate_request_counts
from citydesk.jobs.demand import find_hot_spots
from citydesk.sources.store import Store
from citydesk.sources.tables import Tables


def territory_volumes(spark: SparkSession, folder: str) -> DataFrame:
    """Rank districts, administrative regions and planning areas by request volume."""
    tables = Tables(spark, folder)
    return territory.rank_territories_by_volume(
        aggregate_request_counts(tables.requests), tables.districts
    )


def territory_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the concentration of request volume across the top 20 territories at each level."""
    return territory.compute_volume_concentration(territory_volumes(spark, folder))


def area_density(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per square kilometre in each planning area."""
    tables = Tables(spark, folder)
    return territory.compute_request_density(
        aggregate_request_counts(tables.requests), tables.districts
    )


def type_mix_by_area(spark: SparkSession, folder: str) -> DataFrame:
    """Count requests per planning area for the five most common request types."""
    tables = Tables(spark, folder)
    return territory.count_top_types_by_area(
        aggregate_request_counts(tables.requests), tables.districts
    )


def district_value_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each named district to one of six request volume bins for a choropleth map."""
    tables = Tables(spark, folder)
    return territory.bin_districts_by_volume(
        aggregate_request_counts(tables.requests), tables.districts
    )


def geo_density_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Count geolocated requests per 0.01-degree grid cell for a heat map."""
    return territory.density_grid(Tables(spark, folder).requests)


def heat_map_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return a reproducible random sample of 15,000 geolocated requests."""
    return territory.sample_map_points(Tables(spark, folder).requests)


def open_address_history(spark: SparkSession, folder: str) -> DataFrame:
    """Count total and delayed requests for each address that has an open request."""
    return territory.summarize_open_request_addresses(Tables(spark, folder).requests)


def spatial_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Find eight demand hot spots by running k-means on all geolocated requests."""
    return find_hot_spots(Tables(spark, folder), Store.scratch(spark))
