"""Geographic distribution of requests.

Requests are aggregated by district ID before joining the district table, to avoid skew from high-volume districts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citydesk.demand.daily import count_top_types
from citydesk.functions.chance import SEED
from citydesk.functions.geo import CITY_BOUNDS, MAP_EXTENT, BoundingBox
from citydesk.functions.outcome import is_closed, is_delayed
from citydesk.functions.text import area_label
from citydesk.operators.clustering import fit_clusters
from citydesk.operators.counts import COUNT, total_by
from citydesk.operators.membership import KeySet
from citydesk.operators.ranking import place, global_window
from citydesk.operators.sampling import simple_sample
from citydesk.session import materialize
from citydesk.sources.tables import deduplicate_requests

LEVELS = ["district", "admin_region", "planning_area"]
M2_PER_KM2 = 1_000_000


def _join_district_totals(
    request_counts: DataFrame, districts: DataFrame, how: str = "inner"
) -> DataFrame:
    return districts.join(total_by(request_counts, "district_id"), "district_id", how)


def rank_territories_by_volume(
    request_counts: DataFrame, districts: DataFrame
) -> DataFrame:
    """Rank districts, administrative regions and planning areas by request volume within each level."""
    unpivoted = _join_district_totals(request_counts, districts).unpivot(
        COUNT, LEVELS, "territory_level", "territory"
    )
    return total_by(
        unpivoted.filter(F.col("territory").isNotNull()), "territory_level", "territory"
    ).withColumn(
        "volume_rank", place(F.desc(COUNT), "territory", within=["territory_level"])
    )


def compute_volume_concentration(
    ranked_volumes: DataFrame, n_top: int = 20
) -> DataFrame:
    """Return each level's top territory, plus the volume share and max-to-min ratio of its top ``n_top``."""
    top_volume = F.when(F.col("volume_rank") <= n_top, F.col(COUNT))
    return ranked_volumes.groupBy("territory_level").agg(
        F.count("*").alias("n_territories"),
        F.min_by("territory", "volume_rank").alias("top_territory"),
        (F.sum(top_volume) / F.sum(COUNT)).alias("top_share"),
        (F.max(top_volume) / F.min(top_volume)).alias("concentration_ratio"),
    )


def compute_request_density(
    request_counts: DataFrame, districts: DataFrame
) -> DataFrame:
    """Requests per square kilometre of each planning area. Districts without requests still add their area."""
    area_totals = (
        _join_district_totals(request_counts, districts, "left")
        .groupBy("planning_area")
        .agg(
            F.sum(COUNT).alias(COUNT), (F.sum("area_m2") / M2_PER_KM2).alias("area_km2")
        )
        .dropna(subset=["planning_area", COUNT])
    )
    return area_totals.select(
        "planning_area",
        area_label(F.col("planning_area")).alias("area_label"),
        COUNT,
        "area_km2",
        F.try_divide(COUNT, "area_km2").alias("requests_per_km2"),
    )


def count_top_types_by_area(
    request_counts: DataFrame, districts: DataFrame, n_types: int = 5
) -> DataFrame:
    """Return zero-filled counts of the top request types by planning area."""
    district_counts = total_by(request_counts, "district_id", "request_type").join(
        districts, "district_id", "left"
    )
    return count_top_types(district_counts, "planning_area", n_types).drop("type_rank")


def bin_districts_by_volume(
    request_counts: DataFrame, districts: DataFrame, n_bins: int = 6
) -> DataFrame:
    """Assign each named district to one of ``n_bins`` equal-width volume bins for a choropleth map."""
    named_districts = _join_district_totals(
        request_counts, districts.filter(F.col("district").isNotNull()), "left"
    ).fillna(0, [COUNT])
    window_spec = global_window()
    min_volume = F.min(COUNT).over(window_spec)
    with_range = total_by(named_districts, "district").withColumns(
        {"_low": min_volume, "_span": F.max(COUNT).over(window_spec) - min_volume}
    )
    bin_index = F.when(F.col("_span") == 0, n_bins // 2).otherwise(
        F.least(F.expr(f"({n_bins} * ({COUNT} - _low)) div _span"), F.lit(n_bins - 1))
    )
    return with_range.select(
        "district",
        COUNT,
        bin_index.cast("int").alias("class_index"),
        (F.col("_low") + bin_index * F.col("_span") / n_bins).alias("class_low"),
        (F.col("_low") + (bin_index + 1) * F.col("_span") / n_bins).alias("class_high"),
    )


def density_grid(
    requests: DataFrame, bbox: BoundingBox = MAP_EXTENT, cells_per_degree: int = 100
) -> DataFrame:
    """Count requests per grid cell and report the fraction of all rows inside the bounding box."""
    cell_cols = [
        F.when(bbox.contains(), F.floor(F.col(axis) * cells_per_degree)).alias(name)
        for name, axis in (("cell_lat", "latitude"), ("cell_lon", "longitude"))
    ]
    # Out-of-bounds rows are grouped into one null cell. The bounding box limits the size of the global window.
    in_bounds = F.col("cell_lat").isNotNull()
    window_spec = global_window()
    return (
        requests.groupBy(*cell_cols)
        .agg(F.count("*").alias(COUNT))
        .withColumn(
            "kept_share",
            F.sum(F.when(in_bounds, F.col(COUNT))).over(window_spec)
            / F.sum(COUNT).over(window_spec),
        )
        .filter(in_bounds)
    )


def sample_map_points(
    requests: DataFrame,
    n: int = 15_000,
    bbox: BoundingBox = MAP_EXTENT,
    seed: int = SEED,
) -> DataFrame:
    """Return a reproducible sample of ``n`` requests inside the bounding box for plotting."""
    requests_in_bounds = deduplicate_requests(
        requests.filter(bbox.contains()), "latitude", "longitude"
    )
    return simple_sample(requests_in_bounds, "request_id", n, seed)


def summarize_open_request_addresses(
    requests: DataFrame, bbox: BoundingBox = MAP_EXTENT
) -> DataFrame:
    """Summarize request counts and delays for each address in the bounding box that has an open request.

    These addresses grow with the table but are a small fraction of it, so the rest are filtered out before any shuffle.
    """
    address_cols = ["latitude", "longitude"]
    requests_in_bounds = requests.filter(bbox.contains())
    open_addresses = KeySet(
        materialize(
            requests_in_bounds.filter(~is_closed()).select(address_cols).distinct()
        )
    )
    return (
        deduplicate_requests(
            open_addresses.matching(requests_in_bounds),
            *address_cols,
            "opened_at",
            "closed_at",
        )
        .groupBy(address_cols)
        .agg(
            F.count("*").alias(COUNT),
            F.count_if(~is_closed()).alias("n_open"),
            F.count_if(is_delayed()).alias("n_delayed"),
            F.min(F.when(~is_closed(), F.col("opened_at"))).alias("waiting_since"),
        )
    )


def assign_hot_spots(
    requests: DataFrame, k: int = 8, bbox: BoundingBox = CITY_BOUNDS, seed: int = SEED
) -> DataFrame:
    """Assign each row inside the bounding box to a k-means cluster, adding the centroid and the row's cost."""
    points = requests.filter(bbox.contains()).select(
        "request_id", "latitude", "longitude"
    )
    model = fit_clusters(points, k, seed=seed)
    return model.assign(points).withColumns(
        {f"centre_{axis}": model.centre(axis) for axis in ("latitude", "longitude")}
    )


def hot_spots(assignments: DataFrame) -> DataFrame:
    """Return the centroid, size and total cost of each cluster from :func:`assign_hot_spots`."""
    return (
        assignments.groupBy("cluster_id")
        .agg(
            F.first("centre_latitude").alias("latitude"),
            F.first("centre_longitude").alias("longitude"),
            F.count("*").alias("n_points"),
            F.sum("cost").alias("cost"),
        )
        .withColumn("total_points", F.sum("n_points").over(global_window()))
    )
