"""String expressions for category labels."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "unknown"

# Common stem of the Portuguese words for "complaint".
COMPLAINT_STEM = "reclam"


def fill_unknown(column: str) -> Column:
    """Fill nulls with ``unknown``, preserving the column name. Values are not trimmed or case-folded."""
    return F.coalesce(F.col(column), F.lit(UNKNOWN)).alias(column)


def is_complaint(category: Column) -> Column:
    """Return whether the category contains ``COMPLAINT_STEM`` (case-insensitive)."""
    return category.rlike(f"(?i){COMPLAINT_STEM}")


def area_label(planning_area: Column) -> Column:
    """Format a planning area's display name for reports."""
    return F.concat(F.lit("AP "), planning_area)


def truncate_label(column: str, length: int) -> Column:
    """Truncate a label to ``length`` code points, without trimming or adding a suffix. Nulls are preserved."""
    return F.substring(column, 1, length)


def map_labels(column: str, labels: Mapping[str, str]) -> Column:
    """Map codes to labels, leaving unmapped codes unchanged."""
    codes, names = (
        F.lit(list(items)).cast("array<string>")
        for items in (labels.keys(), labels.values())
    )
    return F.coalesce(
        F.try_element_at(F.map_from_arrays(codes, names), F.col(column)), column
    )


def safe_folder_name(column: str) -> Column:
    """Build a filesystem-safe slug with a hash suffix to avoid collisions between labels."""
    slug = F.regexp_replace(F.lower(truncate_label(column, 40)), "[^a-z0-9]+", "-")
    return F.concat_ws("-", slug, F.substring(F.sha2(column, 256), 1, 16))
