"""Venue classification by category label. A label is a path such as `Retail > Book Shop`."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PATH_SEPARATOR = " > "

# Label prefix for each venue kind. Kinds overlap: every bar is also a dining venue.
KIND_PREFIXES = {
    "dining": "Dining and Drinking",
    "bar": "Dining and Drinking > Bar",
    "office": "Business and Professional Services > Office",
    "retail": "Retail",
    "lodging": "Travel and Transportation > Lodging",
    "entertainment": "Arts and Entertainment",
}

# Minimum bar counts per zone for the high and medium nightlife tiers.
HIGH_NIGHTLIFE_BARS = 150
MEDIUM_NIGHTLIFE_BARS = 50


def is_kind(kind: str, labels_col: str = "category_labels") -> Column:
    """Return whether any label starts with the prefix for `kind`. The result is never null."""
    return F.expr(
        f"exists({labels_col}, label -> startswith(label, '{KIND_PREFIXES[kind]}')) IS TRUE"
    )


def primary_category(labels: Column | str) -> Column:
    """Return the first segment of the first label, or null if there is none."""
    return F.get(F.split(F.get(labels, 0), PATH_SEPARATOR, 2), 0)


def nightlife_tier(bars: Column) -> Column:
    """Classify a zone's nightlife as `high`, `medium` or `low` based on its bar count."""
    return (
        F.when(bars >= HIGH_NIGHTLIFE_BARS, "high")
        .when(bars >= MEDIUM_NIGHTLIFE_BARS, "medium")
        .otherwise("low")
    )
