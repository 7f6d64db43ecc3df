"""Table-level transformations: each takes DataFrames and returns a DataFrame."""

from wagelake.operators import (
    bronze,
    components,
    dimensions,
    enrich,
    listings,
    marts,
    quality,
    sketches,
    summaries,
)

__all__ = [
    "bronze",
    "components",
    "dimensions",
    "enrich",
    "listings",
    "marts",
    "quality",
    "sketches",
    "summaries",
]
