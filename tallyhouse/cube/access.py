"""Row-level security by region group.

``grants`` has the columns ``reader_name`` and ``region_group``. The filters are applied by the
query service and do not restrict users with direct access to the warehouse files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.cube.evaluate import evaluate
from tallyhouse.cube.measures import ORDER_COUNT, REVENUE
from tallyhouse.cube.star import Star
from tallyhouse.operators.ranking import share_of_parent


def apply_row_level_security(
    star: Star, grants: DataFrame, reader: str | None = None
) -> Star:
    """Filter the star to the region groups granted to ``reader`` (default: the session user)."""
    reader_name = F.current_user() if reader is None else F.lit(reader)
    allowed_regions = grants.filter(F.col("reader_name") == reader_name).select(
        "region_group"
    )
    return star.slice(region_group=allowed_regions)


def revenue_by_reader(star: Star, grants: DataFrame) -> DataFrame:
    """Return revenue and order count by reader, region group and year in a single fact scan.

    ``share_of_visible`` is relative to the reader's own total, so it does not leak restricted data.
    """
    cells = evaluate(star, [REVENUE, ORDER_COUNT], ["region_group", "calendar_year"])
    visible = cells.join(
        grants.select("reader_name", "region_group").distinct(), "region_group"
    )
    share = share_of_parent("revenue", ["reader_name", "calendar_year"])
    return visible.select(
        "reader_name", *cells.columns, share.alias("share_of_visible")
    )
