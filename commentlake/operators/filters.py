"""Dashboard filters and filter options for labelled comments."""

import string
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commentlake.functions.literals import is_in, quote
from commentlake.functions.times import is_recent, time_literal, utc_date
from commentlake.operators.joins import lookup_join

FALLBACK_RANGE = timedelta(days=30)


@dataclass(frozen=True)
class CommentFilter:
    """Filter criteria for sentiment, video and UTC date range; ``None`` disables a criterion.

    ``videos`` is a collection of IDs or, for arbitrarily large selections, a DataFrame with a ``video_id`` column. The
    date range is inclusive and applies only if both bounds are set and the comments have a ``published_at`` column.
    """

    sentiments: Collection[str] | None = None
    videos: Collection[str] | DataFrame | None = None
    first_day: date | None = None
    last_day: date | None = None

    def apply(self, labelled: DataFrame) -> DataFrame:
        """Return the comments that match all active criteria."""
        filtered = labelled
        if self.sentiments is not None:
            filtered = filtered.filter(is_in("sentiment", self.sentiments))
        if self.first_day and self.last_day and "published_at" in labelled.columns:
            start = time_literal(datetime.combine(self.first_day, time.min))
            end = time_literal(datetime.combine(self.last_day, time.max))
            filtered = filtered.filter(f"published_at BETWEEN {start} AND {end}")
        if isinstance(self.videos, DataFrame):
            video_ids = self.videos.select("video_id").distinct()
            filtered = lookup_join(
                filtered, video_ids, ["video_id"], "left_semi", spread_by="row_id"
            ).select(*labelled.columns)
        elif self.videos is not None:
            filtered = filtered.filter(is_in("video_id", self.videos))
        return filtered


def filter_dated(labelled: DataFrame) -> DataFrame:
    """Drop comments with a null ``published_at``. Equivalent to the default date range, which spans all known dates."""
    return labelled.filter("published_at IS NOT NULL")


def filter_recent(labelled: DataFrame, as_of: datetime) -> DataFrame:
    """Keep comments published less than a day before ``as_of``, or after it."""
    return labelled.filter(is_recent("published_at", as_of))


def get_date_bounds(labelled: DataFrame, today: date) -> DataFrame:
    """Return the default date range (the 30 days up to ``today`` if all dates are null) and the undated row count."""
    return labelled.selectExpr(
        f"coalesce({utc_date('min(published_at)')}, DATE '{today - FALLBACK_RANGE}') AS first_day",
        f"coalesce({utc_date('max(published_at)')}, DATE '{today}') AS last_day",
        "count_if(published_at IS NULL) AS undated",
    )


def get_video_options(processed: DataFrame) -> DataFrame:
    """Return the video filter options; ``first_row_id`` orders them by first appearance."""
    return processed.groupBy("video_id").agg(F.expr("min(row_id) AS first_row_id"))


def filter_videos_by_title(catalog: DataFrame, keyword: str) -> DataFrame:
    """Keep videos whose title contains ``keyword``, ignoring the case of ASCII letters."""
    title_expr, keyword_expr = (
        f"translate({expr}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
        for expr in ("title", quote(keyword))
    )
    return catalog.filter(f"contains({title_expr}, {keyword_expr})")
