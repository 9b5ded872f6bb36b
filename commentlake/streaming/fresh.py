"""A deduplicated feed of newly published comments with bounded streaming state.

The watermark of a micro-batch (stored as ``horizon``) is the latest publish time of all previous batches minus the
allowed lateness. Comments behind the watermark are evicted from state, and rows at or before it are late. Spark would
drop late rows silently, so a copy of every row bypasses the stateful operator and the sink stores late rows separately.
"""

from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from commentlake.functions.literals import complex_literal
from commentlake.functions.times import parse_time
from commentlake.operators import dedup
from commentlake.session import run_concurrently, setting
from commentlake.sources import storage
from commentlake.sources.batches import AppendedTable, Batch, BatchStore
from commentlake.sources.tables import SCHEMAS
from commentlake.streaming.sightings import deduplicate_stream
from commentlake.streaming.sinks import write_batches

ALLOWED_LATENESS = timedelta(days=7)

_ROW_SCHEMA = f"{SCHEMAS['raw_comments']}, delivery int, published_micros bigint"
_FIGURES = ("discarded", "fed", "repeated", "late", "remembered", "forgotten")
_REPORT_SCHEMA = f"delivery int, {', '.join(f'{name} bigint' for name in _FIGURES)}"
# Spark's watermark starts at the Unix epoch and would drop older rows even in the first batch, so shift times past it.
_TIME_SHIFT_MICROS = 2000 * 365 * 86_400_000_000
_NO_WATERMARK = -_TIME_SHIFT_MICROS


@dataclass(frozen=True)
class FreshFeed:
    """Reader for the tables that :func:`start_fresh_feed` writes to ``output``."""

    spark: SparkSession
    output: str

    def comments(self) -> DataFrame:
        """Return the first occurrence of each on-time comment, with its ``delivery`` number."""
        return self.table("feed").read().drop("published_micros")

    def late_rows(self) -> DataFrame:
        """Return all late-arriving rows, with their ``delivery`` numbers."""
        return self.table("late").read().drop("published_micros")

    def report(self) -> DataFrame:
        """Return per-delivery metrics: discarded, emitted, duplicate and late rows, plus state size and evictions."""
        return self.table("report").read()

    def outcomes(self) -> DataFrame:
        """Return each comment's ``first_delivery`` and its ``feed_rows`` (0 or 1) and ``late_rows`` counts."""
        emitted = self.comments().selectExpr("*", "true AS is_fed")
        late = self.late_rows().selectExpr("*", "false")
        agg_exprs = (
            "min(delivery) AS first_delivery",
            "count_if(is_fed) AS feed_rows",
            "count_if(!is_fed) AS late_rows",
        )
        return (
            emitted.union(late).groupBy(*dedup.COMMENT_KEY).agg(*map(F.expr, agg_exprs))
        )

    def table(self, name: str) -> AppendedTable:
        """Return the ``feed``, ``late`` or ``report`` table."""
        schema = _REPORT_SCHEMA if name == "report" else _ROW_SCHEMA
        return AppendedTable(BatchStore(self.spark, self.output), name, schema)


def start_fresh_feed(
    raw: DataFrame,
    output: str,
    lateness: timedelta = ALLOWED_LATENESS,
    every: str | None = None,
) -> StreamingQuery:
    """Append only the first occurrence of each comment to the feed in ``output``, unless it arrives late.

    Rows with unparseable timestamps or a fetch time before their publish time are discarded, so that a bad date cannot
    advance the watermark. Each micro-batch is one delivery, numbered from 1 unless the input has a ``delivery`` column.
    If ``lateness`` is increased on restart, the watermark holds rather than moving back, since evicted state is gone.
    """
    if lateness < timedelta(0):
        raise ValueError("The allowed lateness cannot be negative")
    lateness_millis = lateness // timedelta(milliseconds=1)
    published = parse_time("published_at")
    is_valid = f"{published} <= {parse_time('fetched_at')}"
    rows = raw.selectExpr(
        "*", f"if({is_valid}, unix_micros({published}), NULL) AS published_micros"
    )
    events = rows.filter("published_micros IS NOT NULL").selectExpr(
        f"{dedup.COMMENT_DIGEST} AS digest",
        f"timestamp_micros(published_micros + {_TIME_SHIFT_MICROS}) AS time",
        "row_id",
    )
    first_seen = deduplicate_stream(
        events.withWatermark("time", f"{lateness_millis} milliseconds"),
        "digest",
        "time",
    )
    combined = rows.unionByName(
        first_seen.selectExpr("row_id AS first_row_id"), allowMissingColumns=True
    )
    # Disabling no-data micro-batches defers state eviction to the next delivery and avoids writing empty batches.
    with setting(
        raw.sparkSession, "spark.sql.streaming.noDataMicroBatches.enabled", "false"
    ):
        return write_batches(
            combined, output, partial(_write_delivery, lateness_millis), every
        )


def _write_delivery(
    lateness_millis: int, store: BatchStore, batch: Batch, both: DataFrame
) -> None:
    spark = store.spark
    feed = FreshFeed(store.spark, store.root)
    prev_progress = {
        "horizon": _NO_WATERMARK,
        "next_horizon": _NO_WATERMARK,
        "remembered": 0,
    }
    if batch.number > 1:
        prev_progress = storage.read_json(
            spark, f"{store.root}/{store.batches()[-1]}/progress.json"
        )
    watermark = prev_progress["next_horizon"]
    observation = Observation()
    both = both.observe(
        observation,
        F.expr(
            "count_if(first_row_id IS NULL AND published_micros IS NULL) AS discarded"
        ),
        F.expr(f"count_if(published_micros <= {watermark}) AS late"),
        F.expr(f"count_if(published_micros > {watermark}) AS timely"),
        F.expr(f"coalesce(max(published_micros), {_NO_WATERMARK}) AS latest"),
        F.expr(
            f"{'max(delivery)' if 'delivery' in both.columns else batch.number} AS delivery"
        ),
    )
    both = storage.materialize(
        both
        if "delivery" in both.columns
        else both.withColumn("delivery", F.lit(batch.number))
    )
    rows = both.drop("first_row_id")
    first_row_ids = both.selectExpr("first_row_id AS row_id")
    new_comments = (
        rows.filter(f"published_micros > {watermark}")
        .join(first_row_ids, "row_id", "left_semi")
        .dropDuplicates(["row_id"])
    )
    batch.write(
        {"feed": new_comments, "late": rows.filter(f"published_micros <= {watermark}")}
    )

    evicted = (
        feed.table("feed")
        .read()
        .filter(
            f"published_micros BETWEEN {prev_progress['horizon'] + 1} AND {watermark}"
        )
    )
    num_emitted, num_evicted = run_concurrently(
        spark, lambda df: df.count(), [batch.read("feed", "row_id bigint"), evicted]
    )
    state_size = prev_progress["remembered"] + num_emitted - num_evicted
    metrics = {
        "fed": num_emitted,
        "repeated": observation.get["timely"] - num_emitted,
        "remembered": state_size,
        "forgotten": num_evicted,
    }
    report = complex_literal(
        [observation.get | metrics], f"array<struct<{_REPORT_SCHEMA}>>"
    )
    batch.write({"report": spark.sql(f"SELECT inline({report})")})
    next_watermark = max(
        watermark, (observation.get["latest"] // 1000 - lateness_millis) * 1000
    )
    progress = {
        "horizon": watermark,
        "next_horizon": next_watermark,
        "remembered": state_size,
    }
    storage.write_json(spark, f"{batch.folder}/progress.json", progress)
    for name in ("feed", "late", "report"):
        feed.table(name).compact(batch)
