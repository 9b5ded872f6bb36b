"""Tables updated incrementally from batches of raw comments, which may be late, out of order or duplicated.

Each batch writes only its own rows, reads only the stored files that may contain its keys, and is committed
atomically. A lower ``rows_per_file`` produces smaller files, which improves data skipping.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentlake.functions.times import parse_time
from commentlake.lexicon import Lexicon
from commentlake.operators import dedup
from commentlake.operators.preprocess import clean_comments
from commentlake.operators.ranking import first_per_group
from commentlake.plans.preprocessing import PROCESSED_SCHEMA
from commentlake.session import run_concurrently
from commentlake.sources.batches import AppendedTable, BatchStore, MergedTable
from commentlake.sources.keyed import ROWS_PER_FILE, KeyedTable
from commentlake.sources.storage import materialize, temporary_tables


class CurrentComments:
    """Table with one row per comment: its latest counts, first and last fetch times, and number of observations."""

    def __init__(
        self, spark: SparkSession, root: str, rows_per_file: int = ROWS_PER_FILE
    ):
        self._store = store = BatchStore(spark, root)
        self._table = KeyedTable(
            store,
            "histories",
            dedup.HISTORY_SCHEMA,
            dedup.COMMENT_KEY,
            dedup.merge_histories,
            rows_per_file,
        )
        self._row_ids = KeyedTable(
            store, "row_ids", "row_id bigint", ["row_id"], rows_per_file=rows_per_file
        )

    @temporary_tables()
    def merge(self, raw_batch: DataFrame) -> None:
        """Upsert a batch of comments. Rows whose ``row_id`` is already stored are skipped to avoid double counting."""
        if self._store.batches():
            raw_batch = materialize(self._row_ids.unseen(raw_batch))
        if not (row_count := raw_batch.count()):
            return
        writes = (self._table, _build_histories(raw_batch)), (
            self._row_ids,
            raw_batch.select("row_id"),
        )
        with self._store.new_batch("delivery") as batch:
            run_concurrently(
                batch.spark,
                lambda write: write[0].add(batch, write[1], row_count),
                writes,
            )

    def preview(self, raw_batch: DataFrame) -> DataFrame:
        """Dry-run :meth:`merge` for each comment that has new rows in ``raw_batch``. The table is not modified.

        Returns the comment's latest incoming version, its stored ``likes_before``, its ``sightings`` after the merge,
        and the ``change``: ``new``, ``outdated`` if the stored version is newer, otherwise ``updated`` or
        ``unchanged`` depending on whether its counts differ.
        """
        incoming = materialize(_build_histories(self._row_ids.unseen(raw_batch)))
        change_type = """
            CASE WHEN old IS NULL THEN 'new'
                 WHEN struct(last_fetched_at, row_id) < struct(old.last_fetched_at, old.row_id) THEN 'outdated'
                 WHEN like_count <=> old.like_count AND view_count <=> old.view_count THEN 'unchanged'
                 ELSE 'updated' END AS change"""
        observation_count = "sightings + coalesce(old.sightings, 0) AS sightings"
        joined = _join_stored_history(incoming, self._table.lookup(incoming))
        return joined.selectExpr(
            "row_id",
            "video_id",
            change_type,
            "like_count",
            "old.like_count AS likes_before",
            observation_count,
        )

    def version(self) -> int:
        """Return the number of committed merges that added rows. The empty table is version 0."""
        return len(self._store.batches())

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version`` (default: latest)."""
        return self._table.as_of(version).read()

    def changes(self, start_version: int, end_version: int | None = None) -> DataFrame:
        """Return the rows in ``end_version`` (default: latest) that were added or changed after ``start_version``.

        ``change`` is ``new``, ``updated`` if a count differs, or otherwise ``seen again``. To sync a copy of the
        earlier version, delete each ``row_id_before`` and insert these rows. Earlier files are read only if they may
        contain an affected comment, unless an intervening merge has compacted them.
        """
        end_version = self.version() if end_version is None else end_version
        before = self._table.as_of(start_version)
        after = self._table.as_of(end_version)
        if start_version > end_version:
            raise ValueError(
                f"Version {start_version} is later than version {end_version}"
            )
        affected = after.added_after(start_version)
        joined = _join_stored_history(
            dedup.merge_histories(after.lookup(affected)), before.lookup(affected)
        )
        change_type = """
            CASE WHEN old IS NULL THEN 'new'
                 WHEN like_count <=> old.like_count AND view_count <=> old.view_count THEN 'seen again'
                 ELSE 'updated' END AS change"""
        previous_columns = (
            "old.row_id AS row_id_before",
            "old.like_count AS likes_before",
            "old.view_count AS views_before",
        )
        return joined.filter("sightings > coalesce(old.sightings, 0)").selectExpr(
            "* EXCEPT (old)", change_type, *previous_columns
        )


class ProcessedComments:
    """Append-only table with one cleaned row per distinct text."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        lexicon: Lexicon,
        rows_per_file: int = ROWS_PER_FILE,
    ):
        self._store = BatchStore(spark, root)
        self._table = AppendedTable(
            self._store, "comments", f"{PROCESSED_SCHEMA}, delivery int, digest binary"
        )
        self._digests = KeyedTable(
            self._store,
            "digests",
            "digest binary",
            ["digest"],
            rows_per_file=rows_per_file,
        )
        self._lexicon = lexicon

    @temporary_tables()
    def add(self, raw_batch: DataFrame, batch_number: int) -> None:
        """Clean and insert the texts that are not yet stored, tagging them with ``batch_number``.

        Stored texts are matched by SHA-256 digest, so the texts themselves are never reread.
        """
        new_rows = dedup.deduplicate_by_text(raw_batch).selectExpr(
            "*", f"{dedup.TEXT_DIGEST} AS digest"
        )
        if self._store.batches():
            new_rows = self._digests.unseen(materialize(new_rows))
        comments = clean_comments(new_rows, self._lexicon).selectExpr(
            "*", f"{batch_number:d} AS delivery"
        )
        with self._store.new_batch(f"delivery-{batch_number}") as batch:
            batch.write({"comments": comments})
            self._table.compact(batch)
            digests = batch.read("comments", "digest binary")
            self._digests.add(batch, digests, digests.count())

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        return self._table.read().drop("digest")


class VideoEngagement:
    """Comment and like metrics per video, computed over the latest version of every comment received so far.

    Versions are keyed by digest and stored without text. Each video has partial aggregates of comments by like count.
    A refresh looks up only the incoming comments and applies deltas to those aggregates, so it never scans all the
    comments of a popular video.
    """

    _VERSIONS = "digest binary, video_id string, fetched_at timestamp, row_id bigint, likes bigint, has_text boolean"
    _TALLIES = "video_id string, likes bigint, has_text boolean, comments bigint"
    _FIGURES = (
        "video_id string, comment_count bigint, total_likes bigint, avg_likes double, max_likes bigint, "
        "likes_change bigint, refresh int"
    )

    def __init__(
        self, spark: SparkSession, root: str, rows_per_file: int = ROWS_PER_FILE
    ):
        self._store = store = BatchStore(spark, root)
        self._versions = KeyedTable(
            store,
            "versions",
            self._VERSIONS,
            ["digest"],
            _get_latest_versions,
            rows_per_file,
        )
        self._tallies = KeyedTable(
            store,
            "tallies",
            self._TALLIES,
            ["video_id"],
            _sum_partial_aggregates,
            rows_per_file,
        )
        self._figures = MergedTable(
            store, self._FIGURES, _get_latest_metrics, prefix="figures_"
        )

    @temporary_tables()
    def refresh(self, raw_batch: DataFrame, batch_name: str) -> None:
        """Upsert metrics for the videos affected by the batch. Idempotent per ``batch_name``."""
        if self._store.holds(batch_name):
            return
        versions = raw_batch.selectExpr(
            f"{dedup.COMMENT_DIGEST} AS digest",
            "video_id",
            f"{parse_time('fetched_at')} AS fetched_at",
            "row_id",
            "like_count AS likes",
            "text IS NOT NULL AS has_text",
        )
        incoming = materialize(_get_latest_versions(versions))
        deltas = materialize(self._moves(incoming))
        metrics = self._figures_after(deltas).withColumn(
            "refresh", F.lit(len(self._store.batches()) + 1)
        )
        writes = (self._versions, incoming), (self._tallies, deltas)
        with self._store.new_batch(batch_name) as batch:
            run_concurrently(
                batch.spark,
                lambda write: write[0].add(batch, write[1], write[1].count()),
                writes,
            )
            self._figures.upsert(batch, metrics)

    def read(self) -> DataFrame:
        """Read the metrics as of the last committed refresh; ``likes_change`` is that refresh's delta per video."""
        likes_change = f"if(refresh = {len(self._store.batches())}, likes_change, 0) AS likes_change"
        return self._figures.read().selectExpr(
            "* EXCEPT (likes_change, refresh)", likes_change
        )

    def _moves(self, incoming: DataFrame) -> DataFrame:
        """Compute the deltas to the partial aggregates from merging ``incoming`` versions with the stored ones."""
        stored = self._versions.lookup(incoming)
        retractions = _get_latest_versions(stored).selectExpr("*", "-1L AS comments")
        additions = _get_latest_versions(stored.unionByName(incoming)).selectExpr(
            "*", "1L AS comments"
        )
        return _sum_partial_aggregates(retractions.unionByName(additions))

    def _figures_after(self, deltas: DataFrame) -> DataFrame:
        stored_aggregates = self._tallies.lookup(deltas.select("video_id").distinct())
        updated_aggregates = (
            stored_aggregates.selectExpr("*", "0L AS gained")
            .unionByName(deltas.selectExpr("*", "comments AS gained"))
            .groupBy("video_id", "likes", "has_text")
            .agg(F.expr("sum(comments) AS comments"), F.expr("sum(gained) AS gained"))
        )
        return updated_aggregates.groupBy("video_id").agg(
            F.expr("sum(if(has_text, comments, 0)) AS comment_count"),
            F.expr("coalesce(sum(likes * comments), 0) AS total_likes"),
            F.expr(
                "try_divide(sum(likes * comments), sum(if(likes IS NULL, 0, comments))) AS avg_likes"
            ),
            F.expr("max(if(comments > 0, likes, NULL)) AS max_likes"),
            F.expr("coalesce(sum(likes * gained), 0) AS likes_change"),
        )


def _build_histories(raw: DataFrame) -> DataFrame:
    return dedup.merge_histories(dedup.to_histories(raw))


def _join_stored_history(histories: DataFrame, stored: DataFrame) -> DataFrame:
    """Left join each comment's merged ``stored`` history as the ``old`` struct, which is null if there is no match."""
    # Wrap the join key in a struct to make the join null-safe.
    join_key = f"struct({', '.join(dedup.COMMENT_KEY)}) AS comment"
    stored_histories = dedup.merge_histories(stored).selectExpr(
        join_key, "struct(*) AS old"
    )
    return (
        histories.selectExpr("*", join_key)
        .join(stored_histories, "comment", "left")
        .drop("comment")
    )


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    return first_per_group(versions, ["digest"], "fetched_at DESC, row_id DESC")


def _sum_partial_aggregates(tallies: DataFrame) -> DataFrame:
    totals = tallies.groupBy("video_id", "likes", "has_text").agg(
        F.expr("sum(comments) AS comments")
    )
    return totals.filter("comments != 0")


def _get_latest_metrics(figures: DataFrame) -> DataFrame:
    return first_per_group(figures, ["video_id"], "refresh DESC")
