"""Writes web pages as dictionary-compressed WARC archives with deduplicated payloads, and reads them back."""

from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import islice

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from commentlake.llm import arrays, warc_records
from commentlake.llm.frames import bounded_sample, prepare_workers, store, with_leader
from commentlake.llm.warc_records import Capture
from commentlake.sources import storage, task_files

RECORD_SCHEMA = (
    "page_id bigint, url string, record_type string, refers_to bigint, payload binary, payload_bytes bigint, "
    "payload_digest string, archive string, offset bigint, length bigint"
)

_PAGE_KEY = ["page_id", "digest"]
_DICTIONARY_BYTES = 110 << 10
_MIN_TRAINING_RECORDS = 16


def write_archives(
    pages_df: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    archive_bytes: int = 32 << 20,
    dictionary_records: int = 1000,
    dictionary_sample_bytes: int = 16 << 20,
    level: int = 3,
) -> None:
    """Write one record per page (``page_id``, ``url``, ``html``) to ``.warc.zst`` files in a new directory.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest ID gets a response
    record and the others get revisit records. The dictionary is trained on a hash sample of ``dictionary_records``
    whole records, capped at ``dictionary_sample_bytes``. Files roll over once they reach ``archive_bytes``; a record is
    never split. The directory is published atomically. If only Hadoop can access it, the files keep Spark's ``.txt``
    extension.

    A null ``html`` is written as an empty payload, and an empty ``url`` is read back as null. Whitespace and control
    characters in URLs are percent-encoded. Duplicate rows produce duplicate records, and a page with a null ID is
    always a response. Other columns are ignored. Empty input produces a directory with no archives.
    """
    spark = pages_df.sparkSession
    prepare_workers(spark)
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    url = F.make_valid_utf8("url").alias("url")
    digest = F.sha2(payload, 256).alias("digest")
    pages_df = pages_df.select("page_id", url, payload.alias("payload"), digest)

    with storage.temporary_tables(), storage.publishing(
        spark, output_dir
    ) as staging_dir:
        revisits_df = _find_revisits(pages_df, min_revisit_bytes)
        dictionary = _build_dictionary(
            pages_df, revisits_df, dictionary_records, dictionary_sample_bytes, date
        )
        records_df = pages_df.join(revisits_df, _PAGE_KEY, "left")
        pack = partial(
            _pack,
            date=date,
            dictionary=dictionary,
            level=level,
            archive_bytes=archive_bytes,
        )
        archives_df = records_df.mapInArrow(pack, "archive binary").select(
            F.col("archive").cast("string")
        )
        # Spark's text writer copies row bytes unchanged, supports any file system and commits each task once. It always
        # appends a line separator, so use an empty skippable frame, which the format allows between records.
        line_sep = warc_records.build_skippable_frame(
            warc_records.SKIPPABLE_FRAME_MAGIC_RANGE[0], b""
        ).decode("ascii")
        archives_df.write.option("maxRecordsPerFile", 1).text(
            staging_dir, compression="none", lineSep=line_sep
        )
        _rename_archives(spark, staging_dir)


def read_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the records archived in ``input_dir``, each with its file, offset and length. Revisits have no payload."""
    prepare_workers(spark)
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def parse_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            warc_records.parse_record(record)
            | {"archive": path, "offset": offset, "length": length}
            for batch in batches
            for path, content in zip(batch["path"].to_pylist(), batch["content"])
            for offset, length, record in warc_records.read_archive(
                memoryview(content.as_buffer())
            )
        )
        while chunk := list(islice(rows, 256)):
            yield pa.RecordBatch.from_pylist(chunk, schema)

    archives_df = _read_binary_files(spark, input_dir, "{*.warc.zst,part-*.txt}")
    return archives_df.select("path", "content").mapInArrow(
        parse_archives, RECORD_SCHEMA
    )


def restore_pages(records_df: DataFrame) -> DataFrame:
    """Return each record's ``page_id``, ``url`` and ``html``, resolving revisits to the payload of their response."""
    columns = "page_id AS refers_to", "payload_digest", "payload AS original"
    responses_df = records_df.where("record_type = 'response'").selectExpr(*columns)
    join_keys = ["refers_to", "payload_digest"]
    resolved_df = records_df.join(
        store(responses_df.dropDuplicates(join_keys)), join_keys
    )
    pages_df = resolved_df.unionByName(
        records_df.where("record_type = 'response'"), allowMissingColumns=True
    )
    return pages_df.select(
        "page_id", "url", F.coalesce("payload", "original").cast("string").alias("html")
    )


def _find_revisits(pages_df: DataFrame, min_bytes: int) -> DataFrame:
    """Return the ``page_id`` and ``digest`` of each page with a duplicate payload, along with its ``original`` page."""
    candidates_df = pages_df.where(
        F.col("page_id").isNotNull() & (F.length("payload") >= min_bytes)
    ).drop("payload")
    duplicates_df = with_leader(
        store(candidates_df), "digest", F.struct("page_id", "url")
    ).where("page_id != leader.page_id")
    return store(
        duplicates_df.select(
            "page_id", "digest", F.col("leader").alias("original")
        ).distinct()
    )


def _build_dictionary(
    pages_df: DataFrame,
    revisits_df: DataFrame,
    max_records: int,
    byte_budget: int,
    date: str,
) -> bytes:
    """Train the dictionary on records as they will be archived, so that duplicate payloads are not overweighted."""
    hashed_df = pages_df.withColumn("draw", F.xxhash64("page_id", "url", "payload"))
    hash_literals = []
    for row_hash, size in bounded_sample(
        hashed_df.select("draw", F.length("payload")), max_records, "draw"
    ).collect():
        if size <= byte_budget:
            hash_literals.append(f"{row_hash}L")
            byte_budget -= size
    sample_df = hashed_df.where(
        f"draw IN ({', '.join(hash_literals) or 'NULL'})"
    ).dropDuplicates(["draw"])
    sample_df = sample_df.join(revisits_df, _PAGE_KEY, "left")
    records = sorted(
        _serialize_page(page.asDict(recursive=True), date)
        for page in sample_df.collect()
    )
    if not records:
        return b""
    records *= -(-_MIN_TRAINING_RECORDS // len(records))
    return zstandard.train_dictionary(_DICTIONARY_BYTES, records, k=256, d=8).as_bytes()


def _serialize_page(page: dict, date: str) -> bytes:
    capture = Capture(page["page_id"], page["url"])
    if original := page.get("original"):
        return warc_records.build_revisit_record(
            capture, Capture(**original), len(page["payload"]), page["digest"], date
        )
    return warc_records.build_response_record(
        capture, page["payload"], page["digest"], date
    )


def _pack(
    batches: Iterator[pa.RecordBatch],
    date: str,
    dictionary: bytes,
    level: int,
    archive_bytes: int,
) -> Iterator[pa.RecordBatch]:
    """Compress a partition's pages into complete archives, one per output row."""
    compressor = zstandard.ZstdCompressor(
        level, zstandard.ZstdCompressionDict(dictionary), write_checksum=True
    )
    dictionary_frame = warc_records.build_skippable_frame(
        warc_records.DICTIONARY_FRAME_MAGIC, zstandard.compress(dictionary)
    )
    archive = bytearray(dictionary_frame)
    for batch in batches:
        for rows in arrays.iter_batch_slices(arrays.value_lengths(batch["payload"])):
            for page in batch[rows].to_pylist():
                archive += compressor.compress(_serialize_page(page, date))
                if len(archive) >= archive_bytes:
                    yield pa.record_batch({"archive": [archive]})
                    archive = bytearray(dictionary_frame)
    if len(archive) > len(dictionary_frame):
        yield pa.record_batch({"archive": [archive]})


def _rename_archives(spark: SparkSession, directory: str) -> None:
    """Rename ``.txt`` output files to ``.warc.zst`` on the executors. Empty files from empty tasks are not listed."""

    def rename_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                task_files.rename(path, f"{path.removesuffix('.txt')}.warc.zst")
            yield batch

    if task_files.can_reach(storage.qualify_path(spark, directory)):
        paths_df = store(_read_binary_files(spark, directory, "*.txt").select("path"))
        paths_df.mapInArrow(rename_files, paths_df.schema).write.format("noop").mode(
            "append"
        ).save()


def _read_binary_files(
    spark: SparkSession, directory: str, glob_pattern: str
) -> DataFrame:
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob_pattern)
        .load(storage.literal(directory))
    )
