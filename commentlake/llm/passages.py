"""Removes passages that exactly or approximately duplicate part of an earlier document, using collinear chaining.

1. Seeds are all of a text's n-grams of ``seed_words`` words. Seeds that occur in an earlier document mark the candidate
   spans that can contain passages.
2. Each span is chained and aligned against the first occurrences of its seeds. A passage shared by a million documents
   therefore costs a million alignments rather than a quadratic number.
3. A first occurrence may be only an excerpt, but a true source contains the seeds at both ends of a passage. So each
   candidate endpoint pair (``wanted``) is joined to the earlier ranges with that pair (``holders``), in rounds of
   increasing size, until both endpoints are removed or no source is left. Identical sources are deduplicated, and only
   the words between the endpoints are compared, by signature first. Most pairs have no earlier source, so ranges are
   represented by a hash until their words are known to be needed.

Documents that share two nearby phrases, but not the words between them, need a quadratic number of signature
comparisons. These are distributed across tasks in tiles.

Every step that shuffles the words or matches of a large corpus processes its documents in a few sequential passes
(``shares``), so only one pass's shuffle data is on disk at a time.
"""

import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from commentlake.llm import arrays, passage_search
from commentlake.llm.frames import (
    DOCUMENT_KEY,
    PassFilter,
    store,
    materialize_in_passes,
    stores_result,
    make_arrow_udf,
    union_all,
    unwrap_documents,
    with_leader,
    wrap_documents,
)
from commentlake.llm.passage_alignment import align_ranges, drop_nested_alignments
from commentlake.llm.passage_search import (
    SIGNATURE_WORDS,
    PassageSearchConfig,
    word_signatures,
)
from commentlake.llm.seeds import (
    RUN_DTYPE,
    Batches,
    materialize_shared_runs,
    word_hashes,
)
from commentlake.operators.joins import sharded_join
from commentlake.operators.ranking import first_per_group, add_row_numbers
from commentlake.session import setting, get_shuffle_partitions
from commentlake.sources.storage import release

_BOUNDARY_COLUMNS = ("start", "end")
_RANGE_COLUMNS = ["number", "origin", "until"]
_SOURCE_RANGE_COLUMNS = ["source_number", "source_origin", "source_until"]
# Each round tries roughly this many times more sources per pair than the previous round.
_ROUND_GROWTH_FACTOR = 16
_RANGES_PER_TILE = 256
_LEAST_WORDS_PER_SHARE = 1 << 23
_MAX_PASSES = 4

_SOURCE_IS_EARLIER = "source_number < number"
_CANDIDATE_SCHEMA = "origin int, until int, source_number bigint, source_origin int, source_until int, shift int"
_PAIR_SCHEMA = "pair bigint, origin int, until int, inner_origin int, inner_until int"
_ALIGNMENT_SCHEMA = "start int, end int, source_start int, source_end int, edits int"
_PASSAGES_TYPE = "array<struct<start: int, end: int, source_start: int, source_end: int, edits: int, source_id: bigint>>"


def remove_repeated_passages(
    documents: DataFrame, search: PassageSearchConfig = PassageSearchConfig()
) -> DataFrame:
    """Remove passages from ``text`` that also occur in a document with a lower ``doc_id``, keeping the first occurrence.

    Adds ``passages`` (word range, source id, source range and edit count of each) and ``removed_words``, overwriting
    existing columns with those names. Whitespace after a passage is removed with it, so a full duplicate is left with
    no words. Repeats within a single text are kept. Texts are searched in full regardless of length. Null, empty and
    short texts are returned unchanged, as are rows with a null id. Rows with the same id and text count as one
    document; other ties on id are broken by a hash of the text. Empty input produces empty output.
    """
    rows = wrap_documents(documents)
    texts = rows.where("doc_id IS NOT NULL").select(*DOCUMENT_KEY, "text")
    # Hashes and packed records have too little repetition for Snappy, but their skewed byte distribution suits zstd.
    with setting(documents.sparkSession, "spark.sql.parquet.compression.codec", "zstd"):
        alignments = _alignments(texts, search)
    rows = rows.drop("text").join(alignments, DOCUMENT_KEY, "left")
    remove_passages_udf = make_arrow_udf(
        _remove_passages,
        f"passages {_PASSAGES_TYPE}, removed_words bigint, kept binary",
    )
    text = F.col("document.text").cast("string")
    udf_result = remove_passages_udf(
        F.when(F.col("alignments").isNotNull(), text), "alignments"
    )
    # Wrap the UDF in a generator so that predicate pushdown cannot copy it into a caller's filter and run it twice.
    rows = rows.withColumn("result", F.explode(F.array(udf_result)))
    result = F.col("result")
    cleaned_text = F.coalesce(result["kept"].cast("string"), text)
    return unwrap_documents(
        rows,
        {
            "text": cleaned_text,
            "passages": result["passages"],
            "removed_words": result["removed_words"],
        },
    )


@stores_result
def _alignments(texts: DataFrame, search: PassageSearchConfig) -> DataFrame:
    """Return the ``alignments`` of each text's passages with earlier texts, omitting texts that have none."""
    doc_numbers = store(
        add_row_numbers(
            texts.select(DOCUMENT_KEY).distinct(),
            ", ".join(DOCUMENT_KEY),
            rank="number",
        )
    )
    hashed = texts.select(
        *DOCUMENT_KEY, make_arrow_udf(word_hashes, "binary")("text").alias("words")
    )
    words = store(
        hashed.join(doc_numbers.hint("merge"), DOCUMENT_KEY).dropDuplicates(
            DOCUMENT_KEY
        )
    )
    (total_words,) = words.selectExpr("coalesce(sum(length(words)), 0) DIV 4").first()
    shares = min(total_words // _LEAST_WORDS_PER_SHARE + 1, _MAX_PASSES)
    runs = union_all(
        run_parts := materialize_shared_runs(words, search.seed_words, shares)
    )
    alignment_parts = [_align_with_first_holders(runs, words, search, shares)]

    runs_with_spans = runs.join(
        _collect_removed_spans(alignment_parts[0]).hint("merge"), "number", "left"
    )
    wanted = store(
        _explode_pairs(
            runs_with_spans,
            ["runs", "spans"],
            passage_search.wanted_pairs,
            f"{_PAIR_SCHEMA}, name bigint",
            search,
        )
    )
    holders = _holders(runs, wanted, words, search, shares)
    release(*run_parts)
    ranges = _meeting_ranges(wanted, holders, words.select("number", "words"), shares)
    release(words, wanted, holders)
    holders, wanted = ranges.where("turn IS NOT NULL"), ranges.where(
        "turn IS NULL"
    ).drop("turn", "doc_id")
    with_empty_mask = wanted.withColumn(
        "cut", F.expr("binary(repeat(char(0), until - origin))")
    )
    wanted = store(
        _filter_unresolved_ranges(with_empty_mask, alignment_parts[0], search)
    )
    for round_number in sorted(
        round_number for (round_number,) in holders.select("turn").distinct().collect()
    ):
        if wanted.isEmpty():
            break
        alignment_parts.append(
            store(
                _align_candidates(
                    _trials(
                        wanted, holders.where(F.col("turn") == round_number), search
                    ),
                    search,
                )
            )
        )
        wanted, previous_wanted = (
            store(_filter_unresolved_ranges(wanted, alignment_parts[-1], search)),
            wanted,
        )
        release(previous_wanted)
    return (
        _collect_best_alignments(alignment_parts)
        .join(doc_numbers, "number")
        .drop("number")
    )


@stores_result
def _align_with_first_holders(
    runs: DataFrame, words: DataFrame, search: PassageSearchConfig, shares: int
) -> DataFrame:
    """Align candidate spans with the first occurrences of their seeds.

    Both ranges of every candidate get their words in a single join, so the corpus words are shuffled only once.
    """
    candidates = _flat_map_columns(
        runs,
        ["runs"],
        partial(passage_search.first_trials, search=search),
        _CANDIDATE_SCHEMA,
    )
    stack_expr = f"stack(2, true, {', '.join(_RANGE_COLUMNS)}, false, {', '.join(_SOURCE_RANGE_COLUMNS)}) AS (is_own, {', '.join(_RANGE_COLUMNS)})"
    ranges = store(candidates).selectExpr("struct(*) AS trial", stack_expr)
    range_words = union_all(
        materialize_in_passes(partial(_join_range_words, ranges, words), shares)
    )
    return union_all(
        materialize_in_passes(
            lambda is_due: _align_joined_ranges(
                range_words.where(is_due("trial")), search
            ),
            shares,
        )
    )


def _align_joined_ranges(
    range_words: DataFrame, search: PassageSearchConfig
) -> DataFrame:
    grouped = range_words.repartition(
        get_shuffle_partitions(range_words.sparkSession), "trial"
    ).groupBy("trial")
    paired = grouped.agg(
        F.expr("max(if(is_own, words, NULL)) AS words"),
        F.expr("max(if(is_own, NULL, words)) AS source"),
        F.expr("max(if(is_own, NULL, doc_id)) AS source_id"),
    )
    default_columns = "array(origin) AS origins", "binary(NULL) AS cut"
    return _align_candidates(
        paired.selectExpr("trial.*", "words", "source", "source_id", *default_columns),
        search,
    )


def _join_range_words(
    ranges: DataFrame, words: DataFrame, is_due: PassFilter
) -> DataFrame:
    """Join the current pass's ranges to their ``words``, sharding heavily referenced documents to avoid skew."""
    ranges = ranges.where(is_due("number"))
    words = words.where(is_due("number"))
    all_columns = ", ".join(ranges.columns)
    joined = sharded_join(
        ranges,
        words,
        ["number"],
        "inner",
        spread_by=all_columns,
        rows_per_shard=_RANGES_PER_TILE,
    )
    return joined.withColumn("words", _slice_words("origin", "until"))


def _slice_words(start: str, end: str) -> Column:
    return F.expr(
        f"substring(words, 4 * ({start}) + 1, 4 * greatest({end} - ({start}), 0))"
    )


def _explode_pairs(
    rows: DataFrame,
    names: list[str],
    find_pairs: Callable,
    schema: str,
    search: PassageSearchConfig,
) -> DataFrame:
    pairs_per_byte = math.ceil(
        search.core_words / search.seed_words / RUN_DTYPE.itemsize
    )
    return _flat_map_columns(
        rows, names, partial(find_pairs, search=search), schema, weight=pairs_per_byte
    )


def _find_anchored_documents(runs: DataFrame, rarer_endpoints: DataFrame) -> DataFrame:
    """Return the documents containing any of ``rarer_endpoints``, with those ``anchors`` and their pairs' ``keys``."""
    matched = _flat_map_columns(
        runs, ["runs"], passage_search.run_names, "name bigint"
    ).join(rarer_endpoints, "name")
    aggregations = F.collect_list("name").alias("anchors"), F.listagg("keys").alias(
        "keys"
    )
    return runs.join(matched.groupBy("number").agg(*aggregations), "number")


@stores_result
def _holders(
    runs: DataFrame,
    wanted: DataFrame,
    words: DataFrame,
    search: PassageSearchConfig,
    shares: int,
) -> DataFrame:
    """Return the source ranges for the ``wanted`` pairs, each with the round (``turn``) in which it is tried.

    Ranges are deduplicated by pair and content, keeping the first.
    """
    packed_keys = (
        wanted.select("name", "pair")
        .distinct()
        .selectExpr("name", "unhex(lpad(hex(pair), 16, '0')) AS key")
    )
    rarer_endpoints = store(
        packed_keys.groupBy("name").agg(F.listagg("key").alias("keys"))
    )
    deduplicate = partial(
        first_per_group, keys=["pair", "content"], order=", ".join(_RANGE_COLUMNS)
    )

    def find_source_pairs(is_due: PassFilter) -> DataFrame:
        anchored = _find_anchored_documents(
            runs.where(is_due("number")), rarer_endpoints
        ).join(words.where(is_due("number")), "number")
        ranked = anchored.withColumn("rank", F.col("number"))
        input_columns = ["runs", "anchors", "keys", "words", "rank"]
        pairs = _explode_pairs(
            ranked,
            input_columns,
            passage_search.held_pairs,
            f"{_PAIR_SCHEMA}, words binary",
            search,
        )
        return deduplicate(
            pairs.withColumn("content", F.xxhash64("words")).drop("words")
        )

    parts = materialize_in_passes(find_source_pairs, shares)
    if shares > 1:
        parts, unmerged_parts = [store(deduplicate(union_all(parts)))], parts
        release(*unmerged_parts)
    range_key = F.struct(*_RANGE_COLUMNS)
    source_ranges = with_leader(union_all(parts).drop("content"), "pair", range_key)
    hash_bucket = F.pmod(F.xxhash64(*DOCUMENT_KEY, "origin", "until"), "group_size") + 1
    round_number = F.when(range_key == F.col("leader"), 0).otherwise(
        F.floor(F.log(float(_ROUND_GROWTH_FACTOR), hash_bucket)) + 1
    )
    return source_ranges.withColumn("turn", round_number).drop(
        "leader", "group_size", "text_hash"
    )


@stores_result
def _meeting_ranges(
    wanted: DataFrame, holders: DataFrame, words: DataFrame, shares: int
) -> DataFrame:
    """Union the ``wanted`` ranges whose pair occurs in an earlier document with their source ranges from ``holders``.

    Only source ranges have a non-null ``turn``. Both sides get their ``words`` in a single join. A source's signature
    covers all of its words, while a ``wanted`` range's covers only the inner range that a passage must span.
    """
    first_sources = holders.where("turn = 0").selectExpr(
        "pair", "number AS source_number"
    )
    targets = store(
        wanted.join(first_sources, "pair")
        .where(_SOURCE_IS_EARLIER)
        .drop("name", "source_number")
    )
    last_targets = targets.groupBy("pair").agg(F.max("number").alias("last_number"))
    sources = store(
        holders.join(last_targets, "pair")
        .where("number < last_number")
        .drop("last_number")
    )
    all_ranges = targets.unionByName(sources, allowMissingColumns=True)
    inner_words = _slice_words("inner_origin - origin", "inner_until - origin")
    signature_input = F.when(F.col("turn").isNull(), inner_words).otherwise(
        F.col("words")
    )
    range_words = union_all(
        materialize_in_passes(partial(_join_range_words, all_ranges, words), shares)
    )
    return range_words.withColumn(
        "signature", make_arrow_udf(word_signatures, "array<bigint>")(signature_input)
    )


def _trials(
    wanted: DataFrame, holders: DataFrame, search: PassageSearchConfig
) -> DataFrame:
    """Join each ``wanted`` range to the earlier ``holders`` of its pair that pass the length and signature filters.

    Identical ranges within a document are collapsed into one, with all their start positions in ``origins``.
    """
    group_keys = ["pair", "number", "words", "signature", "cut"]
    min_bounds = (
        F.min(name).alias(name)
        for name in ("origin", "until", "inner_origin", "inner_until")
    )
    wanted = wanted.groupBy(group_keys).agg(
        *min_bounds, F.collect_list("origin").alias("origins")
    )
    sources = holders.selectExpr(
        "pair",
        "doc_id AS source_id",
        *(
            f"{name} AS {alias}"
            for name, alias in zip(_RANGE_COLUMNS, _SOURCE_RANGE_COLUMNS)
        ),
        *(
            f"{name} AS source_{name}"
            for name in ("inner_origin", "inner_until", "signature")
        ),
        "words AS source",
    )
    max_edit_rate = f"{search.max_edit_share!r}D"
    min_length = f"greatest(inner_until - inner_origin, {search.min_words})"
    missing_bits = " + ".join(
        f"bit_count(signature[{i}] & ~source_signature[{i}])"
        for i in range(SIGNATURE_WORDS)
    )
    candidate_filter = f"""
        {_SOURCE_IS_EARLIER} AND source_inner_until - source_inner_origin <= ceil((1 + {max_edit_rate}) * (until - origin))
        AND source_until - source_origin >= floor((1 - {max_edit_rate}) * {min_length})
        AND {missing_bits} <= ceil({max_edit_rate} * (until - origin))"""
    candidates = sharded_join(
        wanted, sources, ["pair"], "inner", ", ".join(_RANGE_COLUMNS), _RANGES_PER_TILE
    ).where(candidate_filter)
    # Repartition to avoid skew: the candidates of a few pairs may account for most of the work.
    repartitioned = candidates.repartition(
        get_shuffle_partitions(candidates.sparkSession),
        *_RANGE_COLUMNS,
        *_SOURCE_RANGE_COLUMNS,
    )
    return repartitioned.withColumn(
        "shift", F.expr("source_inner_origin - source_origin - (inner_origin - origin)")
    )


def _align_candidates(candidates: DataFrame, search: PassageSearchConfig) -> DataFrame:
    """Return the passages found in ``candidates``, with positions relative to the start of each document."""
    input_columns = ["words", "source", "shift", "cut"]
    rows = candidates.select(
        "number", "origins", "source_id", "source_origin", *input_columns
    )
    aligned = _flat_map_columns(
        rows, input_columns, partial(align_ranges, search=search), _ALIGNMENT_SCHEMA
    )
    absolute_bounds = {
        f"{prefix}{bound}": F.expr(f"{prefix}{bound} + {prefix}origin")
        for prefix in ("", "source_")
        for bound in _BOUNDARY_COLUMNS
    }
    return (
        aligned.withColumn("origin", F.explode("origins"))
        .withColumns(absolute_bounds)
        .drop("origins", "origin")
    )


def _filter_unresolved_ranges(
    wanted: DataFrame, alignments: DataFrame, search: PassageSearchConfig
) -> DataFrame:
    """Add the new ``alignments`` to the ``cut`` mask and keep the ranges with an unremoved word in either endpoint."""
    overlapping_spans = (
        "filter(spans, span -> span.start < until AND span.end > origin)"
    )
    span_mask = (
        "binary(repeat(char(1), least(span.end, until) - greatest(span.start, origin)))"
    )
    overlay_expr = (
        f"overlay(marks PLACING {span_mask} FROM greatest(span.start - origin, 0) + 1)"
    )
    updated_mask = F.expr(
        f"coalesce(aggregate({overlapping_spans}, cut, (marks, span) -> {overlay_expr}), cut)"
    )
    head_mask = f"substring(cut, 1, inner_origin + {search.seed_words} - origin)"
    tail_mask = f"substring(cut, inner_until - {search.seed_words} - origin + 1)"
    with_spans = wanted.join(_collect_removed_spans(alignments), "number", "left")
    return (
        with_spans.withColumn("cut", updated_mask)
        .where(f"contains(concat({head_mask}, {tail_mask}), X'00')")
        .drop("spans")
    )


def _collect_removed_spans(alignments: DataFrame) -> DataFrame:
    return alignments.groupBy("number").agg(
        F.collect_set(F.struct(*_BOUNDARY_COLUMNS)).alias("spans")
    )


def _collect_best_alignments(alignment_parts: list[DataFrame]) -> DataFrame:
    """Collect each document's ``alignments``, keeping one per range: fewest edits first, then earliest source."""
    best = F.min(F.struct("edits", "source_id", "source_start", "source_end")).alias(
        "best"
    )
    ranges = union_all(alignment_parts).groupBy("number", *_BOUNDARY_COLUMNS).agg(best)
    alignment = F.struct(
        *_BOUNDARY_COLUMNS,
        "best.source_start",
        "best.source_end",
        "best.edits",
        "best.source_id",
    )
    return ranges.groupBy("number").agg(F.collect_list(alignment).alias("alignments"))


def _flat_map_columns(
    rows: DataFrame, names: list[str], func: Callable, schema: str, weight: int = 1
) -> DataFrame:
    """Flat-map each row to zero or more rows, replacing the columns ``names`` with those of ``schema``.

    ``func`` receives batch slices of the input columns. ``weight`` is the cost per element of the first column, so a
    higher weight gives smaller slices. ``func`` returns the index within the slice of each output row's input row,
    followed by the new columns.
    """
    spark_schema = DataType.fromDDL(f"{rows.drop(*names).schema.toDDL()}, {schema}")
    arrow_schema = to_arrow_schema(spark_schema)

    def map_batches(batches: Batches) -> Batches:
        for batch in batches:
            for batch_slice in arrays.iter_batch_slices(
                weight * arrays.value_lengths(batch[names[0]]).astype(np.int64)
            ):
                row_ids, *new_columns = func(
                    *(batch[name][batch_slice] for name in names)
                )
                passthrough = (
                    batch[batch_slice]
                    .drop_columns(names)
                    .take(pa.array(row_ids, pa.int64()))
                )
                yield pa.record_batch(
                    [*passthrough.columns, *new_columns], schema=arrow_schema
                )

    return rows.mapInArrow(map_batches, spark_schema)


def _remove_passages(texts: pa.Array, alignments: pa.Array) -> list[tuple]:
    data, text_starts, text_ends = packed = arrays.pack_texts(texts)
    words = arrays.find_words(packed)
    results = [([], 0, None)] * len(texts)
    for row in np.flatnonzero(words.counts):
        passages = list(
            drop_nested_alignments(
                tuple(alignment.values()) for alignment in alignments[row].as_py()
            )
        )
        starts, ends = arrays.merge_spans(
            *np.array([passage[:2] for passage in passages]).T
        )
        offsets = (
            np.append(words.starts[slice(*words.bounds[row : row + 2])], text_ends[row])
            - text_starts[row]
        )
        cleaned_text = arrays.remove_spans(
            data[text_starts[row] : text_ends[row]].tobytes(),
            offsets[starts],
            offsets[ends],
        )
        results[row] = passages, int((ends - starts).sum()), cleaned_text
    return results
