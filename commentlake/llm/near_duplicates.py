"""Groups near copies of documents by circulant MinHash, banding and exact Jaccard similarity.

Documents that share a band's bucket are candidates, but the pairs of a bucket are never listed:

1. Documents with equal shingle sets are reduced to one.
2. Each document is compared with one other, the first of its fullest bucket. That joins a group of close copies with
   one comparison each, however large it is.
3. A bucket whose members are now connected can add nothing. In the others, the *strays* outside the bucket's main
   component are compared with all its members, in tiles of bounded size that return only a spanning forest.

The components are thus those that comparing every candidate pair would give.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from commentlake.llm import arrays
from commentlake.llm.components import connected_components, local_connected_components
from commentlake.llm.frames import (
    DOCUMENT_KEY,
    store,
    stores_result,
    make_arrow_udf,
    unwrap_documents,
    with_leader,
    wrap_documents,
)
from commentlake.llm.worker_cache import worker_cache

# A block of a tile holds about this many shingles, a document counting for at least _LEAST_WEIGHT of them.
BLOCK_SHINGLES = 400_000

_MIN_WEIGHT = 1_500
_UNIVERSE_BITS = 21
_ROW_BATCH_SIZE = 2048


@dataclass(frozen=True)
class CirculantMinHash:
    """Signatures of ``bands * rows`` coordinates from two permutations (Li and Li, C-MinHash, 2022).

    The first permutation shuffles the universe of shingles. Coordinate ``k`` is the least value that the second one,
    shifted circularly by ``k``, gives to any of them. Two sets of similarity ``s`` share no band with probability
    ``(1 - s**rows) ** bands``: by default 6e-5 at 0.8, 3e-7 at 0.85 and 3e-11 at 0.9.
    """

    shingle_words: int = 5
    bands: int = 32
    rows: int = 6
    seed: int = 0

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """The signature of a non-empty set of shingle hashes."""
        initial, shifts = _build_permutations(self.bands * self.rows, self.seed)
        places = initial[shingles >> np.uint64(64 - _UNIVERSE_BITS)]
        parts = range(0, len(places), _ROW_BATCH_SIZE)
        return np.minimum.reduce(
            [
                shifts[places[first : first + _ROW_BATCH_SIZE]].min(axis=0)
                for first in parts
            ]
        )

    def sketch(self, texts: pa.Array) -> list[tuple]:
        """For each text, the size of its shingle set, a digest of that set, and its bucket in each band."""
        salts = arrays.random_bits(self.bands * self.rows, self.seed)
        sketches = []
        for shingles in arrays.shingle_sets(texts, self.shingle_words):
            coordinates = (
                arrays.mix64(self.signature(shingles) + salts)
                if len(shingles)
                else salts[:0]
            )
            buckets = coordinates.reshape(-1, self.rows).sum(axis=1).view(np.int64)
            sketches.append((len(shingles), xxhash.xxh3_128_digest(shingles), buckets))
        return sketches

    def shingles(self, texts: pa.Array) -> list[np.ndarray]:
        """For each text, its shingle set."""
        return [
            shingles.view(np.int64)
            for shingles in arrays.shingle_sets(texts, self.shingle_words)
        ]


def group_near_duplicates(
    documents: DataFrame,
    min_percent: int = 80,
    minhash: CirculantMinHash = CirculantMinHash(),
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``min_percent``, and group them.

    Adds ``n_shingles``, ``component_id``, the least ``doc_id`` that links lead to, and ``kept``, which is true for the
    document of that id. Shingles ignore the case of A to Z, and a text with too few words is one shingle. Each link is
    confirmed on the whole sets. A text that is null or has no words is linked with nothing. Rows that share an id are
    one node of the graph. A row without an id takes no part: it is kept and has no component. A text of any length
    counts whole. Columns of the three new names are replaced, and an empty table gives an empty table.
    """
    rows = wrap_documents(documents)
    groups = _groups(rows.drop("document"), min_percent, minhash).toDF(
        "id", "hash", "n_shingles", "component_id"
    )
    rows = rows.join(
        groups,
        F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash")),
        "left",
    )
    kept = F.col("doc_id").eqNullSafe(F.col("component_id"))
    return unwrap_documents(
        rows,
        {
            "n_shingles": F.col("n_shingles"),
            "component_id": F.col("component_id"),
            "kept": kept,
        },
    )


def drop_near_duplicates(
    documents: DataFrame,
    min_percent: int = 80,
    minhash: CirculantMinHash = CirculantMinHash(),
) -> DataFrame:
    """One row of each group of :func:`group_near_duplicates`, unchanged: that with the least id.

    Of rows that agree in id and text, one stays.
    """
    rows = wrap_documents(documents)
    dropped = _groups(rows.drop("document"), min_percent, minhash).filter(
        "doc_id != component_id"
    )
    repeats = Window.partitionBy(*DOCUMENT_KEY, F.xxhash64("text")).orderBy(
        F.xxhash64(F.to_json("document"))
    )
    numbered = rows.join(dropped, DOCUMENT_KEY, "left_anti").withColumn(
        "repeat", F.row_number().over(repeats)
    )
    return unwrap_documents(numbered.filter("repeat = 1"), {})


@stores_result
def _groups(texts: DataFrame, min_percent: int, minhash: CirculantMinHash) -> DataFrame:
    sketch = make_arrow_udf(
        minhash.sketch, "n_shingles bigint, digest binary, buckets array<bigint>"
    )
    sketched = texts.select(*DOCUMENT_KEY, sketch("text").alias("sketch"))
    sketches = store(sketched.select(*DOCUMENT_KEY, "sketch.*").distinct())
    copies = store(
        with_leader(
            sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL"), "digest", "doc_id"
        )
    )

    banded = copies.filter("doc_id = leader").select(
        "doc_id", F.explode("buckets").alias("bucket")
    )
    members = store(with_leader(banded, "bucket", "doc_id").filter("group_size > 1"))
    candidates = texts.join(
        members.select("doc_id").distinct(), "doc_id", "left_semi"
    ).distinct()
    shingles = make_arrow_udf(minhash.shingles, "array<bigint>")("text")
    sets = store(
        candidates.select(
            "doc_id", shingles.alias("shingles"), F.size(shingles).alias("n_shingles")
        )
    )

    links = _find_similarity_edges(members, sets, min_percent).union(
        copies.filter("doc_id != leader").select("doc_id", "leader")
    )
    components = connected_components(links).withColumnRenamed("node", "doc_id")
    grouped = sketches.join(components, "doc_id", "left")
    return grouped.select(
        *DOCUMENT_KEY,
        "n_shingles",
        F.coalesce("component", "doc_id").alias("component_id"),
    )


def _find_similarity_edges(
    members: DataFrame, sets: DataFrame, min_percent: int
) -> DataFrame:
    """Links that connect exactly those ``members`` of buckets that confirmed candidate pairs connect."""
    hub = F.min_by("leader", F.struct(-F.col("group_size"), "leader"))
    spokes = store(
        members.filter("doc_id != leader").groupBy("doc_id").agg(hub.alias("hub"))
    )
    confirmed = store(_verify_hub_candidates(spokes, sets, min_percent))

    placed = _assign_blocks(
        sets, connected_components(confirmed), connected_components(spokes)
    )
    tiles = _assign_tiles(
        members.select("doc_id", "bucket").join(placed, "doc_id")
    ).join(sets, "doc_id")
    forests = (
        tiles.select("tile", "doc_id", "shingles")
        .groupBy("tile")
        .applyInArrow(
            lambda tile: _spanning_forest(tile, min_percent),
            "doc_id bigint, hub bigint",
        )
    )
    return confirmed.union(store(forests))


def _verify_hub_candidates(
    spokes: DataFrame, sets: DataFrame, min_percent: int
) -> DataFrame:
    """The ``spokes`` that are similar to their hub. Adaptive execution splits those of a large hub over tasks."""
    paired = spokes.join(sets, "doc_id").join(
        sets.toDF("hub", "hub_shingles", "hub_size"), "hub"
    )
    common = F.size(F.array_intersect("shingles", "hub_shingles")).cast("bigint")
    is_similar = _is_similar(
        common, F.col("n_shingles").cast("bigint") + F.col("hub_size"), min_percent
    )
    return paired.filter(is_similar).select("doc_id", "hub")


def _assign_blocks(
    sets: DataFrame, components: DataFrame, neighbourhoods: DataFrame
) -> DataFrame:
    """Each candidate's ``component`` so far, that component's weight, and a ``block`` of bounded weight.

    A large component has blocks of its own. Small ones share those of their neighbourhood, the documents that
    unconfirmed spokes tie together, so that few tiles are needed.
    """
    documents = sets.groupBy("doc_id").agg(
        F.sum(F.greatest("n_shingles", F.lit(_MIN_WEIGHT))).alias("weight")
    )
    for name, labels in (("component", components), ("neighbourhood", neighbourhoods)):
        documents = documents.join(labels.toDF("doc_id", name), "doc_id", "left")
        documents = documents.withColumn(name, F.coalesce(name, "doc_id"))

    def with_total_weight(rows: DataFrame, key: str) -> DataFrame:
        rows = store(rows)
        return rows.join(
            store(rows.groupBy(key).agg(F.sum("weight").alias(f"{key}_weight"))), key
        )

    own_blocks = F.when(F.col("component_weight") > BLOCK_SHINGLES, F.col("component"))
    documents = with_total_weight(documents, "component").withColumn(
        "home", F.xxhash64("neighbourhood", own_blocks)
    )
    part = F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("home_weight") / BLOCK_SHINGLES))
    block = F.xxhash64("home", part).alias("block")
    return with_total_weight(documents, "home").select(
        "doc_id", "component", "component_weight", block
    )


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Which documents meet in which ``tile``, a pair of blocks: a stray meets all members of its bucket."""
    main = F.struct(-F.col("component_weight"), "component")
    marked = with_leader(store(members), "bucket", main)
    stray = F.when(F.col("component") != F.col("leader.component"), F.col("doc_id"))
    lists = F.collect_list("doc_id").alias("everyone"), F.collect_list(stray).alias(
        "strays"
    )
    present = store(marked.groupBy("bucket", "block").agg(*lists))
    strays = present.filter(F.size("strays") > 0).select(
        "bucket", F.col("block").alias("stray_block"), "strays"
    )
    meetings = strays.join(present.drop("strays"), "bucket")
    tile = F.xxhash64(
        F.least("block", "stray_block"), F.greatest("block", "stray_block")
    )
    guests = F.array_distinct(F.flatten(F.collect_set(F.concat("strays", "everyone"))))
    return meetings.groupBy(tile.alias("tile")).agg(F.explode(guests).alias("doc_id"))


def _spanning_forest(tile: pa.Table, min_percent: int) -> pa.Table:
    """Links that connect the similar sets of a tile. Intersections are products of the incidence matrix."""
    ids = tile["doc_id"].to_numpy()
    sets = tile["shingles"].combine_chunks()
    sizes = sets.value_lengths().to_numpy().astype(np.int64)
    shingles = sets.flatten().to_numpy()
    order = np.argsort(shingles)
    is_new = arrays.is_run_start(shingles[order])
    is_shared = ~(is_new & np.roll(is_new, -1))
    holders = np.repeat(np.arange(len(ids)), sizes)[order[is_shared]]
    columns = np.cumsum(is_new[is_shared]) - 1

    common = np.zeros((len(ids), len(ids)), np.int64)
    cuts = np.flatnonzero(arrays.is_run_start(columns // _ROW_BATCH_SIZE))[1:]
    for some_holders, some_columns in zip(
        np.split(holders, cuts), np.split(columns, cuts)
    ):
        incidence = np.zeros((len(ids), _ROW_BATCH_SIZE), np.float32)
        incidence[some_holders, some_columns % _ROW_BATCH_SIZE] = 1
        common += (incidence @ incidence.T).astype(np.int64)
    hubs = ids[
        local_connected_components(
            len(ids),
            *np.nonzero(_is_similar(common, sizes + sizes[:, None], min_percent)),
        )
    ]
    return pa.table({"doc_id": ids[ids != hubs], "hub": hubs[ids != hubs]})


def _is_similar(common, summed_sizes, min_percent: int):
    """``100 * common >= min_percent * union`` in integers, for columns or arrays."""
    return (100 + min_percent) * common >= min_percent * summed_sizes


@worker_cache
def _build_permutations(coordinates: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """The initial permutation, and a view whose row ``i`` has the second one's value at ``i`` under each shift."""
    permutation = partial(arrays.random_bits, 1 << _UNIVERSE_BITS)
    initial, second = (
        np.argsort(permutation(2 * seed + which)).astype(np.uint32) for which in (1, 2)
    )
    return initial, sliding_window_view(
        np.concatenate([second, second[: coordinates - 1]]), coordinates
    )
