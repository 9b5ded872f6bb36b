"""Assigns node IDs in the trie of a word list that is too large for a single machine.

The sorted words are range-partitioned by boundary strings (``fences``). A prefix shared by two partitions is also a
prefix of the boundary between them, so the small trie of the boundaries provides the IDs of all shared nodes. Every
other node gets its ID from the only task that contains it. IDs never collide: two prefixes share one only if equal.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commentlake.llm import arrays
from commentlake.llm.frames import bounded_sample, make_arrow_udf
from commentlake.session import get_shuffle_partitions

ROOT = 0

_SAMPLED_WORDS_PER_RANGE = 32
# Any string can be a partition boundary, so sampled words are truncated to limit the data collected to the driver.
_MAX_BOUNDARY_LENGTH = 256
_RANGE_BITS = 40


def with_trie_path(words_df: DataFrame, word_col: Column, name: str) -> DataFrame:
    """Add an array column ``name`` with the trie node ID of each prefix of ``word_col``, starting at the empty prefix.

    A path may be truncated after the last node it shares with another word. Words must be distinct and non-null.
    ``words_df`` is read several times and should be materialized.
    """
    num_partitions = get_shuffle_partitions(words_df.sparkSession)
    prefixes_df = words_df.select(
        F.substring(word_col, 1, _MAX_BOUNDARY_LENGTH).alias("opening")
    )
    sample = bounded_sample(
        prefixes_df, num_partitions * _SAMPLED_WORDS_PER_RANGE, "opening"
    ).toArrow()["opening"]
    fences = sorted({"", *sample.to_pylist()})[::_SAMPLED_WORDS_PER_RANGE][
        :num_partitions
    ]
    fence_paths = np.split(
        _find_first_occurrences(fences)[0] + 1,
        np.cumsum([len(fence) for fence in fences]),
    )

    def get_partition_ids(words: pa.Array) -> np.ndarray:
        return (
            np.searchsorted(
                np.array(fences, object), words.to_numpy(zero_copy_only=False), "right"
            )
            - 1
        )

    keyed_df = words_df.withColumns(
        {
            "_spelling": word_col,
            "_range": make_arrow_udf(get_partition_ids, "int")(word_col),
        }
    )
    sorted_df = keyed_df.repartitionById(num_partitions, "_range").sortWithinPartitions(
        "_spelling"
    )
    assign_ids = partial(_assign_node_ids, [*fences, ""], fence_paths, name)
    return sorted_df.mapInArrow(
        assign_ids, f"{words_df.schema.toDDL()}, {name} array<bigint>"
    )


def _assign_node_ids(
    fences: Sequence[str],
    fence_paths: Sequence[np.ndarray],
    name: str,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Add trie paths to one sorted partition. A new node's ID comes from its character's offset in the partition."""
    chunks = (
        batch[rows]
        for batch in batches
        for rows in arrays.iter_batch_slices(arrays.value_lengths(batch["_spelling"]))
    )
    for chunk_index, chunk in enumerate(chunks):
        if chunk_index == 0:
            partition_id = chunk["_range"][0].as_py()
            prev_word = fences[partition_id]
            prev_path = fence_paths[partition_id]
            next_id = (partition_id + 1) << _RANGE_BITS
        words = [prev_word, *chunk["_spelling"].to_pylist(), fences[partition_id + 1]]
        first_indices, starts, lcp_lengths = _find_first_occurrences(words)
        candidate_ids = np.append(
            prev_path, next_id + np.arange(len(first_indices) - len(prev_word))
        )
        candidate_ids[first_indices[starts[-1] :]] = fence_paths[partition_id + 1]
        node_ids = np.append(candidate_ids[first_indices], ROOT)

        # The successor of the chunk's last word is not known yet, so that word keeps its full path.
        lcp_lengths[-1] = len(words[-2])
        path_lengths = np.maximum(lcp_lengths[1:-1], lcp_lengths[2:]) + 1
        rows, depths = arrays.expand_groups(path_lengths)
        paths = node_ids[np.where(depths > 0, starts[rows + 1] + depths - 1, -1)]
        offsets = np.append(0, np.cumsum(path_lengths)).astype(np.int32)
        yield chunk.drop_columns(["_spelling", "_range"]).append_column(
            name, pa.ListArray.from_arrays(offsets, paths)
        )
        prev_word = words[-2]
        prev_path = node_ids[starts[-2] : starts[-1]]
        next_id = next_id + starts[-1] - starts[1]


def _find_first_occurrences(
    words: Sequence[str],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Map each character of the concatenated sorted ``words`` to the index of the first one with the same trie node.

    Also return each word's start offset and the length of its longest common prefix (LCP) with the previous word.
    """
    lengths = np.array([len(word) for word in words])
    code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
    rows, depths = arrays.expand_groups(lengths)
    positions = np.arange(len(code_points))
    prev_lengths = np.append(0, lengths[:-1])[rows]
    is_mismatch = (depths >= prev_lengths) | (
        code_points != code_points[positions - prev_lengths]
    )
    lcp_lengths = lengths.copy()
    np.minimum.at(lcp_lengths, rows[is_mismatch], depths[is_mismatch])

    depth_order = np.argsort(depths, kind="stable")
    is_new_node = (depths >= lcp_lengths[rows])[depth_order]
    first_indices = np.empty_like(positions)
    first_indices[depth_order] = depth_order[
        np.maximum.accumulate(np.where(is_new_node, positions, 0))
    ]
    return first_indices, np.cumsum(lengths) - lengths, lcp_lengths
