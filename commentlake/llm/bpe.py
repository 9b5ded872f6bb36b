"""Byte-level BPE encoding and decoding, applied row by row without a shuffle."""

import base64
import os
import sys
from dataclasses import dataclass, field
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from commentlake.llm import arrays
from commentlake.llm.frames import make_arrow_udf, with_struct_fields
from commentlake.llm.transducer import (
    END_OF_TEXT,
    END_OF_PIECE,
    MergeTransducer,
    Utf8StreamDecoder,
)
from commentlake.llm.worker_cache import worker_cache

# Pre-tokenizes text into contractions, words, numbers, symbols and whitespace. Merges never cross these boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CONTRACTION = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d")
_OTHER, _LETTER, _NUMBER, _SPACE, _SEPARATOR = range(5)
_IDS_PER_CHUNK = 4096


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary for ``SPLIT_PATTERN``, backed by a rank file with one base64 token and its rank per line."""

    rank_file: bytes = field(repr=False)

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Load a rank file, by default ``$TOKENIZER_DIR/byte_bpe_50k.tiktoken``. Only the driver needs the file."""
        vocabulary = cls(
            Path(
                path or Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
            ).read_bytes()
        )
        if sum(len(token) == 1 for token in vocabulary.ranks()) != 256:
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        return vocabulary

    def ranks(self) -> dict[bytes, int]:
        """Return a mapping from each token to its rank, which is also its token ID."""
        fields = self.rank_file.split()
        return dict(
            zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2]), strict=True)
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token IDs."""
        ids = _build_transducer(self).run(_build_input_symbols(texts))
        ends = np.flatnonzero(ids < 0) - np.arange(len(texts))
        return pa.ListArray.from_arrays(
            np.append(0, ends).astype(np.int32), ids[ids >= 0]
        )

    def decode(self, id_lists: pa.Array) -> list[str]:
        """Decode each list of token IDs to text, feeding it to a streaming UTF-8 decoder in chunks."""
        tokens = _build_token_table(self)
        counts = arrays.value_lengths(id_lists)
        ids = np.minimum(
            id_lists.flatten().fill_null(-1).to_numpy().astype(np.uint64),
            len(tokens) - 1,
        )
        rows, chunk_indices = arrays.expand_groups(-(-counts // _IDS_PER_CHUNK))
        offsets = np.append(
            (np.cumsum(counts) - counts)[rows] + chunk_indices * _IDS_PER_CHUNK,
            len(ids),
        )
        chunks = pc.binary_join(
            pa.ListArray.from_arrays(offsets.astype(np.int32), tokens.take(ids)), b""
        )
        decoders = [Utf8StreamDecoder() for _ in counts]
        parts = [[] for _ in counts]
        for row, chunk in zip(rows.tolist(), chunks.to_pylist()):
            parts[row].append(decoders[row].feed(chunk))
        return [
            "".join(row_parts) + decoder.finish()
            for row_parts, decoder in zip(parts, decoders)
        ]


def encode(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a ``token_ids`` column with the encoding of the full ``text``, without special tokens.

    Null or empty text yields an empty list, and invalid UTF-8 is read as U+FFFD. Runtime is linear in text length,
    even for a single long word. Rows are encoded independently: duplicates are kept and empty input gives empty output.
    """
    return documents.withColumn(
        "token_ids", make_arrow_udf(vocabulary.encode, "array<int>")("text")
    )


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a ``decoded`` column with the text decoded from ``token_ids``.

    A null or empty list yields an empty string. Null IDs, unknown IDs and invalid UTF-8 decode to U+FFFD.
    """
    return encoded_df.withColumn(
        "decoded", make_arrow_udf(vocabulary.decode, "string")("token_ids")
    )


def encode_and_decode(
    documents: DataFrame, vocabulary: Vocabulary, packed: bool = False
) -> DataFrame:
    """Add ``token_ids`` and ``decoded`` in one pass. Chaining the two UDFs would make Spark encode twice.

    If ``packed`` is true, the IDs are one binary value of little-endian 32-bit integers, the training shard format.
    """

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = vocabulary.encode(texts)
        decoded = pa.array(vocabulary.decode(ids), pa.string())
        if packed:
            ids = pa.array(
                [row_ids.values.to_numpy().astype("<u4").tobytes() for row_ids in ids],
                pa.binary(),
            )
        return pa.StructArray.from_arrays([ids, decoded], ["token_ids", "decoded"])

    schema = f"token_ids {'binary' if packed else 'array<int>'}, decoded string"
    return with_struct_fields(documents, make_arrow_udf(round_trip, schema)("text"))


def _build_input_symbols(texts: pa.Array) -> np.ndarray:
    """Build the transducer input: the bytes of ``texts``, flagged at the end of each ``SPLIT_PATTERN`` match.

    Boundaries are derived from the classes of adjacent characters, which is many times faster than running the regex.
    """
    strings = [
        content.decode(errors="replace")
        for content in texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    ]
    joined = "\0".join([*strings, ""])
    separators = np.cumsum([len(text) + 1 for text in strings], dtype=np.int64) - 1
    codes = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    classes = _build_character_classes().take(codes)
    classes[separators] = _SEPARATOR

    # Split off the last whitespace character before non-whitespace. If it is a plain space, it prefixes the next piece.
    next_classes = np.roll(classes, -1)
    is_last_space = (classes == _SPACE) & (next_classes < _SPACE)
    is_piece_end = ((classes != next_classes) | np.roll(is_last_space, -1)) & ~(
        is_last_space & (codes == ord(" "))
    )
    for start in np.flatnonzero(
        (codes == ord("'")) & np.roll(is_piece_end, 1)
    ).tolist():
        if contraction := _CONTRACTION.match(joined, start):
            is_piece_end[start], is_piece_end[contraction.end() - 1] = False, True

    content = np.frombuffer(joined.encode(), np.uint8)
    flags = is_piece_end * np.int16(END_OF_PIECE)
    flags[separators] = END_OF_TEXT
    symbols = np.zeros(len(content), np.int16)
    symbols[np.roll(content, -1) & 0xC0 != 0x80] = flags
    return symbols | content


@cache
def _build_character_classes() -> np.ndarray:
    characters = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    classes = np.full(len(characters), _OTHER, np.uint8)
    for char_class, pattern in (
        (_LETTER, r"\p{L}+"),
        (_NUMBER, r"\p{N}+"),
        (_SPACE, r"\s+"),
    ):
        for match in regex.finditer(pattern, characters):
            classes[match.start() : match.end()] = char_class
    return classes


@worker_cache
def _build_transducer(vocabulary: Vocabulary) -> MergeTransducer:
    return MergeTransducer(vocabulary.ranks())


@worker_cache
def _build_token_table(vocabulary: Vocabulary) -> pa.Array:
    """Build the ID-to-token lookup table. The last entry is the placeholder for unknown IDs."""
    tokens = {rank: token for token, rank in vocabulary.ranks().items()}
    unknown = "\N{REPLACEMENT CHARACTER}".encode()
    return pa.array(
        [tokens.get(rank, unknown) for rank in range(max(tokens) + 2)], pa.binary()
    )
