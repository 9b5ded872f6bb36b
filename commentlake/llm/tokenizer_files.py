"""Reads the vocabulary of a byte-level BPE tokenizer from the JSON format of the ``tokenizers`` library."""

import base64
import json
import os
from pathlib import Path

from commentlake.llm.bpe import Vocabulary


def load_tokenizer_file(path: str | None = None) -> Vocabulary:
    """Load the vocabulary from ``path`` (default: ``$TOKENIZER_DIR/byte_bpe_50k.json``), excluding special tokens.

    The result encodes text exactly as the library does, several times faster. Raises ``ValueError`` for tokenizers
    where the output would differ: those with a normaliser, a different pre-tokenizer, or token ids not in merge order.
    """
    config = json.loads(
        Path(
            path or Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
        ).read_bytes()
    )
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    uses_default_regex = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    if (
        model["type"] != "BPE"
        or config["normalizer"]
        or not uses_default_regex
        or pre_tokenizer["add_prefix_space"]
    ):
        raise ValueError("Only a plain byte-level BPE tokenizer can be read")
    merge_ids = [
        model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
    ]
    if merge_ids != sorted(set(merge_ids)):
        raise ValueError("The tokenizer's ids are not in the order of its merges")

    char_to_byte = _byte_alphabet()
    special_tokens = {token["content"] for token in config["added_tokens"]}
    ranks = {
        bytes(map(char_to_byte.get, token)): rank
        for token, rank in model["vocab"].items()
        if token not in special_tokens
    }
    return Vocabulary(
        b"".join(
            b"%s %d\n" % (base64.b64encode(token), rank)
            for token, rank in ranks.items()
        )
    )


def _byte_alphabet() -> dict[str, int]:
    """Map token characters to bytes. Printable non-space bytes map to themselves; the rest are numbered from U+0100."""
    remapped_bytes = [
        byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
    ]
    printable = {chr(byte): byte for byte in range(256) if byte not in remapped_bytes}
    return printable | {
        chr(0x100 + index): byte for index, byte in enumerate(remapped_bytes)
    }
