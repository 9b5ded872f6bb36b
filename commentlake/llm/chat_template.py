"""Chat template that renders conversations to text with a loss mask and parses them back."""

import re
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column

from commentlake.llm.frames import make_arrow_udf

_BEGIN = "<s>"
_END_OF_TURN = "</s>"
_OPEN_ROLE = "<|"
_CLOSE_ROLE = "|>"


@dataclass(frozen=True)
class ChatTemplate:
    """Formats a conversation as ``<s>``, then for each turn ``<|role|>``, a newline, the text, ``</s>`` and a newline.

    Roles and texts are escaped by doubling backslashes and inserting a backslash after the first character of each
    template marker or ``reserved`` string. This prevents content from injecting a turn, and is fully reversible.
    """

    trained_roles: tuple[str, ...] = ("assistant",)
    reserved: tuple[str, ...] = ("[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")

    def __post_init__(self):
        if any(len(token) < 2 or "\\" in token for token in self.reserved):
            raise ValueError(
                "A reserved string needs at least two characters and no backslash"
            )

    def render(self, turns: Column | str) -> Column:
        """Render an array of (``role``, ``text``) turns to a struct of ``formatted`` text and ``loss_spans``.

        Spans are the code point ranges of the texts of ``trained_roles``. Null roles and texts are treated as empty.
        """
        schema = "formatted string, loss_spans array<struct<start: int, end: int>>"
        return make_arrow_udf(self._render_all, schema)(turns)

    def parse(self, formatted: Column | str, loss_spans: Column | str) -> Column:
        """Parse rendered text into a struct of ``turns`` and ``loss_text``, the unescaped text of all loss spans."""
        schema = "turns array<struct<role: string, text: string>>, loss_text string"
        return make_arrow_udf(self._parse_all, schema)(formatted, loss_spans)

    def escape(self, text: str) -> str:
        """Escape the backslashes and special tokens in ``text``."""
        return self._control_starts.sub(r"\g<0>\\", text.replace("\\", "\\\\"))

    @staticmethod
    def unescape(text: str) -> str:
        """Reverse :meth:`escape`."""
        return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)

    @cached_property
    def _control_starts(self) -> re.Pattern:
        special_tokens = (_BEGIN, _END_OF_TURN, _OPEN_ROLE, _CLOSE_ROLE, *self.reserved)
        return re.compile(
            "|".join(
                f"{re.escape(token[0])}(?={re.escape(token[1:])})"
                for token in special_tokens
            )
        )

    def _render_all(self, conversations: pa.Array) -> list[tuple]:
        return [self._render(turns.as_py() or ()) for turns in conversations]

    def _render(self, turns: Iterable[dict]) -> tuple[str, list[tuple[int, int]]]:
        parts, spans, offset = [_BEGIN], [], len(_BEGIN)
        for turn in turns:
            role, text = (self.escape(turn[name] or "") for name in ("role", "text"))
            header = f"{_OPEN_ROLE}{role}{_CLOSE_ROLE}\n"
            if turn["role"] in self.trained_roles:
                spans.append((offset + len(header), offset + len(header) + len(text)))
            parts.append(f"{header}{text}{_END_OF_TURN}\n")
            offset += len(parts[-1])
        return "".join(parts), spans

    def _parse_all(self, texts: pa.Array, masks: pa.Array) -> list[tuple]:
        return [
            self._parse(text or "", spans or ())
            for text, spans in zip(texts.to_pylist(), masks.to_pylist())
        ]

    def _parse(
        self, formatted: str, spans: Iterable[dict]
    ) -> tuple[list[tuple[str, str]], str]:
        turns = formatted.removeprefix(_BEGIN).split(f"{_END_OF_TURN}\n")[:-1]
        fields = (
            turn.removeprefix(_OPEN_ROLE).split(f"{_CLOSE_ROLE}\n", 1) for turn in turns
        )
        loss_text = "".join(
            self.unescape(formatted[span["start"] : span["end"]]) for span in spans
        )
        return [
            (self.unescape(role), self.unescape(text)) for role, text in fields
        ], loss_text
