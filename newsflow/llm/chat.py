r"""Chat formatting: turns with typed content parts become one marked-up text.

A conversation's text is its turns in order, each as

    <|turn|>ROLE<|text|>CONTENT<|end|>

A visitor flattens the parts of a turn into CONTENT: text stays, every other
part becomes a numbered placeholder such as ``<|image:2|>``, whose reference and
token cost are recorded. Control strings inside texts, of this template and of
other common ones, get a backslash after their first character, and one more if
they have some already, so that reading the text back restores them exactly.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterable, Iterator
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_REST = r"\||/?s>|</?SYS>>"
_ESCAPE = re.compile(rf"<(\\*)(?={_REST})|\[(\\*)(?=/?INST\])")
_UNESCAPE = re.compile(rf"<\\(\\*)(?={_REST})|\[\\(\\*)(?=/?INST\])")
_TURN = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>", re.DOTALL)

PART = "struct<type:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>"
TURNS = "conv_id long, turn long, role string, formatted string, learned boolean, " \
        "attachments array<struct<placeholder:string,type:string,ref:string,tokens:long>>, attachment_tokens long"


def escape(text: str) -> str:
    return _ESCAPE.sub(lambda m: m[0] + "\\", text)


def unescape(text: str) -> str:
    return _UNESCAPE.sub(lambda m: m[0][:-1], text)


class PartVisitor:
    """Flattens the parts of one turn; a method per part type.

    Images cost a token per ``patch`` x ``patch`` pixels, audio ``per_second``
    and documents ``per_page`` tokens; what is unknown costs one. Parts of other
    types, and null ones, are kept as text if they have any.
    """

    def __init__(self, patch: int = 28, per_second: float = 25.0, per_page: int = 1500):
        self.patch, self.per_second, self.per_page = patch, per_second, per_page
        self.attachments: list[dict] = []

    def flatten(self, parts: Iterable[dict | None]) -> str:
        """The content of a turn. Neighbouring texts count as one part, as they could form a control string together."""
        content = []
        for is_text, run in groupby((part or {} for part in parts), self._is_text):
            if is_text:
                run = [{"text": "".join([part.get("text") or "" for part in run])}]
            content += map(self.visit, run)
        return "".join(content)

    def _is_text(self, part: dict) -> bool:
        return getattr(self, f"visit_{part.get('type')}", self.visit_text) == self.visit_text

    def visit(self, part: dict | None) -> str:
        part = part or {}
        return getattr(self, f"visit_{part.get('type')}", self.visit_text)(part)

    def visit_text(self, part: dict) -> str:
        return escape(part.get("text") or "")

    def visit_image(self, part: dict) -> str:
        across, down = (math.ceil((part.get(side) or 1) / self.patch) for side in ("width", "height"))
        return self._attach(part, across * down)

    def visit_audio(self, part: dict) -> str:
        return self._attach(part, math.ceil((part.get("seconds") or 0) * self.per_second))

    def visit_document(self, part: dict) -> str:
        return self._attach(part, (part.get("pages") or 0) * self.per_page)

    def _attach(self, part: dict, tokens: int) -> str:
        placeholder = f"<|{part['type']}:{len(self.attachments) + 1}|>"
        self.attachments.append({"placeholder": placeholder, "type": part["type"], "ref": part.get("ref"),
                                 "tokens": max(1, tokens)})
        return placeholder


def _format(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for conv, turn, role, parts in batch[["conv_id", "turn", "role", "parts"]].itertuples(index=False):
            visitor = PartVisitor()
            content = visitor.flatten(parts if parts is not None else [])
            rows.append((conv, turn, role, f"<|turn|>{escape(role or '')}<|text|>{content}<|end|>",
                         role == "assistant", visitor.attachments, sum(a["tokens"] for a in visitor.attachments)))
        out = pd.DataFrame(rows, columns=[c.split()[0] for c in TURNS.split(", ")])
        yield out.astype({"conv_id": "Int64", "turn": "Int64"})


def format_turns(turns: DataFrame) -> DataFrame:
    """Format each turn of conv_id, turn, role and parts (an array of PART).

    ``learned`` marks the turns whose content a model is trained on, the
    assistant's. Placeholders are numbered within a turn. Null roles, texts and
    part lists count as empty.
    """
    return turns.select(F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"), "role",
                        F.col("parts").cast(f"array<{PART}>")).mapInPandas(_format, TURNS)


def text_turns(rows: DataFrame) -> DataFrame:
    """Turns of one text part each, from rows with a text column."""
    part = F.struct(F.lit("text").alias("type"), "text", *[F.lit(None).cast(kind).alias(name) for name, kind in (
        ("ref", "string"), ("width", "int"), ("height", "int"), ("seconds", "double"), ("pages", "int"))])
    return rows.select("conv_id", "turn", "role", F.array(part).alias("parts"))


DIGESTS = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def _digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Read sorted turns back; a conversation may go on in the next batch."""
    current, begun = None, False
    for batch in batches:
        done = []
        for conv, text, learned in batch.itertuples(index=False):
            conv = None if pd.isna(conv) else int(conv)
            if not begun or conv != current[0]:
                if begun:
                    done.append(_closed(current))
                current, begun = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0], True
            current[5] += len(text)
            for role, content in _TURN.findall(text):
                role, content = unescape(role), unescape(content)
                current[1] += 1
                current[2].update(f"{role}\n{content}\n".encode("utf-8", "surrogatepass"))
                if learned:
                    current[3] += len(content)
                    current[4].update(content.encode("utf-8", "surrogatepass"))
        yield _frame(done)
    if begun:
        yield _frame([_closed(current)])


def _closed(c: list) -> tuple:
    return c[0], c[1], c[2].hexdigest(), c[3], c[4].hexdigest(), c[5]


def _frame(rows: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=[c.split()[0] for c in DIGESTS.split(", ")]).astype({"conv_id": "Int64"})


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted turns back and digest each conversation, in order of turn, role and text.

    A conversation's turns stream through one task in order; none is held whole.
    """
    return (formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "formatted")
            .select("conv_id", "formatted", "learned").mapInPandas(_digest, DIGESTS))
