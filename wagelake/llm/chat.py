"""Chat formatting: records of many layouts become canonical turns and one marked text.

The nested field paths of a record are hashed into a fingerprint of its layout,
which selects a declarative mapping to turns.  The template marks every turn
with control strings; where a text holds such a string itself, a backslash is
put into it, which reading back takes out again.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, combinations
from urllib.parse import quote, unquote

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
#: Control strings of common chat templates, as their first character and the rest.
CONTROL = r"(?=\||/?s>|/?INST\]|</?SYS>>)"
ESCAPE = re.compile(r"([<\[])(\\*)" + CONTROL)
UNESCAPE = re.compile(r"([<\[])\\(\\*)" + CONTROL)
TURN = re.compile(re.escape(START) + r"([^\n]*)\n(.*?)" + re.escape(END) + "\n", re.S)
#: Other names under which the layouts below know the roles.
ROLE_NAMES = {"human": "user", "gpt": "assistant", "bot": "assistant"}


def written(value: object) -> str:
    """The text of a field: a string, or a list of strings and text parts; null is empty.

    Anything else, such as a number or a picture part, raises ValueError.
    """
    if isinstance(value, list):
        return "".join(written(part.get("text", part) if isinstance(part, dict) else part) for part in value)
    if value is not None and not isinstance(value, str):
        raise ValueError(f"no text: {type(value).__name__}")
    return value or ""


@dataclass(frozen=True)
class Layout:
    """Where a record keeps its turns: a list of messages, or one field per turn with its role."""

    name: str
    fields: tuple[tuple[str, str], ...] = ()
    optional: tuple[str, ...] = ()
    messages: str | None = None
    role: str = "role"
    text: str = "content"

    def paths(self) -> Iterator[frozenset[str]]:
        """The sets of field paths that records of this layout can have."""
        if self.messages:
            yield frozenset({self.messages})
            yield frozenset({self.messages, f"{self.messages}[].{self.role}", f"{self.messages}[].{self.text}"})
            return
        needed = {f for f, _ in self.fields} - set(self.optional)
        for some in chain.from_iterable(combinations(self.optional, n) for n in range(len(self.optional) + 1)):
            yield frozenset(needed | set(some))

    def turns(self, record: dict) -> list[tuple[str, str]]:
        """The turns in order; a missing role or text is empty, an absent optional field no turn.

        Raises ValueError where a message is no object or a value no text.
        """
        if self.messages:
            messages = record[self.messages] or []
            if not isinstance(messages, list) or not all(isinstance(m, dict) for m in messages):
                raise ValueError("messages are no list of objects")
            roles = [written(m.get(self.role)) for m in messages]
            return [(ROLE_NAMES.get(role, role), written(m.get(self.text))) for role, m in zip(roles, messages)]
        return [(role, written(record[f])) for f, role in self.fields if f in record and (record[f] or f not in self.optional)]


LAYOUTS = (
    Layout("messages", messages="messages"),
    Layout("conversations", messages="conversations", role="from", text="value"),
    Layout("instruction", (("system", "system"), ("instruction", "user"), ("input", "user"), ("output", "assistant")),
           optional=("system", "input")),
    Layout("prompt", (("system", "system"), ("prompt", "user"), ("completion", "assistant")), optional=("system",)),
    Layout("question", (("question", "user"), ("answer", "assistant"))),
)


def fingerprint(paths: frozenset[str]) -> int:
    return xxhash.xxh64_intdigest("\n".join(sorted(paths)))


BY_FINGERPRINT = {fingerprint(p): layout for layout in LAYOUTS for p in layout.paths()}
KNOWN_PATHS = frozenset(chain.from_iterable(p for layout in LAYOUTS for p in layout.paths()))


def field_paths(value: object, at: str = "") -> Iterator[str]:
    """Paths of all fields, nested ones included; lists count as one field with ``[]``."""
    if isinstance(value, dict):
        for key, inner in value.items():
            path = f"{at}.{key}" if at else key
            yield path
            yield from field_paths(inner, path)
    elif isinstance(value, list):
        for inner in value:
            yield from field_paths(inner, f"{at}[]")


def layout_of(record: object) -> Layout | None:
    """The layout whose fingerprint the record has; fields that no layout knows don't count."""
    return BY_FINGERPRINT.get(fingerprint(frozenset(field_paths(record)) & KNOWN_PATHS))


def escape(text: str) -> str:
    return ESCAPE.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return UNESCAPE.sub(r"\1\2", text)


def render(turns: list[tuple[str, str]]) -> tuple[str, list[int], list[int]]:
    """The marked text, with starts and ends of the assistant's texts in it."""
    parts, at, starts, ends = [], 0, [], []
    for role, text in turns:
        head, body = f"{START}{quote(role, safe=' ')}\n", escape(text)
        if role == "assistant":
            starts.append(at + len(head))
            ends.append(at + len(head) + len(body))
        parts += [head, body, f"{END}\n"]
        at += len(head) + len(body) + len(END) + 1
    return "".join(parts), starts, ends


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The turns that ``render`` marked, exactly as they were."""
    return [(unquote(role), unescape(text)) for role, text in TURN.findall(formatted)]


def _format(record: str | None) -> tuple:
    try:
        parsed = json.loads(record or "null")
    except ValueError:
        parsed = None
    layout = layout_of(parsed)
    try:
        return (layout.name, *render(layout.turns(parsed))) if layout else (None, None, None, None)
    except ValueError:
        return None, None, None, None


def _formatted(records: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([_format(r) for r in records], columns=["layout", "formatted", "loss_starts", "loss_ends"])


def format_chats(records: DataFrame, record: str = "record") -> DataFrame:
    """Add the struct column ``chat`` to records given as JSON text.

    ``chat.layout`` names the layout found, ``chat.formatted`` is the marked
    text, and characters from ``loss_starts`` to ``loss_ends`` are what a model
    learns to write.  All are null for text that is no JSON, of no known layout,
    or with other values than texts, so such records stay and can be counted.
    A text may be a list of text parts, which are joined.  An existing ``chat``
    column is replaced.
    """
    convert = F.pandas_udf(_formatted, "layout string, formatted string, loss_starts array<int>, loss_ends array<int>")
    return records.withColumn("chat", convert(F.col(f"`{record}`")))


def records_from_turns(turns: DataFrame, id: str = "conv_id") -> DataFrame:
    """One ``messages`` record per conversation from rows (id, turn, role, text); repeated rows stay repeated."""
    message = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("content"))
    return turns.groupBy(F.col(f"`{id}`")).agg(F.sort_array(F.collect_list(message)).alias("messages")).select(
        F.col(f"`{id}`"),
        F.to_json(F.struct(F.transform("messages", lambda m: m.dropFields("turn")).alias("messages"))).alias("record"),
    )
