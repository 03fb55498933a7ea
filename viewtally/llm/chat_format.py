"""Chat formatting: conversations in many layouts become training text with a loss mask.

Records arrive as JSON in whatever layout their dataset uses. The set of their
nested field names, hashed, is the fingerprint of a record's schema; each worker
looks up once per fingerprint which declarative mapping fits, and from then on
applies it to all such records. What comes out are turns in one form, which a
template joins into text. Strings that the template uses as marks are escaped
inside texts, so every turn can be read back unchanged.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property
from hashlib import blake2b
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN_SCHEMA = "conv_id long, digest long, record long, layout string, turn long, role string, text string"
CHAT_SCHEMA = "conv_id long, record long, part int, text string, loss array<struct<start: int, end: int>>"


@dataclass(frozen=True)
class Layout:
    """Where the records of a dataset keep their turns.

    Paths name nested fields, with ``[]`` for the items of a list. Either
    ``turns`` gives a role and the paths of its text for each turn, or the items
    of the list at ``items`` are turns with fields ``role`` and ``text``. With
    ``number`` a record is itself one turn, in the place that this field tells.
    """

    name: str
    turns: tuple[tuple[str, tuple[str, ...]], ...] = ()
    items: str = ""
    role: str = "role"
    text: str = "text"
    number: str = ""
    optional: tuple[str, ...] = ()
    roles: dict[str, str] = field(default_factory=dict)

    @cached_property
    def needs(self) -> frozenset[str]:
        """The paths that a record of this layout has."""
        fields = [p for _, paths in self.turns for p in paths] or [self.role, self.text]
        inside = f"{self.items}[]." if self.items else ""
        return frozenset([inside + p for p in fields if p not in self.optional] + [self.number] * bool(self.number))

    def read(self, record: dict) -> Iterator[tuple[int | None, str, str]]:
        """Place, role and text of each turn."""
        if self.turns:
            found = [(role, [t for p in paths if (t := text_at(record, p))]) for role, paths in self.turns
                     if any(p.split(".")[0].removesuffix("[]") in record for p in paths)]
            yield from ((i, role, "\n\n".join(texts)) for i, (role, texts) in enumerate(found))
            return
        for i, item in enumerate(record[self.items] if self.items else [record]):
            role = text_at(item, self.role)
            place = record[self.number] if self.number else i
            yield place if isinstance(place, int) else None, self.roles.get(role, role), text_at(item, self.text)


LAYOUTS = (
    Layout("turn", number="turn"),
    Layout("messages", items="messages", text="content"),
    Layout("message parts", items="messages", text="content[].text"),
    Layout("from and value", items="conversations", role="from", text="value", roles={"human": "user", "gpt": "assistant"}),
    Layout("prompt", turns=(("system", ("system",)), ("user", ("prompt",)), ("assistant", ("completion",))), optional=("system",)),
    Layout("response", turns=(("system", ("system",)), ("user", ("prompt",)), ("assistant", ("response",))), optional=("system",)),
    Layout("instruction", turns=(("system", ("system",)), ("user", ("instruction", "input")), ("assistant", ("output",))),
           optional=("system", "input")),
)


def text_at(value: Any, path: str) -> str:
    """The text at a path; null and missing values are empty, list items are joined."""
    for name in path.split("."):
        if name.endswith("[]"):
            items = value.get(name[:-2]) if isinstance(value, dict) else None
            rest = path.split("[].", 1)[1]
            return "".join(text_at(item, rest) for item in items or [])
        value = value.get(name) if isinstance(value, dict) else None
    return value if isinstance(value, str) else "" if value is None else json.dumps(value, ensure_ascii=False)


def field_paths(value: Any, path: str = "") -> set[str]:
    """Paths of all values in a record that hold no further fields."""
    if isinstance(value, dict) and value:
        return set().union(*(field_paths(v, f"{path}.{k}" if path else k) for k, v in value.items()))
    if isinstance(value, list) and value:
        return set().union(*(field_paths(v, path + "[]") for v in value))
    return {path}


class LayoutFinder:
    """Chooses the layout of a record by the fingerprint of its schema."""

    def __init__(self, layouts: tuple[Layout, ...], remember: int = 100_000) -> None:
        self.layouts, self.remember, self.known = layouts, remember, {}

    def __call__(self, record: Any) -> Layout | None:
        """The layout with most fields among those that the record has all fields of."""
        paths = field_paths(record)
        mark = blake2b("\n".join(sorted(paths)).encode("utf-8", "surrogatepass"), digest_size=16).digest()
        if mark not in self.known:
            if len(self.known) >= self.remember:
                self.known.clear()
            fits = [x for x in self.layouts if x.needs <= paths]
            self.known[mark] = max(fits, key=lambda x: len(x.needs), default=None)
        return self.known[mark]


def canonical_turns(records: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """Turns of all records: ``conv_id, digest, record, layout, turn, role, text``.

    ``records`` has ``conv_id`` and ``record``, a JSON object. A record that
    holds a whole conversation keeps its ``digest`` and gets a number as ``record``,
    so records that share an id stay apart. Both are null for records that are one
    turn of the conversation ``conv_id``; without that id, each is on its own. Null texts and roles are empty. A record that fits no
    layout (or is null or no JSON) is kept as one row, with a null ``layout`` and
    the record as its text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = LayoutFinder(layouts)
        for batch in batches:
            out = []
            for conv_id, digest, number, text in zip(*(c.to_pylist() for c in batch.columns)):
                try:
                    record = json.loads(text or "")
                except ValueError:
                    record = None
                layout = finder(record)
                if layout is None:
                    out.append((conv_id, digest, number, None, None, None, text))
                    continue
                whole = (None, None) if conv_id is not None and layout.number else (digest, number)
                out += [(conv_id, *whole, layout.name, *turn) for turn in layout.read(record)]
            columns = zip(*out) if out else [[]] * 7
            types = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             ["conv_id", "digest", "record", "layout", "turn", "role", "text"])

    return records.select(F.col("conv_id").cast("long"), F.xxhash64("record").alias("digest"), F.monotonically_increasing_id().alias("number"),
                          F.col("record").cast("string")).mapInArrow(run, TURN_SCHEMA)


@dataclass(frozen=True)
class Template:
    """Marks around the turns of each role, and how texts are kept apart from them.

    ``other`` has the marks before the name of any further role, between name and
    text, and after the text. Each mark is a control string, at most with spaces
    around it. Inside texts a backslash follows the first character of every
    control string; where backslashes stand there already, one more does.
    """

    begin: str = "<s>"
    marks: tuple[tuple[str, str, str], ...] = (
        ("system", "[SYSTEM_PROMPT]", "[/SYSTEM_PROMPT]"), ("user", "[INST] ", " [/INST]"), ("assistant", "", "</s>"))
    other: tuple[str, str, str] = ("[ROLE]", "[TEXT]", "[/TEXT]")
    learn: str = "assistant"

    def __post_init__(self) -> None:
        controls = self._controls
        if any(c[0] in other[1:] for c in controls for other in controls) or any("\\" in c for c in controls):
            raise ValueError("no control string may begin inside another, or hold a backslash")

    @cached_property
    def _controls(self) -> list[str]:
        return sorted({m.strip(" ") for m in (self.begin, *(m for _, *pair in self.marks for m in pair), *self.other)} - {""})

    @cached_property
    def _turns(self) -> list[tuple[str, str, str]]:
        """The marks in the order in which reading tries them: those without a first mark come last."""
        return sorted(self.marks, key=lambda m: -len(m[1]))

    @cached_property
    def _turn(self) -> re.Pattern:
        name, middle, end = map(re.escape, self.other)
        known = [f"{re.escape(before)}(.*?){re.escape(after)}" for _, before, after in self._turns]
        return re.compile("|".join([f"{name}(.*?){middle}(.*?){end}", *known]), re.DOTALL)

    def _control(self, backslashes: str) -> str:
        """Pattern for the first character of a control string that has these backslashes behind it."""
        return "|".join(f"{re.escape(c[0])}(?={backslashes}{re.escape(c[1:])})" for c in self._controls)

    @cached_property
    def _plain(self) -> re.Pattern:
        return re.compile(self._control(r"\\*"))

    @cached_property
    def _escaped(self) -> re.Pattern:
        return re.compile(f"({self._control(r'\\+')})" + r"\\")

    def escape(self, text: str) -> str:
        return self._plain.sub(lambda m: m[0] + "\\", text)

    def unescape(self, text: str) -> str:
        return self._escaped.sub(r"\1", text)

    def turn(self, role: str, text: str) -> tuple[str, str, str]:
        """What stands before a turn's text, the escaped text, and what stands after it."""
        for name, before, after in self.marks:
            if name == role:
                return before, self.escape(text), after
        return self.other[0] + self.escape(role) + self.other[1], self.escape(text), self.other[2]

    def read(self, text: str) -> Iterator[tuple[str, str]]:
        """Role and text of every turn in formatted text."""
        for found in self._turn.finditer(text, len(self.begin) if text.startswith(self.begin) else 0):
            if found.lastindex == 2:
                yield self.unescape(found[1]), self.unescape(found[2])
            else:
                yield self._turns[found.lastindex - 3][0], self.unescape(found[found.lastindex])


def format_chats(turns: DataFrame, template: Template = Template(), part_chars: int = 10_000_000) -> DataFrame:
    """Join turns into training text: ``conv_id, record, part, text, loss``.

    ``turns`` as :func:`canonical_turns` returns them; rows without a layout are
    no turns and are left out. A conversation's turns are in the order of
    ``turn``, nulls last; ties go by role and text, and repeated rows are turns of
    their own. ``loss`` has the ranges of characters, end exclusive, that the model
    learns to write: the texts of ``template.learn``. A conversation that passes
    ``part_chars`` goes on in a further part after the turn, so a task holds one
    part at a time. The parts of a conversation follow each other in the result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, part, pieces, size, loss = None, 0, [], 0, []

        def done(rows: list) -> list:
            return rows if key is None else [*rows, (*key, part, "".join(pieces), loss)]

        def batch_of(rows: list) -> pa.RecordBatch:
            types = [pa.int64(), pa.int64(), pa.int32(), pa.string(), pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                              ["conv_id", "record", "part", "text", "loss"])

        for batch in batches:
            rows = []
            for conv_id, record, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if (conv_id, record) != key:
                    rows = done(rows)
                    key, part, pieces, size, loss = (conv_id, record), 0, [template.begin], len(template.begin), []
                elif size >= part_chars:
                    rows = done(rows)
                    part, pieces, size, loss = part + 1, [], 0, []
                before, text, after = template.turn(role or "", text or "")
                if role == template.learn:
                    loss.append({"start": size + len(before), "end": size + len(before) + len(text)})
                pieces += [before, text, after]
                size += len(before) + len(text) + len(after)
            if rows:
                yield batch_of(rows)
        if key is not None:
            yield batch_of(done([]))

    # Not dealt by number: a lost task that runs again may number its records differently.
    sort = ["conv_id", "digest", "record", F.col("turn").asc_nulls_last(), "role", "text"]
    return turns.where("layout is not null").repartition("conv_id", "digest").sortWithinPartitions(*sort).select(
        "conv_id", "record", "role", "text").mapInArrow(run, CHAT_SCHEMA)
