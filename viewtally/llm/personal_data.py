"""Personal data in text: strict patterns, and looser spans that boosted trees accept.

Strict patterns always count. Beside them, high-recall generators propose spans
in other spellings (no leading plus, unusual separators, "at" for @). Boosted
trees judge these by format and context. They learn from strict finds rewritten
in such spellings, against proposals in the same texts that are none; a cut per
kind, calibrated on rows kept out of the fit, selects what is added.
"""

from __future__ import annotations

import re
from bisect import bisect
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.llm.boosting import BoostedTrees
from viewtally.plans.store import cut
from viewtally.sources.tables import table_path

KINDS = ("email", "ip", "card", "phone")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# A match may only start where a run of digits starts; elsewhere it would have started earlier.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Proposals: spelt-out addresses, and runs of digit groups with separators.
LOOSE_EMAIL = re.compile(r"(?<![\w.+-])[\w.+-]{1,64}(?: ?[(\[]at[)\]] ?| at )[\w-]{1,63}(?:(?: ?[(\[]dot[)\]] ?| dot |\.)[\w-]{1,63})+")
LOOSE_IP = re.compile(r"(?<![0-9])(?=([0-9]{1,3}(?:(?: ?[(\[{](?:dot|\.)[)\]}] ?| dot | ?\. ?|[-_,])[0-9]{1,3}){3})(?![0-9]))")
GROUP = re.compile("[0-9]+")
BETWEEN = re.compile("[ ()./_-]{1,2}")


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number fits."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def digits_of(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def strict_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of all strict finds, leftmost and without overlaps per kind."""
    found, last, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in LOCAL:
            start -= 1
        match = DOMAIN.match(text, at + 1) if start < at else None
        if match:
            last = match.end()
            found.append((start, 0, last))
        at = text.find("@", max(at + 1, last))
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 14:
            digits = digits_of(m[0])
            if 14 <= len(digits) <= 19 and luhn(digits):
                found.append((m.start(), 2, m.end()))
    for m in PHONE.finditer(text):
        if 10 <= len(digits_of(m[0])) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def clear_of(taken: list[tuple[int, int, int]], spans: list[tuple[int, int]]) -> list[bool]:
    """Whether each of ``spans``, sorted by end, overlaps none of ``taken``, sorted by start."""
    clear, i, reach = [], 0, 0
    for start, end in spans:
        while i < len(taken) and taken[i][0] < end:
            reach = max(reach, taken[i][2])
            i += 1
        clear.append(reach <= start)
    return clear


def proposals(text: str, taken: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Looser spans of every kind they may be, outside strict finds. Spans may overlap.

    A number may be any run of neighbouring digit groups, so that it is found
    beside other numbers too.
    """
    emails = [m.span() for m in LOOSE_EMAIL.finditer(text)] if " at" in text or "(at" in text or "[at" in text else []
    ips = [m.span(1) for m in LOOSE_IP.finditer(text) if all(int(g) <= 255 for g in GROUP.findall(m[1]))]
    found = [(start, kind, end) for kind, spans in enumerate((emails, ips))
             for (start, end), clear in zip(spans, clear_of(taken, spans)) if clear]
    groups = [m.span() for m in GROUP.finditer(text)]
    run: list[tuple[int, int]] = []  # the groups that a number ending here may have
    for (start, end), clear in zip(groups, clear_of(taken, groups)):
        if not clear:
            run = []
            continue
        if run and not BETWEEN.fullmatch(text, run[-1][1], start):
            run = []
        run.append((start, end))
        n = 0
        for i in range(len(run) - 1, -1, -1):
            first = run[i][0]
            n += run[i][1] - first
            if n > 19:
                run = run[i + 1 :]
                break
            if n >= 10:
                # An opening bracket belongs to the number that closes it.
                opened = first > 0 and text[first - 1] == "(" and ")" in text[first:end]
                found += [(first - opened, kind, end) for kind, ok in ((2, n >= 14), (3, n <= 15)) if ok]
    return found


def describe(text: str, start: int, kind: int, end: int) -> list[float]:
    """Format and context of a proposed span."""
    span, digits = text[start:end], digits_of(text[start:end])
    groups = [len(g) for g in re.findall("[0-9]+", span)]
    before, after = text[max(0, start - 1) : start], text[end : end + 1]
    near = [any("0" <= c <= "9" for c in part) for part in (text[max(0, start - 2) : start], text[end : end + 2])]
    cue = text[max(0, start - 24) : start].lower()
    return [kind, len(span), len(digits), len(groups), max(groups, default=0), min(groups, default=0),
            sum(not c.isalnum() for c in span), "(" in span, span.count(".") + span.count("/") + span.count("_"),
            luhn(digits) if digits else 0, before.isalnum() or before in "=_\"#", after.isalnum() or after in "=_\"#",
            any(w in cue for w in ("tel", "phone", "call", "mobile", "fax")), any(w in cue for w in ("card", "visa", "credit")),
            any(w in cue for w in ("mail", "contact", "write")), *near, *(groups[:1] or [0]), *(groups[-1:] or [0]),
            len({c for c in span if not c.isalnum()})]


def respell(span: str, kind: int, way: int) -> str | None:
    """A strict find in another common spelling, as an example of what to accept."""
    if kind == 0:
        at, dot = ((" at ", " dot "), ("(at)", "."), (" [at] ", " [dot] "))[way % 3]
        name, _, domain = span.partition("@")
        return name + at + domain.replace(".", dot)
    if kind == 1:
        return span.replace(".", ("[.]", " dot ", "(dot)", " . ", "-")[way % 5])
    digits = digits_of(span)
    if kind == 2:
        return ("." if way % 2 else "/").join(re.findall("[0-9]{1,4}", digits))
    if kind == 3 and len(digits) >= 10:
        a, b, c = digits[-10:-7], digits[-7:-4], digits[-4:]
        return (f"({a}) {b}-{c}", f"{a}-{b}-{c}", f"{a}.{b}.{c}")[way % 3]
    return None


def examples(text: str, turn: int = 0) -> Iterator[tuple[list[float], int]]:
    """Described proposals: those in ``text`` as 0, its strict finds in other spellings as 1.

    What overlaps a respelt find without being it is 0 as well.
    """
    strict = strict_spans(text)
    for s in proposals(text, strict):
        yield describe(text, *s), 0
    for start, kind, end in strict:
        new = respell(text[start:end], kind, turn + start)
        if new:
            before = text[max(0, start - 90) : start]
            own = (len(before), kind, len(before) + len(new))
            near = before + new + text[end : end + 90]
            for s in proposals(near, strict_spans(near)):
                if s[0] < own[2] and own[0] < s[2]:
                    yield describe(near, *s), int(s == own)


class SpanModel:
    """Boosted trees over proposals, with the lowest accepted probability of each kind."""

    def __init__(self, trees: BoostedTrees | None, cuts: dict[int, float]) -> None:
        self.trees, self.cuts = trees, cuts

    def accept(self, texts: list[str], spans: list[list[tuple[int, int, int]]]) -> list[list[tuple[int, int, int]]]:
        """The proposals of each text that pass, the likeliest first where they overlap."""
        passed: list[list[tuple[float, tuple[int, int, int]]]] = [[] for _ in texts]
        flat = [(n, s) for n, own in enumerate(spans) for s in own] if self.trees else []
        for at in range(0, len(flat), 20_000):
            part = flat[at : at + 20_000]
            p = self.trees.predict(np.array([describe(texts[n], *s) for n, s in part], float))
            for (n, s), q in zip(part, p.tolist()):
                if q >= self.cuts.get(s[1], 2):
                    passed[n].append((-q, s))
        chosen = []
        for own in passed:
            kept: list[tuple[int, int, int]] = []
            for _, s in sorted(own):
                at = bisect(kept, s)
                if (at == 0 or kept[at - 1][2] <= s[0]) and (at == len(kept) or s[2] <= kept[at][0]):
                    kept.insert(at, s)
            chosen.append(kept)
        return chosen


def fit_spans(docs: DataFrame, documents: int = 4000, rows: int = 40_000, precision: float = 0.99) -> SpanModel:
    """Fit on the proposals of at most ``documents`` different texts, chosen by hash.

    A fifth of them is drawn for each kind from all texts with strict finds of it,
    and a fifth from those without any, so that rare kinds are learnt too. At most
    ``rows`` proposals count, with equal room for each kind and class.
    Without examples of both classes nothing is added to the strict finds.
    """

    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = [(mark, kind) for mark, text in zip(*(c.to_pylist() for c in batch.columns))
                     for kind in {s[1] for s in strict_spans(text)} or {len(KINDS)}]
            yield pa.RecordBatch.from_arrays(
                [pa.array([p[0] for p in pairs], pa.int64()), pa.array([p[1] for p in pairs], pa.int32())], ["mark", "kind"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [e for mark, text in zip(*(c.to_pylist() for c in batch.columns)) for e in examples(text, mark)]
            x, y = [e[0] for e in found], [e[1] for e in found]
            yield pa.RecordBatch.from_arrays([pa.array([[float(v) for v in r] for r in x], pa.list_(pa.float64())),
                                              pa.array(y, pa.int32())], ["x", "y"])

    texts = docs.where("text is not null").select(F.xxhash64("text").alias("mark"), F.col("text").cast("string"))
    kinds = cut(texts.mapInArrow(held, "mark long, kind int").distinct(), "kinds-held")
    drawn = [kinds.where(F.col("kind") == k).select(F.col("mark").alias("picked")).orderBy("picked").limit(documents // 5)
             for k in range(len(KINDS) + 1)]
    picked = reduce(DataFrame.unionByName, drawn).distinct()
    sample = texts.join(F.broadcast(picked), F.col("mark") == F.col("picked"), "left_semi").dropDuplicates(["mark"])
    proposed = cut(sample.mapInArrow(run, "x array<double>, y int"), "examples")
    found = reduce(DataFrame.unionByName, [
        proposed.where((F.col("x")[0] == k) & (F.col("y") == label)).orderBy(F.xxhash64("x"), "x").limit(rows // 8)
        for k in range(len(KINDS)) for label in (0, 1)]).toArrow()
    y = found["y"].to_numpy().astype(float)
    if len(set(y.tolist())) < 2:
        return SpanModel(None, {})
    x = np.array(found["x"].to_pylist())
    order = np.lexsort((y, *x.T))  # the same whatever order the rows came in
    x, y = x[order], y[order]
    kept = np.zeros(len(y), bool)
    for kind in range(len(KINDS)):
        for label in (0, 1):
            kept[np.flatnonzero((x[:, 0] == kind) & (y == label))[1::4]] = True
    trees = BoostedTrees().fit(x[~kept], y[~kept])
    p, cuts = trees.predict(x[kept]), {}
    for kind in range(len(KINDS)):
        own = np.flatnonzero(x[kept][:, 0] == kind)
        own = own[np.argsort(-p[own], kind="stable")]
        good = np.cumsum(y[kept][own]) / np.arange(1, len(own) + 1)
        # The lowest cut that still has this precision, counting equal probabilities together.
        last = np.append(p[own][1:] != p[own][:-1], True)[: len(own)]
        passing = np.flatnonzero((good >= precision) & last)
        # Without such a cut, only what is likelier than all known mistakes is added.
        wrong = p[own][y[kept][own] == 0]
        lowest = p[own][passing[-1]] if len(passing) else np.nextafter(wrong.max(initial=0), 1)
        cuts[kind] = max(0.9, float(lowest))
    return SpanModel(trees, cuts)


def _listed(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in sorted(spans))


def find_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Spans of personal data in every text: ``doc_id``, strict finds by kind, and all spans.

    ``n_email, n_ip, n_card, n_phone`` count strict finds; ``strict`` and
    ``spans`` list ``kind:start:end`` by start, in code points, end exclusive.
    ``spans`` has the accepted proposals too. Null and empty texts have none.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            texts = [text or "" for text in batch.column(1).to_pylist()]
            finds = [strict_spans(text) for text in texts]
            added = model.accept(texts, [proposals(text, strict) for text, strict in zip(texts, finds)])
            for strict, extra in zip(finds, added):
                rows.append((*(sum(s[1] == k for s in strict) for k in range(4)), _listed(strict), _listed(strict + extra)))
            columns = list(zip(*rows)) or [[]] * 6
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, pa.int64()) for c in columns[:4]), *(pa.array(c, pa.string()) for c in columns[4:])],
                ["doc_id", "n_email", "n_ip", "n_card", "n_phone", "strict", "spans"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, strict string, spans string")


def personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find personal data in the whole document table, with a digest of the strict finds."""
    docs = spark.read.parquet(table_path(source_dir, "documents"))
    return find_personal_data(docs, fit_spans(docs)).select(
        "doc_id", "n_email", "n_ip", "n_card", "n_phone", F.sha2("strict", 256).alias("base_sha256"), "spans")
