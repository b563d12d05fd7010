"""Finding leaked credentials in text.

Three rules find credentials that give themselves away: values assigned to a
name such as ``password``, access key ids, and long hexadecimal strings.
Others share only their format with known ones.  That format is learned as a
probabilistic automaton: the known credentials, written as character
classes, form a prefix tree, and states whose continuations are
statistically alike are merged.  Every other long string with a digit is
then scored by how likely the automaton is to write it.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline.llm.tables import batched, documents, id_and_text, original_id, rows

KINDS = ("assign", "access", "hex", "format")
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_NAMES = ("password", "passwd", "secret", "token", "api_key", "apikey")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
_DIGIT = re.compile(r"[0-9]")
_CLASSES = str.maketrans(
    {c: "0" for c in "123456789"} | {c: "a" for c in "bcdef"} | {c: "g" for c in "hijklmnopqrstuvwxyz"}
    | {c: "A" for c in "BCDEF"} | {c: "G" for c in "HIJKLMNOPQRSTUVWXYZ"}
)
END = ""


@dataclass
class State:
    """How many of the strings that pass here go on with each symbol (``END``: none), and where that leads."""

    counts: dict[str, int] = field(default_factory=dict)
    next: dict[str, int] = field(default_factory=dict)


@dataclass(frozen=True)
class FormatModel:
    """An automaton over character classes, and the range of mean log-likelihoods of the credentials it was learned from."""

    states: list[State]
    low: float
    high: float

    def likelihood(self, value: str) -> float:
        """Mean log-likelihood of the symbols of ``value``; minus infinity if the automaton can't write it."""
        return _likelihood(self.states, value)

    def fits(self, value: str) -> bool:
        return self.low <= self.likelihood(value) <= self.high


def learn_format(values: list[str], alpha: float = 0.05) -> FormatModel | None:
    """Learn the format of credentials, or return None if there are none.

    States are merged when no continuation differs by more than the
    Hoeffding bound for error probability ``alpha``.
    """
    if not values:
        return None
    states = [State()]
    for value in values:
        at = 0
        for symbol in [*value.translate(_CLASSES), END]:
            here = states[at]
            here.counts[symbol] = here.counts.get(symbol, 0) + 1
            if symbol != END and symbol not in here.next:
                here.next[symbol] = len(states)
                states.append(State())
            at = here.next.get(symbol, 0)
    _merge_alike(states, alpha)
    known = sorted(_likelihood(states, value) for value in values)
    return FormatModel(states, known[len(known) // 100], known[-1 - len(known) // 100])


def known_credentials(docs: DataFrame, max_values: int = 1000) -> list[str]:
    """Distinct values that the rules find, at most ``max_values``, chosen by their hash."""
    schema = pa.schema([("value", pa.string())])

    def values(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str]]:
        for _, text in rows(batches):
            yield from ((value,) for *_, value in _by_rule(text.decode()))

    found = id_and_text(docs).mapInArrow(lambda batches: batched(values(batches), schema), "value string").distinct()
    return [row["value"] for row in found.orderBy(F.xxhash64("value"), "value").limit(max_values).collect()]


def find_credentials(docs: DataFrame, model: FormatModel | None) -> DataFrame:
    """``doc_id`` and ``spans`` of every row, sorted by start and then in the order of ``KINDS``.

    A span has ``kind``, ``start`` and ``end`` in characters, end exclusive.
    Null and empty texts have none.  Spans of kind ``format`` come from
    ``model`` and don't overlap others.
    """
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
    schema = pa.schema([("doc_id", pa.int64()), ("spans", pa.list_(span))])

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for doc_id, text in rows(batches):
            spans = _spans(text.decode(), model)
            yield doc_id, [{"kind": kind, "start": start, "end": end} for start, kind, end in spans]

    return (
        id_and_text(docs)
        .mapInArrow(
            lambda batches: batched(found(batches), schema),
            "doc_id long, spans array<struct<kind: string, start: long, end: long>>",
        )
        .withColumn("doc_id", original_id())
    )


def redact(docs: DataFrame, model: FormatModel | None, mark: str = "[removed]") -> DataFrame:
    """``docs`` with each credential in ``text`` replaced by ``mark``; overlapping ones are replaced together."""
    at = docs.columns.index("text")

    def clean(text: str | None) -> str | None:
        parts, done = [], 0
        for start, _, end in _spans(text or "", model):
            if start >= done:
                parts += [text[done:start], mark]
            done = max(done, end)
        return "".join(parts) + text[done:] if parts else text

    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([clean(value.as_py()) for value in batch.column(at)], batch.schema.types[at])
            yield pa.RecordBatch.from_arrays([*batch.columns[:at], texts, *batch.columns[at + 1 :]], schema=batch.schema)

    return docs.mapInArrow(cleaned, docs.schema)


def credential_spans(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its credentials: counts and a digest for the rules, and all spans."""
    docs = documents(spark, root)
    found = find_credentials(docs, learn_format(known_credentials(docs)))
    base = F.filter("spans", lambda span: span["kind"] != "format")

    def listed(spans: F.Column) -> F.Column:
        return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")

    def number(kind: str) -> F.Column:
        return F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long")

    counts = {f"n_{kind}": number(kind) for kind in ("assign", "access", "hex")}
    return found.withColumns(counts).select(
        "doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans")
    )


def _by_rule(text: str) -> Iterator[tuple[int, str, int, str]]:
    """Start, kind, end and value of what the rules find."""
    lower = text.lower()
    if any(name in lower for name in _NAMES):
        for match in _ASSIGN.finditer(text):
            if len(match[2]) >= 8:
                yield match.start(), "assign", match.end(), match[2]
    if "AKIA" in text:
        for match in _ACCESS.finditer(text):
            if len(match[0]) >= 16:
                yield match.start(), "access", match.end(), match[0]
    for match in _HEX.finditer(text):
        yield match.start(), "hex", match.end(), match[0]


def _spans(text: str, model: FormatModel | None) -> list[tuple[int, str, int]]:
    found = [(start, kind, end) for start, kind, end, _ in _by_rule(text)]
    if model:
        known = list(found)
        for match in _CANDIDATE.finditer(text):
            if _DIGIT.search(match[0]) and model.fits(match[0]):
                if all(match.end() <= start or end <= match.start() for start, _, end in known):
                    found.append((match.start(), "format", match.end()))
    return sorted(found, key=lambda span: (span[0], KINDS.index(span[1])))


def _likelihood(states: list[State], value: str) -> float:
    total, at = 0.0, 0
    for symbol in value.translate(_CLASSES):
        here = states[at]
        if symbol not in here.next:
            return -math.inf
        total += math.log(here.counts[symbol] / sum(here.counts.values()))
        at = here.next[symbol]
    return total / max(len(value), 1)


def _merge_alike(states: list[State], alpha: float) -> None:
    """Merge the states of a prefix tree, nearest to the root first, into the first kept state they are like."""
    bound = math.sqrt(math.log(2 / alpha) / 2)

    def alike(a: int, b: int) -> bool:
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            one, two = states[a].counts, states[b].counts
            n, m = sum(one.values()), sum(two.values())
            if n and m:
                most = bound * (1 / math.sqrt(n) + 1 / math.sqrt(m))
                if any(abs(one.get(s, 0) / n - two.get(s, 0) / m) > most for s in {*one, *two}):
                    return False
            pairs += [(states[a].next[s], states[b].next[s]) for s in states[a].next.keys() & states[b].next.keys()]
        return True

    def fold(into: int, tree: int) -> None:
        pairs = [(into, tree)]
        while pairs:
            into, tree = pairs.pop()
            for symbol, n in states[tree].counts.items():
                states[into].counts[symbol] = states[into].counts.get(symbol, 0) + n
            for symbol, child in states[tree].next.items():
                if symbol in states[into].next:
                    pairs.append((states[into].next[symbol], child))
                else:
                    states[into].next[symbol] = child

    kept, queue = [0], [(0, symbol) for symbol in sorted(states[0].next)]
    while queue:
        parent, symbol = queue.pop(0)
        child = states[parent].next[symbol]
        if child in kept:
            continue
        like = next((state for state in kept if alike(state, child)), None)
        if like is None:
            kept.append(child)
            queue += [(child, s) for s in sorted(states[child].next)]
        else:
            states[parent].next[symbol] = like
            fold(like, child)
            queue += [(state, s) for state in kept for s in sorted(states[state].next) if states[state].next[s] not in kept]
