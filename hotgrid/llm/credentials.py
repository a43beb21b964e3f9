"""Secret scans: probabilistic automata inferred from known credentials.

Fixed patterns find credentials that announce themselves. From those the
scan learns what credentials look like: each kind's strings form a prefix
tree, whose states are merged while their continuations are statistically
compatible (Carrasco and Oncina's ALERGIA). Every other candidate string of a
text is scored by how much likelier an automaton makes it than ordinary text
does, where each character class follows from the one before.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise, product
from math import log, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hotgrid.llm.common import batch_of, written

KINDS = ("assign", "access", "hex")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
#: A run of at least the wanted length holds the same matches as every run with the short ones dropped.
_ACCESS, _HEX = re.compile(r"AKIA[A-Z0-9]{14,}"), re.compile(r"[0-9a-f]{16,}")
_NAMES = ("passw", "secret", "token", "api")
_CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_.=-])[A-Za-z0-9+/_.=-]{12,}")
END = ""
#: The classes of ``shape``; the first stands for all characters that no candidate holds.
CLASSES = " 0Aa+/_.=-"


def shape(text: str) -> str:
    """The string in character classes: digits 0, capitals A, small letters a, others as they are."""
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub("[0-9]", "0", text)))


_CLASS_OF = bytes(max(0, CLASSES.find(shape(chr(b)))) for b in range(256))


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of the fixed patterns, leftmost and non-overlapping within a kind."""
    lower = text.lower()  # a plain search for the names is far quicker than the pattern
    out = []
    if any(name in lower for name in _NAMES):
        out = [("assign", m.start(), m.end()) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 12]
    out += [("access", m.start(), m.end()) for m in _ACCESS.finditer(text)]
    return out + [("hex", m.start(), m.end()) for m in _HEX.finditer(text)]


@dataclass(frozen=True)
class Automaton:
    """States with log probabilities of the next class or the end, and where each class leads."""

    chance: list[dict[str, float]]
    leads: list[dict[str, int]]

    def log_likelihood(self, classes: str) -> float:
        state, total = 0, 0.0
        for c in classes:
            if c not in self.leads[state]:
                return float("-inf")
            total += self.chance[state][c]
            state = self.leads[state][c]
        return total + self.chance[state].get(END, float("-inf"))


def infer(strings: dict[str, int], alpha: float = 0.05) -> Automaton:
    """Merge the states of the prefix tree of ``strings`` (with counts) whose futures are compatible."""
    leads: list[dict[str, int]] = [{}]
    counts: list[Counter] = [Counter()]
    for s, n in sorted(strings.items()):
        state = 0
        for c in s:
            counts[state][c] += n
            if c not in leads[state]:
                leads[state][c] = len(leads)
                leads.append({})
                counts.append(Counter())
            state = leads[state][c]
        counts[state][END] += n
    bound = sqrt(0.5 * log(2 / alpha))

    def compatible(a: int, b: int) -> bool:
        stack = [(a, b)]
        while stack:
            a, b = stack.pop()
            n, m = counts[a].total(), counts[b].total()
            if not n or not m:
                continue
            if any(abs(counts[a][c] / n - counts[b][c] / m) > bound * (1 / sqrt(n) + 1 / sqrt(m)) for c in counts[a] | counts[b]):
                return False
            stack += [(leads[a][c], leads[b][c]) for c in leads[a].keys() & leads[b].keys()]
        return True

    def fold(a: int, b: int) -> None:
        stack = [(a, b)]
        while stack:
            a, b = stack.pop()
            counts[a].update(counts[b])
            for c, to in leads[b].items():
                if c in leads[a]:
                    stack.append((leads[a][c], to))
                else:
                    leads[a][c] = to

    red, blue = [0], [(0, c) for c in sorted(leads[0])]
    while blue:
        origin, c = blue.pop(0)
        state = leads[origin][c]
        if state in red:
            continue
        for r in red:
            if compatible(r, state):
                leads[origin][c] = r
                fold(r, state)
                break
        else:
            red.append(state)
        blue = [(r, c) for r in red for c in sorted(leads[r]) if leads[r][c] not in red]
    number = {r: i for i, r in enumerate(red)}
    chance = [{c: log(n / counts[r].total()) for c, n in counts[r].items() if n} for r in red]
    return Automaton(chance, [{c: number[t] for c, t in leads[r].items()} for r in red])


@dataclass(frozen=True)
class SecretModel:
    """One automaton per kind, and the log chance of each class after another in ordinary text."""

    automata: dict[str, Automaton]
    plain: dict[str, float]
    threshold: float

    def kind_of(self, text: str) -> str | None:
        """The kind whose format makes ``text`` likelier than ordinary text does by ``threshold`` per character."""
        classes = shape(text)
        usual = sum(self.plain.get(a + b, -9.0) for a, b in pairwise(f" {classes} "))
        best = max(((a.log_likelihood(classes) - usual, k) for k, a in self.automata.items()), default=(0.0, ""))
        return best[1] if best[0] > self.threshold * len(text) else None


def spans_of(text: str, model: SecretModel | None) -> tuple[list[tuple[str, int, int]], list[tuple[str, int, int]]]:
    """The fixed patterns' spans, and those with the model's added; each by start, then kind as listed."""
    by_place = lambda s: (s[1], KINDS.index(s[0]), s[2])
    base = sorted(base_spans(text), key=by_place)
    more = []
    if model:
        for m in _CANDIDATE.finditer(text):
            found = m.group().rstrip(".=-")
            if len(found) >= 12 and not any(s < m.end() and m.start() < e for _, s, e in base):
                if kind := model.kind_of(found):
                    more.append((kind, m.start(), m.start() + len(found)))
    return base, sorted([*base, *more], key=by_place)


def _strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(kind, classes, n): formats of known credentials; kind '' holds the pairs of classes that follow each other."""
    for batch in batches:
        found: Counter = Counter()
        pairs = np.zeros(len(CLASSES) ** 2, np.int64)
        for text in batch.column("text").to_pylist():
            text = text or ""
            ordinary, at = [], 0  # what lies between the credentials
            for kind, a, b in sorted(base_spans(text), key=lambda s: s[1:]):
                value = _ASSIGN.match(text, a).group(2) if kind == "assign" else text[a:b]
                found[kind, shape(value.rstrip(".=-"))] += 1
                ordinary.append(text[at:a])
                at = max(at, b)
            code = np.frombuffer(" ".join(["", *ordinary, text[at:], ""]).encode().translate(_CLASS_OF), np.uint8)
            pairs += np.bincount(code[:-1] * np.uint8(len(CLASSES)) + code[1:], minlength=len(pairs))
        found.update({("", a + b): int(n) for (a, b), n in zip(product(CLASSES, repeat=2), pairs, strict=True) if a + b != "  "})
        rows = [(k, s, n) for (k, s), n in found.items() if n]
        yield batch_of(("kind", "classes", "n"), (pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.string()), pa.array([r[2] for r in rows], pa.int64())))


def fit_secrets(docs: DataFrame, max_formats: int = 2000, max_chars: int = 200, threshold: float = 0.3) -> SecretModel:
    """Learn one automaton per kind from the credentials that the fixed patterns label in ``docs``.

    All texts are counted, repeated rows as often as they come. The automata
    are inferred from the ``max_formats`` commonest formats of each kind that
    have at most ``max_chars`` characters; which of equally common ones is left
    to a hash, so that no format is preferred.
    """
    counted = written(docs.select("text").mapInArrow(_strings, "kind string, classes string, n long").groupBy("kind", "classes").agg(F.sum("n").alias("n")), "formats")
    automata = {}
    for kind in KINDS:
        rows = counted.where(F.col("kind") == kind).where(F.length("classes").between(12, max_chars)).orderBy(F.desc("n"), F.xxhash64("classes"), "classes").limit(max_formats).collect()
        if rows:
            automata[kind] = infer({r["classes"]: r["n"] for r in rows})
    plain = {r["classes"]: r["n"] for r in counted.where("kind = ''").collect()}  # one row per pair of classes
    after = Counter()
    for pair, n in plain.items():
        after[pair[0]] += n
    return SecretModel(automata, {pair: log(n / after[pair[0]]) for pair, n in plain.items()}, threshold)


def _scan(batches: Iterator[pa.RecordBatch], model: SecretModel | None) -> Iterator[pa.RecordBatch]:
    as_list = lambda spans: [{"kind": k, "start": a, "end": b} for k, a, b in spans]
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    for batch in batches:
        found = [spans_of(t or "", model) for t in batch.column("text").to_pylist()]
        yield batch_of(("doc_id", "base", "spans"), (batch.column("doc_id"), pa.array([as_list(b) for b, _ in found], kind), pa.array([as_list(s) for _, s in found], kind)))


def find_secrets(docs: DataFrame, model: SecretModel | None) -> DataFrame:
    """(doc_id, base, spans) for every row of ``docs``: lists of kind, start and end in code points.

    ``base`` has what the fixed patterns find, ``spans`` that and what the
    model adds. A null text has none; repeated rows are scanned like any other.
    """
    span = "array<struct<kind:string,start:int,end:int>>"
    return docs.select("doc_id", "text").mapInArrow(partial(_scan, model=model), f"doc_id long, base {span}, spans {span}")
