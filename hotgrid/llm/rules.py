"""Quality rules: a decision list learned from labelled statistics.

Sequential covering: a rule is a conjunction of thresholds on a document's
statistics, grown one condition at a time by information gain, pruned on
rows it has not seen, and kept while it is precise; the rows it covers are then
set aside. The list becomes one ordered Spark conditional expression.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hotgrid.llm.common import batch_of, n_code_points, utf8

WINDOW = 8
SYMBOLS = b"#*$%&|<>"
#: Counts that the fixed rules and the report use, then the shares that rules are learned on.
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SHARES = ("word_length", "symbol_share", "dup_line_share", "repeat_share", "upper_share", "digit_share", "mark_share", "distinct_share")
_MULTIPLIERS = np.array([pow(0x9E3779B97F4A7C15, k + 1, 1 << 64) | 1 for k in range(WINDOW)], dtype=np.uint64)
_WHITE = bytes(range(9, 14)) + b" "
_UPPER, _DIGITS, _MARKS = bytes(range(65, 91)), b"0123456789", b"!?"


def repeated_words(words: list[bytes]) -> int:
    """Words inside 8-word windows that occur twice or more in the text, the first occurrence included."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    h = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    windows = np.zeros(n, np.uint64)
    for k in range(WINDOW):
        windows += (h[k : k + n] ^ (h[k : k + n] >> np.uint64(32))) * _MULTIPLIERS[k]
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    at = np.flatnonzero(np.isin(windows, twice))
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, at, 1)
    np.add.at(edges, at + WINDOW, -1)
    return int((np.cumsum(edges[:-1]) > 0).sum())


def statistics_of(text: bytes) -> tuple[float, ...]:
    """COUNTS, then SHARES, of one text."""
    words = text.split()
    chars = n_code_points(text.translate(None, _WHITE))
    count = lambda some: len(text) - len(text.translate(None, some))
    lines = [line for line in text.split(b"\n") if line.strip(_WHITE)]
    symbols, n = count(SYMBOLS), max(1, len(words))
    dup, repeat = len(lines) - len(set(lines)), repeated_words(words)
    return (
        len(words), chars, symbols, dup, repeat,
        chars / n, symbols / max(1, chars), dup / max(1, len(lines)), repeat / n, count(_UPPER) / max(1, chars),
        count(_DIGITS) / max(1, chars), count(_MARKS) / max(1, chars), len(set(words)) / n,
    )


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        table = np.array([statistics_of(t) for t in utf8(batch.column("text"))], dtype=float).reshape(-1, len(COUNTS) + len(SHARES)).T
        counts = [pa.array(x.astype(np.int64)) for x in table[: len(COUNTS)]]
        yield batch_of(("doc_id", *COUNTS, *SHARES), (batch.column("doc_id"), *counts, *map(pa.array, table[len(COUNTS) :])))


def measure(docs: DataFrame) -> DataFrame:
    """doc_id and the statistics of every whole text of ``docs``; a null text has no words."""
    schema = ", ".join(["doc_id long", *(f"{c} long" for c in COUNTS), *(f"{c} double" for c in SHARES)])
    return docs.select("doc_id", "text").mapInArrow(_measure, schema)


@dataclass(frozen=True)
class Condition:
    name: str
    above: bool
    value: float

    def holds(self, table: dict[str, np.ndarray]) -> np.ndarray:
        return table[self.name] > self.value if self.above else table[self.name] <= self.value

    def column(self) -> Column:
        return F.col(self.name) > self.value if self.above else F.col(self.name) <= self.value


Rule = tuple[Condition, ...]


def _covers(rule: Rule, table: dict[str, np.ndarray], n: int) -> np.ndarray:
    out = np.ones(n, bool)
    for c in rule:
        out &= c.holds(table)
    return out


def _grow(table: dict[str, np.ndarray], bad: np.ndarray, most: int) -> Rule:
    """Add the condition of the largest information gain until only bad rows are covered."""
    rule: Rule = ()
    inside = np.ones(len(bad), bool)
    while len(rule) < most and (~bad & inside).any():
        p, n = (bad & inside).sum(), inside.sum()
        best, gain = None, 1e-9
        for name, values in table.items():
            order = np.argsort(values[inside], kind="stable")
            v, b = values[inside][order], np.cumsum(bad[inside][order])
            cut = np.flatnonzero(v[1:] > v[:-1])
            for above in (False, True):
                hit = p - b[cut] if above else b[cut]
                covered = n - cut - 1 if above else cut + 1
                with np.errstate(divide="ignore", invalid="ignore"):
                    g = np.where(hit > 0, hit * (np.log2(hit / covered) - np.log2(p / n)), 0)
                if len(g) and g.max() > gain:
                    at = int(g.argmax())
                    gain, best = g[at], Condition(name, above, float((v[cut[at]] + v[cut[at] + 1]) / 2))
        if best is None:
            break
        rule = (*rule, best)
        inside &= best.holds(table)
    return rule


def learn(table: dict[str, np.ndarray], bad: np.ndarray, precision: float, conditions: int, seed: int) -> list[Rule]:
    """Rules that pick out ``bad`` rows, in order."""
    rng, rules = np.random.default_rng(seed), []
    left = np.ones(len(bad), bool)
    while bad[left].sum() >= 5:
        rows = np.flatnonzero(left)
        test = rng.random(len(rows)) < 1 / 3
        part = lambda r: ({k: v[r] for k, v in table.items()}, bad[r])
        (grow, grow_bad), (held, held_bad) = part(rows[~test]), part(rows[test])
        rule = _grow(grow, grow_bad, conditions) if grow_bad.any() else ()

        def worth(r: Rule) -> float:
            c = _covers(r, held, len(held_bad))
            return (held_bad[c].sum() - (~held_bad[c]).sum()) / max(1, c.sum())

        while len(rule) > 1 and worth(rule[:-1]) >= worth(rule):
            rule = rule[:-1]
        now = _covers(rule, table, len(bad)) & left
        if not rule or bad[now].sum() < 3 or bad[now].mean() < precision:
            break
        rules.append(rule)
        left &= ~now
    return rules


def fit_rules(
    measured: DataFrame, labels: DataFrame, max_rows: int = 20_000, precision: float = 0.9, conditions: int = 3, seed: int = 5,
) -> list[Rule]:
    """Learn when ``labels`` (doc_id, quality) call a document of ``measured`` bad.

    Takes at most ``max_rows`` labelled rows, those with the smallest hash of
    their id (a documented bound). A rule must be right for ``precision`` of
    the rows it covers. Without labelled rows there are no rules.
    """
    chosen = (
        labels.where("doc_id is not null and quality in (0, 1)").groupBy(F.col("doc_id").alias("_id")).agg(F.max("quality").alias("quality"))
        .orderBy(F.xxhash64("_id", F.lit(seed)), "_id").limit(max_rows)
    )
    rows = measured.join(F.broadcast(chosen), F.col("doc_id") == F.col("_id")).select("doc_id", "quality", *SHARES).toArrow()  # max_rows rows
    rows = rows.sort_by([(c, "ascending") for c in ("doc_id", *SHARES)])
    return learn({c: rows[c].to_numpy() for c in SHARES}, rows["quality"].to_numpy() == 0, precision, conditions, seed)


def verdict(rules: list[Rule]) -> Column:
    """The list as one ordered conditional: false at the first rule that covers the row, else true."""
    out = F.when(F.lit(False), F.lit(False))
    for rule in rules:
        covered = F.lit(True)
        for c in rule:
            covered = covered & c.column()
        out = out.when(covered, F.lit(False))
    return out.otherwise(F.lit(True))


def apply_rules(measured: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add base_failed (under 20 words, or over 30% of them repeated) and kept."""
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return measured.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & verdict(rules))
