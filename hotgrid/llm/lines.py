"""Near-duplicate lines by an edit join.

Two lines are alike within ``distance`` changed characters, or with one word
in ``PER_EDIT`` changed, so that longer lines may differ in more places.

Short lines: two within ``distance`` edits share one of distance + 1 segments of
the shorter one, at a place that the edits cannot have moved far. So each line
offers its own segments and looks up, for every length it may match, the few
substrings that could be one.

Lines of many words: n lost runs of three words leave one common run among the
first n + 1 of both lines, in any order of all runs. Long runs come first, as
they are rare. Pairs that meet are verified by a bit-parallel edit distance.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import cache, partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from xxhash import xxh64_intdigest

from hotgrid.llm import vocabulary
from hotgrid.llm.common import Passing, _local_stars, batch_of, components, written

#: A line may have one word changed for so many that it has.
PER_EDIT = 16
#: Keys are joined in so many parts, one after the other, so that only one of them takes disk for its shuffle.
PARTS = 4
#: Scripts without spaces between words (Thai to Khmer, kana, Han): each character counts as a word.
_UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff"
_LONE = re.compile(f"[{_UNSPACED}]")
_WORD = re.compile(rf"[{_UNSPACED}]|[^\s{_UNSPACED}]+")


def words_in(line: str) -> list[str]:
    return line.split() if line.isascii() or not _LONE.search(line) else _WORD.findall(line)


def segments(length: int, parts: int) -> list[tuple[int, int]]:
    """(start, size) of ``parts`` nearly equal segments of a line."""
    short, long = length // parts, length % parts
    sizes = [short] * (parts - long) + [short + 1] * long
    return [(sum(sizes[:i]), n) for i, n in enumerate(sizes)]


@cache
def places(n: int, distance: int) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
    """(seed, start, end) of what a line of ``n`` characters offers, and of what it looks up among lines up to ``distance`` shorter."""
    own, wanted = [], []
    for length in range(max(distance + 1, n - distance), n + 1):
        more = n - length
        for i, (start, size) in enumerate(segments(length, distance + 1)):
            seed = length * (distance + 1) + i
            low = max(0, start - i, start + more - (distance - i))
            high = min(n - size, start + i, start + more + (distance - i))
            wanted += [(seed, at, at + size) for at in range(low, high + 1) if more or at != start]
            if not more:
                own.append((seed, start, start + size))
    return own, wanted


def keys(line: str, distance: int) -> tuple[list[int], list[int]]:
    """Hashes of the line's own segments, and of the substrings it looks up."""
    own, wanted = places(len(line), distance)
    return [xxh64_intdigest(line[a:b], seed) for seed, a, b in own], [xxh64_intdigest(line[a:b], seed) for seed, a, b in wanted]


def pair_parity(lines: list[str]) -> np.ndarray:
    """For each line, 64 bits: the parity of its neighbouring character pairs that fall in each of 64 bins.

    An edit removes at most two pairs and adds at most two, so it turns at most four bits.
    """
    sizes = np.fromiter(map(len, lines), np.int64, len(lines))
    codes = np.frombuffer("".join(lines).encode("utf-32-le"), np.uint32).astype(np.uint64)
    owner = np.repeat(np.arange(len(lines)), sizes)
    inside = owner[1:] == owner[:-1]
    bins = ((codes[:-1] * np.uint64(0x9E3779B1) + codes[1:] * np.uint64(0x85EBCA77)) >> np.uint64(13) & np.uint64(63)).astype(np.int64)
    odd = np.bincount(owner[1:][inside] * 64 + bins[inside], minlength=64 * len(lines)) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


class _Hashes(dict):
    def __missing__(self, word: str) -> int:
        self[word] = found = xxh64_intdigest(word)
        return found


def run_keys(lines: list[list[str]], distance: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(key, line) of the runs that lines of three words or more look for each other by; and for each line
    64 bits, the parity of its words in each of 64 bins, and how many of them may differ.

    A changed word is part of three runs. A changed character touches at most
    three words that follow each other, which are part of five.
    """
    sizes = np.fromiter(map(len, lines), np.int64, len(lines))
    known = _Hashes()
    flat = np.array([known[w] for line in lines for w in line], np.uint64)
    length = np.array([len(w) for line in lines for w in line], np.uint64)
    owner = np.repeat(np.arange(len(lines)), sizes)
    odd = np.bincount(owner * 64 + (flat & np.uint64(63)).astype(np.int64), minlength=64 * len(lines)) & 1
    parity = np.packbits(odd.astype(np.uint8)).view(np.int64)
    mixed = (flat[:-2] * np.uint64(0x9E3779B97F4A7C15) + flat[1:-1]) * np.uint64(0xC2B2AE3D27D4EB4F) + flat[2:]
    mixed = (mixed ^ mixed >> np.uint64(29)) * np.uint64(0x165667B19E3779F9)
    # The key is the order too: the run's length, then its hash.
    size = np.minimum(length[:-2] + length[1:-1] + length[2:], 63)
    key = (np.uint64(63) - size << np.uint64(57) | mixed >> np.uint64(7)).astype(np.int64)
    inside = owner[2:] == owner[:-2]
    key, line = key[inside], owner[2:][inside]
    order = np.lexsort((key, line))
    key, line = key[order], line[order]
    new = np.ones(len(key), bool)
    new[1:] = (key[1:] != key[:-1]) | (line[1:] != line[:-1])
    key, line = key[new], line[new]
    place = np.arange(len(line)) - np.searchsorted(line, line)
    edits = sizes // PER_EDIT
    first = place <= np.maximum(5 * distance, 3 * edits)[line]
    return key[first], line[first], parity, np.minimum(np.maximum(4 * distance, 2 * edits), 64)


def edits_between(a: Sequence[str], b: Sequence[str], most: int) -> int:
    """Insertions, deletions and replacements that turn ``a`` into ``b``; some number above ``most`` if they are more.

    The rows of the usual table are kept as differences, one bit an item of ``a``.
    """
    if abs(len(a) - len(b)) > most:
        return most + 1
    start, end = 0, min(len(a), len(b))
    while start < end and a[start] == b[start]:
        start += 1
    tail = 0
    while tail < end - start and a[-1 - tail] == b[-1 - tail]:
        tail += 1
    a, b = a[start : len(a) - tail], b[start : len(b) - tail]
    if not a or not b:
        return len(a) + len(b)
    at: dict[str, int] = {}
    for i, c in enumerate(a):
        at[c] = at.get(c, 0) | 1 << i
    every, last = (1 << len(a)) - 1, len(a) - 1
    up, down, found = every, 0, len(a)
    for left, c in zip(range(len(b) - 1, -1, -1), b, strict=True):
        same = at.get(c, 0)
        level = ((same & up) + up ^ up | same | down) & every
        more, less = down | every & ~(level | up), level & up
        found += (more >> last & 1) - (less >> last & 1)
        if found - left > most:
            return most + 1
        more, less = (more << 1 | 1) & every, less << 1 & every
        up, down = less | every & ~(level | more), more & level
    return found


def alike(a: str, b: str, distance: int) -> bool:
    """Whether at most ``distance`` characters, or one word in ``PER_EDIT`` of the shorter line, differ."""
    if edits_between(a, b, distance) <= distance:
        return True
    x, y = words_in(a), words_in(b)
    most = min(len(x), len(y)) // PER_EDIT
    return most > 0 and edits_between(x, y, most) <= most


def _keys(batches: Iterator[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    # Below so many words a changed character can touch every run; the other line may have a few words more.
    few = max(PER_EDIT, 5 * distance + 3) + 2 * distance
    names = ("key", "id", "parity", "most", "asks", "known")
    for whole in batches:
        for at in range(0, whole.num_rows, 1000):
            batch = whole.slice(at, 1000)
            lines, ids, known = batch.column("word").to_pylist(), batch.column("id").to_numpy(), batch.column("known")
            words = [words_in(line) for line in lines]
            if len(many := [i for i, w in enumerate(words) if len(w) >= PER_EDIT]):
                key, line, parity, most = run_keys([words[i] for i in many], distance)
                yield batch_of(names, (
                    pa.array(key), pa.array(ids[many][line]), pa.array(parity[line]), pa.array(most[line].astype(np.int32)), pa.array(np.zeros(len(key), bool)),
                    known.take(pa.array(np.array(many)[line])),
                ))
            short, out, sizes = [i for i, w in enumerate(words) if len(w) < few], [], []
            for i in short:
                own, wanted = keys(lines[i], distance)
                out += own
                out += wanted
                sizes += [len(own), len(wanted)]
            if short:
                both = np.array(sizes).reshape(-1, 2).sum(1)
                yield batch_of(names, (
                    pa.array(np.array(out, np.uint64).view(np.int64)), pa.array(np.repeat(ids[short], both)),
                    pa.array(np.repeat(pair_parity([lines[i] for i in short]), both)), pa.array(np.full(len(out), 4 * distance, np.int32)),
                    pa.array(np.repeat(np.tile([False, True], len(short)), sizes)), known.take(pa.array(np.repeat(short, both))),
                ))


def _first_runs(batches: Iterator[pa.RecordBatch], distance: int, runs: int = 3) -> Iterator[pa.RecordBatch]:
    """The first few runs of words of each line; most near copies of a line share one of them."""
    for whole in batches:
        for at in range(0, whole.num_rows, 1000):
            batch = whole.slice(at, 1000)
            words = [words_in(line) for line in batch.column("word").to_pylist()]
            if many := [i for i, w in enumerate(words) if len(w) >= 3]:
                key, line, parity, most = run_keys([words[i] for i in many], distance)
                first = np.arange(len(line)) - np.searchsorted(line, line) < runs
                key, line = key[first], line[first]
                ids = batch.column("id").to_numpy()[many]
                yield batch_of(("key", "id", "parity", "most"), (pa.array(key), pa.array(ids[line]), pa.array(parity[line]), pa.array(most[line].astype(np.int32))))


def _verify(batches: Iterator[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        # One pair at a time as text: lines can be very long, and those have many near copies.
        near = [alike(x.as_py(), y.as_py(), distance) for x, y in zip(batch.column("x"), batch.column("y"), strict=True)]
        yield batch.select(["a", "b"]).filter(pa.array(near, pa.bool_()))


def _verified_stars(batches: Iterator[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    """The pairs that are alike, thinned to a forest in the same process: a second one for each task would take memory of its own."""
    return _local_stars(_verify(batches, distance))


def first_candidates(lines: DataFrame, distance: int) -> DataFrame:
    """(a, b) that may be alike: each line (id, word) with the smallest one that shares a run, so no more than a few for each."""
    dealt = lines.select("id", "word").mapInArrow(partial(_first_runs, distance=distance), "key long, id long, parity long, most int")
    smallest = dealt.groupBy("key").agg(F.min(F.struct("id", "parity", "most")).alias("least"))
    near = F.bit_count(F.col("parity").bitwiseXOR(F.col("least.parity"))) <= F.least("most", "least.most")
    return dealt.join(smallest, "key").where((F.col("least.id") < F.col("id")) & near).select(F.col("least.id").alias("a"), F.col("id").alias("b"))


def keyed(lines: DataFrame, distance: int, groups: DataFrame | None = None) -> DataFrame:
    """The keys by which lines (id, word) look for each other, with their group in ``groups`` (id, component_id) as ``known``."""
    lines = lines.select("id", "word")
    if groups is None:
        lines = lines.withColumn("known", F.lit(None).cast("long"))
    else:
        lines = lines.join(groups.select("id", F.col("component_id").alias("known")), "id", "left")
    return lines.mapInArrow(partial(_keys, distance=distance), "key long, id long, parity long, most int, asks boolean, known long")


def meeting(dealt: DataFrame) -> DataFrame:
    """(a, b) for lines that share a key in ``dealt`` and may be alike, unless they are in one group already; pairs can come several times."""
    x, y = dealt.alias("x"), dealt.alias("y")
    # A join, not a list for each key: the lines of a common key can be split among tasks and are never held together.
    # Conditions name both sides, so that both read one shuffle.
    meet = (
        (F.col("x.key") == F.col("y.key")) & (F.col("x.id") != F.col("y.id"))
        & ((F.col("x.asks") < F.col("y.asks")) | (~(F.col("x.asks") | F.col("y.asks")) & (F.col("x.id") < F.col("y.id"))))
        & F.coalesce(F.col("x.known") != F.col("y.known"), F.lit(True))
        # Lines of one template share keys without being alike; their parities tell before they become rows.
        & (F.bit_count(F.col("x.parity").bitwiseXOR(F.col("y.parity"))) <= F.least("x.most", "y.most"))
    )
    return x.join(y, meet).select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b"))


def candidates(lines: DataFrame, distance: int) -> DataFrame:
    """(a, b) for lines (id, word) that share a key and may be alike; pairs can come several times."""
    return meeting(keyed(lines, distance))


def alike_pairs(lines: DataFrame, pairs: DataFrame, distance: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose lines are ``alike``, each once."""
    return _with_texts(lines, written(pairs.distinct(), "pairs")).mapInArrow(partial(_verify, distance=distance), "a long, b long")


def _with_texts(lines: DataFrame, pairs: DataFrame) -> DataFrame:
    """``pairs`` (a, b) with the texts x and y of their lines."""
    named = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    texts = written(lines.select("id", "word").join(named, "id", "left_semi"), "texts")
    both = pairs.join(texts.select(F.col("id").alias("a"), F.col("word").alias("x")), "a").join(texts.select(F.col("id").alias("b"), F.col("word").alias("y")), "b")
    return both.select("a", "b", "x", "y")


def near_pairs(lines: DataFrame, distance: int = 2) -> DataFrame:
    """(a, b) for lines (id, word), each id once, that are ``alike``; each pair once."""
    return alike_pairs(lines, candidates(lines, distance), distance)


def near_groups(lines: DataFrame, distance: int = 2) -> DataFrame:
    """(id, component_id) of lines (id, word), each id once, that are ``alike`` others, directly or through them.

    Many near copies of one line would all pair with each other. So lines are
    first linked to the smallest one that shares a run of words; the search for
    all other links then leaves out pairs that these have joined already.
    """
    with Passing():
        first = written(alike_pairs(lines, first_candidates(lines, distance), distance), "first")
    with Passing():  # the keys are gone before texts are shuffled
        with Passing():
            dealt = written(keyed(lines, distance, components(first)), "keys")
        met = [written(meeting(dealt.where(F.pmod("key", F.lit(PARTS)) == part)), "met") for part in range(PARTS)]
        pairs = written(reduce(DataFrame.union, met).distinct(), "pairs")
    with Passing():
        rest = written(_with_texts(lines, pairs).mapInArrow(partial(_verified_stars, distance=distance), "a long, b long").distinct(), "rest")
    return components(first.union(rest))


def _rebuild(docs: pa.Table, lines: pa.Table) -> pa.Table:
    text, first, group = lines["word"].to_pylist(), lines["first"].to_pylist(), lines["line_class"].to_pylist()
    texts, totals, dropped, sources = [], [], [], []
    for doc, row in zip(docs["doc_id"].to_pylist(), docs["ids"].to_pylist(), strict=True):
        ids, kept, seen, found = vocabulary.numbers(row).tolist(), [], set(), set()
        for i in ids:
            if group[i] is None:
                kept.append(i)
            elif group[i] in seen or (doc is not None and first[i] != doc):
                found.add(first[i])
            else:
                kept.append(i)
            seen.add(group[i])
        texts.append("\n".join([text[i] for i in kept]))
        totals.append(len(ids))
        dropped.append(len(ids) - len(kept))
        sources.append(sorted(x for x in found if x != vocabulary.NO_DOC))
    return pa.table({
        "doc_id": docs["doc_id"], "text": pa.array(texts, pa.string()), "n_lines": pa.array(totals, pa.int64()), "n_dropped": pa.array(dropped, pa.int64()),
        "first_seen_in": pa.array(sources, pa.list_(pa.int64())), "rest": docs["rest"],
    })


def cut_lines(text: bytes) -> list[bytes]:
    return text.split(b"\n")


def drop_repeated_lines(docs: DataFrame, distance: int = 2, min_chars: int = 40) -> DataFrame:
    """``docs`` (doc_id, text, ...) with every line that repeats an earlier one taken out of its text.

    Lines are the same if equal or, from ``min_chars`` characters on, ``alike``,
    directly or through others. They stay in the document
    with the smallest id, there once; blank lines always stay. Adds n_lines,
    n_dropped and first_seen_in, the documents that keep the lines dropped; a
    null text becomes empty. Rows without an id are only rid of lines that they
    repeat themselves. Lines are told apart by a 64-bit hash.
    """
    docs = docs.drop("n_lines", "n_dropped", "first_seen_in")
    encoded = vocabulary.encode(docs, cut_lines)
    lines = vocabulary.words_of(encoded).withColumn("id", F.when(F.col("word").rlike(r"\S"), F.xxhash64("word")))
    filled = lines.where("id is not null")
    # A line that stands in many chunks is looked for once. Bucketed, the texts need no shuffle when they are joined by id.
    with Passing():
        single = written(filled.where(F.length("word") >= min_chars).select("id", "word").dropDuplicates(["id"]), "distinct", by="id")
        groups = near_groups(single, distance)
        named = written(
            filled.groupBy("id").agg(F.min("first").alias("first")).join(groups, "id", "left")
            .select("id", "first", F.coalesce("component_id", "id").alias("line_class")), "lines")
    firsts = named.groupBy("line_class").agg(F.min("first").alias("first"))
    known = named.select("id", "line_class").join(firsts, "line_class")
    words = lines.select("chunk", "idx", "word", "id").join(known, "id", "left").drop("id")
    schema = StructType.fromDDL("doc_id long, text string, n_lines long, n_dropped long, first_seen_in array<long>")
    schema.add("rest", encoded.schema["rest"].dataType)
    found = vocabulary.answer(encoded, words, _rebuild, schema)
    others = [F.col("rest")[c].alias(c) for c in docs.columns if c not in ("doc_id", "text")]
    return found.select("doc_id", "text", *others, "n_lines", "n_dropped", "first_seen_in")
