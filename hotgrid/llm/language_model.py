"""Hierarchical Pitman-Yor language model.

Each previous word has a Pitman-Yor restaurant of the words that follow it. Its
new tables are customers of one restaurant of all words, and the word of a new
table there is spelled by a second hierarchy, whose restaurants are the contexts of two bytes, one byte and none.
A context's new tables are customers of the context one byte shorter, which
it shares with all contexts that end alike. Seatings are sampled by Gibbs
sweeps, and probabilities are averaged over them.

The spelling model has at most 257**3 figures whatever the corpus, so it is the
one part that is gathered; words are seated where Spark holds them.

Texts have nearly as many different pairs of words as words. So words are
numbered, the most frequent first, and dealt into parts. A block has the pairs
of two parts, as packed numbers: it needs what is known of the words of these
parts alone, and the pairs of a frequent word are spread over many blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hotgrid.llm import vocabulary
from hotgrid.llm.common import batch_of, utf8, written
from hotgrid.llm.vocabulary import packed, unpacked
from hotgrid.operators.ranking import with_position

EDGE = 256  # stands for the bounds of a word beside the 256 bytes
SIDE = EDGE + 1
#: Customers seated one by one; later ones by drawing how many pass until the next new table.
ONE_BY_ONE = 8
#: Texts of about so many packed bytes are dealt into one more block of pairs.
BLOCK_BYTES = 4 << 20


def cut_words(text: bytes) -> list[bytes]:
    """Each lower-cased word, and one end, the empty word."""
    return [*text.lower().split(), b""]


def seat(customers: np.ndarray, fresh: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """Tables that ``customers`` of one dish open; ``fresh`` weighs a new table against the seated.

    With n seated at t tables, the next opens a table with chance
    fresh / (fresh + n - discount * t).
    """
    tables = np.minimum(customers, 1).astype(np.int64)
    for n in range(1, ONE_BY_ONE):
        at = np.flatnonzero(customers > n)
        if not len(at):
            return tables
        tables[at] += rng.random(len(at)) * (fresh[at] + n - discount * tables[at]) < fresh[at]
    at, seated = np.flatnonzero(customers > ONE_BY_ONE), float(ONE_BY_ONE)
    seated = np.full(len(at), seated)
    while len(at):
        # All of the next k customers join old tables with chance about (x / (x + k)) ** fresh.
        a = np.maximum(fresh[at], 1e-300)
        x = seated - discount * tables[at] + (a - 1) / 2 + 0.5
        with np.errstate(over="ignore"):
            seated = seated + np.floor(np.maximum(x, 0.5) * np.expm1(np.minimum(-np.log(rng.random(len(at))) / a, 700))) + 1
        more = seated <= customers[at]
        at, seated = at[more], seated[more]
        tables[at] += 1
    return tables


@dataclass(frozen=True)
class Spelling:
    """log10 probability of each symbol after two others.

    ``symbol`` numbers the bytes and the word's bound that occur in training;
    all others share one more number.
    """

    symbol: np.ndarray
    chance: np.ndarray

    def of(self, words: list[bytes]) -> np.ndarray:
        """log10 probability of spelling each word."""
        codes, sizes = grams(words, self.symbol)
        return np.add.reduceat(self.chance[codes].astype(float), np.cumsum(sizes) - sizes) if len(words) else np.zeros(0)


def grams(words: list[bytes], symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each symbol of ``words`` as one number with the two before it, and how many each word has."""
    side = int(symbol.max()) + 1
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
    ends = np.cumsum(sizes) - 1
    flat = np.full(sizes.sum(), EDGE, np.int64)
    inside = np.ones(len(flat), bool)
    inside[ends] = False
    flat[inside] = np.frombuffer(b"".join(words), np.uint8)
    place = np.arange(len(flat)) - np.repeat(ends - sizes + 1, sizes)
    one = np.where(place >= 1, np.roll(flat, 1), EDGE)
    two = np.where(place >= 2, np.roll(flat, 2), EDGE)
    return (symbol[two] * side + symbol[one]) * side + symbol[flat], sizes


def fit_spelling(codes: np.ndarray, counts: np.ndarray, sweeps: int, discount: float, strength: float, seed: int) -> Spelling:
    """Seat the counted grams in restaurants of two, one and no bytes, again and again, and average."""
    used = np.unique(np.concatenate([codes // SIDE**2, codes // SIDE % SIDE, codes % SIDE]))
    side = len(used) + 1
    symbol = np.full(SIDE, len(used))
    symbol[used] = np.arange(len(used))
    codes = (symbol[codes // SIDE**2] * side + symbol[codes // SIDE % SIDE]) * side + symbol[codes % SIDE]
    rng, total = np.random.default_rng(seed), np.zeros(side**3)
    levels = [codes, np.unique(codes % side**2), np.unique(codes % side)]
    up = [np.searchsorted(levels[k + 1], levels[k] % side ** (2 - k)) for k in range(2)]
    place = [level // side for level in levels]  # the restaurant
    uniform = 1 / side
    chance = [np.full(len(level), uniform) for level in levels]
    tables_in = [np.bincount(p) for p in place]
    for _ in range(sweeps):
        customers, seen = counts.astype(np.int64), []
        for k in range(3):
            above = chance[k + 1][up[k]] if k < 2 else np.full(len(levels[2]), uniform)
            t = seat(customers, (strength + discount * tables_in[k][place[k]]) * above, discount, rng)
            tables_in[k] = np.bincount(place[k], t)
            seen.append((customers, t))
            if k < 2:
                customers = np.bincount(up[k], t, len(levels[k + 1])).astype(np.int64)
        full = np.full(side, uniform)
        for k in (2, 1, 0):  # from no context to two bytes; each falls back on the shorter one
            c, t = seen[k]
            guests = np.bincount(place[k], c, side ** (2 - k))
            opened = np.bincount(place[k], t, side ** (2 - k))
            rows = ((strength + discount * opened) / (strength + guests))[:, None] * (full.reshape(-1, side) if k == 2 else np.tile(full.reshape(-1, side), (side if k == 0 else side, 1))[: side ** (2 - k)])
            full = rows.ravel()
            full[levels[k]] += (c - discount * t) / (strength + guests[place[k]])
            chance[k] = full[levels[k]]
        total += full
    return Spelling(symbol, np.log10(total / sweeps).astype(np.float32))


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        codes, n = np.unique(grams(utf8(batch.column("word")), np.arange(SIDE))[0], return_counts=True)
        yield batch_of(("code", "n"), (pa.array(codes), pa.array(n)))


def _spell(batches: Iterator[pa.RecordBatch], spelling: Spelling) -> Iterator[pa.RecordBatch]:
    """Adds each word's chance of being spelled."""
    for batch in batches:
        spelled = 10 ** np.maximum(spelling.of(utf8(batch.column("word"))), -300)
        yield batch_of(("part", "place", "n", "spelled"), (*(batch.column(x) for x in ("part", "place", "n")), pa.array(spelled)))


def _pack_words(words: pa.Table) -> pa.Table:
    words = words.sort_by("place")
    return pa.table({"part": words["part"][:1], "n": [packed(words["n"].to_numpy())], "spelled": [packed(words["spelled"].to_numpy())]})


def _discount(once: int | None, twice: int | None) -> float:
    """The usual estimate from how many have a count of one and of two."""
    return min(0.95, max(0.05, (once or 0) / max(1, (once or 0) + 2 * (twice or 0))))


@dataclass(frozen=True)
class Deal:
    """Word ``number`` is in part number % parts, at place number // parts, of which there are ``side``."""

    parts: int
    side: int

    def pairs(self, before: np.ndarray, word: np.ndarray) -> np.ndarray:
        """One number for each two words, ordered by their block, which has the numbers from block * side**2 on."""
        block = before % self.parts * self.parts + word % self.parts
        return (block * self.side + before // self.parts) * self.side + word // self.parts


class Texts:
    """The words of a chunk's texts, the word before each, and the different pairs they make."""

    def __init__(self, docs: pa.Table, number: np.ndarray, deal: Deal) -> None:
        texts = [vocabulary.numbers(row.as_py()) for row in docs["ids"]]
        self.sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.words = np.concatenate(texts)
        self.before = np.roll(self.words, 1)
        self.before[self.starts] = self.words[self.starts + self.sizes - 1]  # the end stands before the first word too
        self.pairs, self.at = np.unique(deal.pairs(number[self.before], number[self.words]), return_inverse=True)


def _cut_blocks(docs: pa.Table, words: pa.Table, deal: Deal) -> pa.Table:
    """A chunk's pairs in each block, and how often training has them."""
    texts = Texts(docs, words["number"].to_numpy(), deal)
    learned = np.array([r["learned"] for r in docs["rest"].to_pylist()], float)
    c = np.bincount(texts.at, np.repeat(learned, texts.sizes)).astype(np.int64)
    blocks, starts = np.unique(texts.pairs // deal.side**2, return_index=True)
    cuts = [slice(a, b) for a, b in zip(starts, [*starts[1:], len(c)], strict=True)]
    return pa.table({
        "block": blocks, "chunk": pa.repeat(docs["of"][0], len(blocks)),
        "pairs": [packed(np.diff(texts.pairs[x], prepend=0)) for x in cuts], "c": [packed(c[x]) for x in cuts],
    })


def _seat_block(blocks: pa.Table, known: pa.Table | None, deal: Deal, discount: float, strength: float, samples: int, seed: int, answer: bool) -> pa.Table:
    """Seat the pairs of one block; at first, without ``known``, each has one table.

    Returns the tables of each word in its part: as the word before, the mean of
    all seatings, and as the word that follows, those of the last. With
    ``answer``, every chunk gets the customers and tables of its pairs.
    """
    if not blocks.num_rows:
        return _SEATED.empty_table()
    pairs = [np.cumsum(unpacked(x.as_py())) for x in blocks["pairs"]]
    every, at = np.unique(np.concatenate(pairs), return_inverse=True)
    c = np.bincount(at, np.concatenate([unpacked(x.as_py()) for x in blocks["c"]])).astype(np.int64)
    block = blocks["block"][0].as_py()
    before, word = every // deal.side % deal.side, every % deal.side
    t = total = np.minimum(c, 1)
    if known is not None:
        side = {r["role"]: unpacked(r["values"], np.float64) for r in known.to_pylist()}
        fresh = (strength + discount * side["before"][before]) * side["word"][word]
        rng, total = np.random.default_rng([seed, block]), np.zeros(len(c), np.int64)
        for _ in range(samples):
            t = seat(c, fresh, discount, rng)
            total += t
    rows = [
        {"role": "before", "part": block // deal.parts, "tables": packed(np.bincount(before, total / samples, deal.side)), "once": int((c == 1).sum()), "twice": int((c == 2).sum())},
        {"role": "word", "part": block % deal.parts, "tables": packed(np.bincount(word, t, deal.side))},
    ]
    if answer:
        ends = np.cumsum([len(x) for x in pairs])
        rows += [
            {"role": "chunk", "chunk": chunk, "block": block, "c": packed(c[mine]), "tables": packed(total[mine] / samples)}
            for chunk, mine in zip(blocks["chunk"].to_pylist(), np.split(at, ends[:-1]), strict=True)
        ]
    return pa.Table.from_pylist(rows, _SEATED)


_SEATED = pa.schema([
    ("role", pa.string()), ("part", pa.int64()), ("once", pa.int64()), ("twice", pa.int64()),
    ("chunk", pa.int64()), ("block", pa.int64()), ("c", pa.binary()), ("tables", pa.binary()),
])
_SEATED_DDL = "role string, part long, once long, twice long, chunk long, block long, c binary, tables binary"


def _add_up(tables: pa.Table) -> pa.Table:
    """The tables that the words of one part have in all blocks."""
    total = sum(unpacked(x.as_py(), np.float64) for x in tables["tables"])
    return pa.table({"part": tables["part"][:1], "tables": [packed(total)], "guests": [float(total.sum())], "once": [int((total == 1).sum())], "twice": [int((total == 2).sum())]})


def _seat_words(batches: Iterator[pa.RecordBatch], tables: float, guests: float, discount: float, strength: float, samples: int, seed: int, known: float = 0.0) -> Iterator[pa.RecordBatch]:
    """For each part its tables and chances of being spelled in all, and each word's probability given ``tables`` in all.

    Words that training lacks are one type, the unknown word: it gets what
    spelling leaves after the ``known`` ones, so all types sum to one.
    """
    for batch in batches:
        for row in batch.to_pylist():
            spelled = unpacked(row["spelled"], np.float64)
            c = unpacked(row["tables"], np.float64)[: len(spelled)].astype(np.int64)
            rng = np.random.default_rng([seed, row["part"]])
            fresh = strength + discount * tables
            t = np.mean([seat(c, fresh * spelled, discount, rng) for _ in range(samples)], axis=0)
            new = np.where(c > 0, spelled, max(1 - known, 1e-9))
            p = (np.maximum(c - discount * t, 0) + fresh * new) / (strength + guests)
            yield batch_of(("part", "chance", "tables", "spelled"), (pa.array([row["part"]]), pa.array([packed(p)]), pa.array([t.sum()]), pa.array([spelled[c > 0].sum()])))


def _first_chances(batches: Iterator[pa.RecordBatch], total: int) -> Iterator[pa.RecordBatch]:
    """At first words are as likely as they are frequent."""
    for batch in batches:
        chances = [packed(unpacked(x.as_py()) / max(1, total)) for x in batch.column("n")]
        yield batch_of(("part", "chance"), (batch.column("part"), pa.array(chances, pa.binary())))


def _unpack_words(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            n = unpacked(row["n"])
            for at in range(0, len(n), 100_000):
                to = slice(at, at + 100_000)
                columns = (np.arange(len(n))[to] * parts + row["part"], n[to], unpacked(row["chance"], np.float64)[to], unpacked(row["opened"], np.float64)[: len(n)][to])
                yield batch_of(("number", "n", "chance", "opened"), map(pa.array, columns))


def _score(docs: pa.Table, found: pa.Table, guests: int, types: int, deal: Deal, discount: float, strength: float) -> pa.Table:
    words, blocks = found.filter(pc.is_valid(found["idx"])), found.filter(pc.is_valid(found["block"])).sort_by("block")
    number, n, chance, opened = (words[x].to_numpy() for x in ("number", "n", "chance", "opened"))
    texts = Texts(docs, number, deal)
    c = np.concatenate([unpacked(x.as_py()) for x in blocks["c"]])
    own = (c - discount * np.concatenate([unpacked(x.as_py(), np.float64) for x in blocks["tables"]]))[texts.at]
    # A word is followed as often as it occurs, since the end stands before the first word.
    model = np.log10((own + ((strength + discount * opened)[texts.before] * chance[texts.words])) / (strength + n)[texts.before])
    base = np.log10((n + 1) / (guests + types + 1))[texts.words]
    summed = lambda x: pa.array(np.add.reduceat(x, texts.starts))
    return pa.table({
        "doc_id": docs["doc_id"], "n_tokens": texts.sizes, "n_known": summed((n > 0).astype(np.int64)[texts.words]),
        "train_tokens": np.full(len(texts.sizes), guests), "base_score": summed(base), "score": summed(model),
    })


def score_texts(docs: DataFrame, training: Column, sweeps: int = 2, spelling_sweeps: int = 6, samples: int = 4, strength: float = 1.0, seed: int = 3) -> DataFrame:
    """Score every text of ``docs`` (doc_id, text) by a model of those for which ``training`` holds.

    Returns doc_id, n_tokens, n_known (tokens that occur in training),
    train_tokens, base_score (add-one unigram) and score, both log10
    probabilities of the whole text. A null text is its end alone; repeated
    rows are scored, and learned from, as often as they come. Words are
    counted and seated over the whole training set; nothing is pruned.

    Each of the ``sweeps`` seats all words anew in the restaurants of the words
    before them, given the chances that the sweep before left in the restaurant
    of all words. Predictions average ``samples`` seatings of the last sweep.
    """
    learned = F.coalesce(training, F.lit(False)).alias("learned")
    encoded = vocabulary.encode(docs.select("doc_id", "text", learned), cut_words, F.col("learned"), chunk_bytes=24 << 20)
    in_chunks = vocabulary.words_of(encoded)
    counts = with_position(in_chunks.groupBy("word").agg(F.sum("n").alias("n")), [F.col("n").desc(), F.col("word")], "number").withColumn("number", F.col("number") - 1)
    total, types, words = (int(x or 0) for x in counts.agg(F.sum("n"), F.count_if(F.col("n") > 0), F.count(F.lit(1))).first())
    size = encoded.agg(F.sum(F.length("ids"))).first()[0] or 0
    parts = ceil(sqrt(max(1, size / BLOCK_BYTES)))
    deal = Deal(parts, max(1, ceil(words / parts)))
    counted = counts.where("n > 0").select("word").mapInArrow(_count_grams, "code long, n long").groupBy("code").agg(F.sum("n").alias("n")).toArrow().sort_by("code")
    spelling = fit_spelling(counted["code"].to_numpy(), counted["n"].to_numpy(), spelling_sweeps, 0.5, strength, seed)
    placed = counts.select("word", "n", (F.col("number") % parts).alias("part"), F.floor(F.col("number") / parts).alias("place"))
    dishes = written(
        placed.mapInArrow(partial(_spell, spelling=spelling), "part long, place long, n long, spelled double")
        .groupBy("part").applyInArrow(_pack_words, "part long, n binary, spelled binary"), "dishes")
    numbered = written(in_chunks.select("chunk", "idx", "word").join(counts.select("word", "number"), "word").drop("word"), "numbered")
    blocks = written(vocabulary.answer(encoded, numbered, partial(_cut_blocks, deal=deal), "block long, chunk long, pairs binary, c binary"), "blocks")

    seat_block = partial(_seat_block, deal=deal, strength=strength)
    add_up = lambda role: seated.where(F.col("role") == role).groupBy("part").applyInArrow(_add_up, "part long, tables binary, guests double, once long, twice long")
    # At first a word has one table after each word before it.
    seated = written(blocks.groupBy("block").applyInArrow(lambda b: seat_block(b, None, discount=0.0, samples=1, seed=seed, answer=False), _SEATED_DDL), "seated")
    d = _discount(*seated.agg(F.sum("once"), F.sum("twice")).first())
    chances = dishes.select("part", "n").mapInArrow(partial(_first_chances, total=total), "part long, chance binary")
    every = F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("other")
    for sweep in range(sweeps):
        last = sweep == sweeps - 1
        known = (
            add_up("before").select("part", F.col("tables").alias("values"), every).select((F.col("part") * parts + F.col("other")).alias("block"), F.lit("before").alias("role"), "values")
            .union(chances.select("part", F.col("chance").alias("values"), every).select((F.col("other") * parts + F.col("part")).alias("block"), F.lit("word").alias("role"), "values"))
        )
        use = partial(seat_block, discount=d, samples=samples if last else 1, seed=seed + sweep, answer=last)
        seated = written(blocks.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(lambda b, k: use(b, k), _SEATED_DDL), "seated")
        # Their tables are the customers of the restaurant of all words.
        guests = written(dishes.drop("n").join(add_up("word"), "part"), "guests")
        customers, once, twice = guests.agg(F.sum("guests"), F.sum("once"), F.sum("twice")).first()
        seat_words = partial(_seat_words, guests=customers or 0.0, discount=_discount(once, twice), strength=strength, seed=seed + sweep)
        schema, tables, spelled = "part long, chance binary, tables double, spelled double", float(types), 0.0
        for _ in range(2):  # a restaurant's tables weigh on the next seating's new tables
            tables, spelled = (x or 0.0 for x in guests.mapInArrow(partial(seat_words, tables=tables, samples=1), schema).agg(F.sum("tables"), F.sum("spelled")).first())
        chances = written(guests.mapInArrow(partial(seat_words, tables=tables, samples=samples, known=spelled), schema).select("part", "chance"), "chances")

    of_words = (
        dishes.select("part", "n").join(chances, "part").join(add_up("before").select("part", F.col("tables").alias("opened")), "part")
        .mapInArrow(partial(_unpack_words, parts=parts), "number long, n long, chance double, opened double")
    )
    found = numbered.join(of_words, "number").unionByName(seated.where("role = 'chunk'").select("chunk", "block", "c", "tables"), allowMissingColumns=True)
    return vocabulary.answer(
        encoded, found, partial(_score, guests=total, types=types, deal=deal, discount=d, strength=strength),
        "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double",
    )
