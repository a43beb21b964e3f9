"""Encoding and decoding with a SentencePiece vocabulary, as a relational lattice.

Each distinct word is exploded into its substrings, these join the piece table,
and the matches of a word are the edges of its lattice. The best path is a fold
over the edges in order of their end. Characters without a piece become bytes.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hotgrid.llm import vocabulary
from hotgrid.llm.common import written

SPACE = "▁"
WORDS_A_TASK = 25_000
#: Parts of a text with more characters than this are cut further, since the work for a part grows with its square.
LONG = 64


@dataclass(frozen=True)
class Pieces:
    """The normal pieces of a model with their scores, and the numbers of its 256 byte pieces."""

    ids: list[int]
    texts: list[str]
    scores: list[float]
    byte_ids: list[int]
    size: int

    @classmethod
    def load(cls, path: str) -> Pieces:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        plain = [i for i in range(size) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        return cls(plain, [model.id_to_piece(i) for i in plain], [model.get_score(i) for i in plain], [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], size)

    @property
    def unknown(self) -> float:
        """The score of a character without a piece."""
        return min(self.scores) - 10

    def surfaces(self) -> list[bytes]:
        """What each number stands for; control pieces stand for nothing."""
        out = [b""] * self.size
        for i, text in zip(self.ids, self.texts, strict=True):
            out[i] = text.replace(SPACE, " ").encode()
        for b, i in enumerate(self.byte_ids):
            out[i] = bytes([b])
        return out


class Cutter:
    """Cuts texts between characters that stand side by side in no piece.

    No edge of the lattice crosses such a place, so the best paths of the parts
    make up that of the text, and the parts are fewer different ones than words.
    Long strings without such a place are cut where a best path has a node.
    """

    def __init__(self, pieces: Pieces) -> None:
        self.scores = {t.replace(SPACE, " "): s for t, s in zip(pieces.texts, pieces.scores, strict=True)}
        self.unknown, self.longest = pieces.unknown, max(map(len, self.scores))
        self.pairs = sorted({t[i : i + 2] for t in self.scores for i in range(len(t) - 1)})

    def nodes(self, part: str) -> list[int]:
        """Where one of the best paths through ``part`` has its nodes, the end included."""
        best, came = [0.0], [0]
        for end in range(1, len(part) + 1):
            score, start = best[-1] + self.scores.get(part[end - 1], self.unknown), end - 1
            for at in range(max(0, end - self.longest), end - 1):
                more = self.scores.get(part[at:end])
                if more is not None and best[at] + more > score:
                    score, start = best[at] + more, at
            best.append(score)
            came.append(start)
        found = [len(part)]
        while came[found[-1]]:
            found.append(came[found[-1]])
        return found[::-1]

    def shortened(self, part: str) -> list[str]:
        if len(part) <= LONG:
            return [part]
        out, start, last = [], 0, 0
        for node in self.nodes(part):
            if node - start > LONG and last > start:
                out.append(part[start:last])
                start = last
            last = node
        return [*out, part[start:]]

    @cached_property
    def joined(self) -> tuple[np.ndarray, np.ndarray]:
        """The number of each character, 0 for those in no pair, and for two numbers whether they can be joined."""
        known = sorted(set("".join(self.pairs)))
        number = np.zeros(0x110000, np.int32)
        number[[ord(c) for c in known]] = np.arange(1, len(known) + 1)
        joined = np.zeros((len(known) + 1, len(known) + 1), bool)
        for a, b in self.pairs:
            joined[number[ord(a)], number[ord(b)]] = True
        return number, joined

    def __call__(self, text: bytes) -> list[str]:
        """Parts of the text after the one space that the model puts before it."""
        if not text:
            return []
        number, joined = self.joined
        spaced = " " + text.decode("utf-8", "replace")
        codes = number[np.frombuffer(spaced.encode("utf-32-le"), np.uint32)]
        ends = [*(np.flatnonzero(~joined[codes[:-1], codes[1:]]) + 1).tolist(), len(spaced)]
        return [s for a, b in zip([0, *ends], ends, strict=False) for s in self.shortened(spaced[a:b])]


def best_paths(words: DataFrame, pieces: Pieces) -> DataFrame:
    """(word, ids) for each distinct ``word`` of ``words``: the pieces with the highest sum of scores."""
    spark = words.sparkSession
    table = spark.createDataFrame(pa.table({
        "piece": [t.replace(SPACE, " ") for t in pieces.texts], "id": pa.array(pieces.ids, pa.int32()), "score": pa.array(pieces.scores, pa.float64()),
    }))
    longest = max(map(len, pieces.texts))
    # The words are small, but what they explode into isn't: tasks are as many as keep a lattice's edges in memory.
    words = words.repartition(max(int(spark.conf.get("spark.sql.shuffle.partitions")), words.count() // WORDS_A_TASK), "word").distinct()
    starts = words.select("word", F.explode(F.sequence(F.lit(0), F.length("word") - 1)).alias("start"))
    spans = starts.select("word", "start", F.explode(F.sequence(F.lit(1), F.least(F.lit(longest), F.length("word") - F.col("start")))).alias("size"))
    parts = spans.withColumn("piece", F.substring("word", F.col("start") + 1, F.col("size")))
    as_hex = F.hex(F.encode("piece", "UTF-8"))
    byte_ids = F.array(*map(F.lit, pieces.byte_ids))
    as_bytes = F.transform(
        F.sequence(F.lit(1), F.length(as_hex), F.lit(2)),
        lambda i: F.element_at(byte_ids, F.conv(F.substring(as_hex, i, F.lit(2)), 16, 10).cast("int") + 1),
    )
    edges = parts.join(F.broadcast(table), "piece", "left").where("id is not null or size = 1").select(  # the vocabulary is fixed
        "word", (F.col("start") + F.col("size")).alias("end"), "start", F.coalesce("score", F.lit(pieces.unknown)).alias("score"),
        F.when(F.col("id").isNull(), as_bytes).otherwise(F.array("id")).alias("ids"),
    )
    lattice = edges.groupBy("word").agg(F.sort_array(F.collect_list(F.struct("end", "start", "score", "ids"))).alias("edges"))
    path = lambda score, ids: F.array(F.struct(score.alias("score"), ids.alias("ids")))

    def step(best, edge):
        """``best`` has the best path to each character so far; edges come by their end."""
        origin = F.get(best, edge["start"])
        score = origin["score"] + edge["score"]
        mine = path(score, F.concat(origin["ids"], edge["ids"]))
        return (
            F.when(F.size(best) <= edge["end"], F.concat(best, mine))
            .when(score > F.get(best, edge["end"])["score"], F.concat(F.slice(best, F.lit(1), edge["end"]), mine))
            .otherwise(best)
        )

    start = path(F.lit(0.0), F.array().cast("array<int>"))
    return lattice.select("word", F.aggregate("edges", start, step, lambda best: F.element_at(best, -1)["ids"]).alias("ids"))


def decode(ids: np.ndarray, surfaces: list[bytes]) -> str:
    """The text of piece numbers, without the space put before it."""
    return b"".join(map(surfaces.__getitem__, ids.tolist()))[1:].decode("utf-8", "replace")


def _assemble(docs: pa.Table, words: pa.Table, surfaces: list[bytes]) -> pa.Table:
    lists = words["ids"].combine_chunks()
    lists = lists if isinstance(lists, pa.ListArray) else pa.concat_arrays(lists.chunks)
    flat, edge = lists.flatten().to_numpy(), np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
    out, texts = [], []
    for row in docs["ids"]:
        w = vocabulary.numbers(row.as_py())
        n = edge[w + 1] - edge[w]
        ids = flat[np.arange(n.sum()) + np.repeat(edge[w] - np.cumsum(n) + n, n)]
        out.append(ids)
        texts.append(decode(ids, surfaces))
    return pa.table({"doc_id": docs["doc_id"], "n_tokens": pa.array([len(x) for x in out], pa.int64()), "token_ids": pa.array(out, pa.list_(pa.int32())), "decoded": pa.array(texts, pa.string())})


def encode_texts(docs: DataFrame, pieces: Pieces) -> DataFrame:
    """(doc_id, n_tokens, token_ids, decoded) of every row of ``docs`` (doc_id, text).

    ``decoded`` is the text that the numbers give back, equal to the input.
    Null and empty texts have no tokens. Each distinct word is encoded once,
    repeated rows each get their own. The time for a text grows with its length,
    even if it is one unbroken string.
    """
    encoded = vocabulary.encode(docs.select("doc_id", "text"), Cutter(pieces))
    words = vocabulary.words_of(encoded).select("chunk", "idx", "word")
    paths = written(best_paths(words.select("word"), pieces), "paths")
    known = words.join(paths, "word").drop("word")
    return vocabulary.answer(
        encoded, known, partial(_assemble, surfaces=pieces.surfaces()), "doc_id long, n_tokens long, token_ids array<int>, decoded string"
    )
