"""Documents as numbers into small vocabularies.

Whatever is computed once for a distinct word must get back to the places
where the word stands. Sending every word of every text through a shuffle
would cost many times the texts themselves. Instead documents are written in
chunks of bounded size, each with its own vocabulary: the chunk's distinct words
join with what is known of them, and one grouping by chunk brings the answers
back to its documents.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from zstandard import ZstdCompressor, ZstdDecompressor

from hotgrid.llm.common import utf8, written

#: ``first`` of words that only documents without an id have.
NO_DOC = (1 << 63) - 1
_FIELDS = pa.schema([
    ("chunk", pa.int64()), ("doc_id", pa.int64()), ("ids", pa.binary()), ("idx", pa.int32()), ("word", pa.string()), ("n", pa.int64()), ("first", pa.int64()),
])


def packed(values: np.ndarray, zstd: ZstdCompressor | None = None) -> bytes:
    """All first bytes of the numbers, then all second ones and so on, which compress better than whole numbers."""
    return (zstd or ZstdCompressor()).compress(values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes())


def unpacked(values: bytes, kind: type = np.int64) -> np.ndarray:
    """The numbers of type ``kind`` that were ``packed``."""
    size = np.dtype(kind).itemsize
    return np.frombuffer(ZstdDecompressor().decompress(values), np.uint8).reshape(size, -1).T.copy().view(kind).ravel()


def numbers(ids: bytes) -> np.ndarray:
    """The words of a document, by their numbers in its chunk."""
    return unpacked(ids, np.int32)


def _rows(size: int, rest_type: pa.DataType, **columns: pa.Array) -> pa.RecordBatch:
    fields = _FIELDS.append(pa.field("rest", rest_type))
    return pa.RecordBatch.from_arrays([columns.get(f.name, pa.nulls(size, f.type)) for f in fields], schema=fields)


def _encode(batches: Iterator[pa.RecordBatch], cut: Callable[[bytes], list[bytes] | list[str]], chunk_bytes: int) -> Iterator[pa.RecordBatch]:
    chunk, size = TaskContext.get().partitionId() << 24, 0
    number: defaultdict[bytes, int] = defaultdict()
    number.default_factory = number.__len__
    seen, first = np.zeros(0, np.int64), np.zeros(0, np.int64)
    rest, zstd = pa.null(), ZstdCompressor()

    def vocabulary() -> pa.RecordBatch:
        words = pa.array(list(number), pa.binary()).cast(pa.string())
        return _rows(
            len(words), rest, chunk=pa.array(np.full(len(words), chunk)), idx=pa.array(np.arange(len(words), dtype=np.int32)),
            word=words, n=pa.array(seen), first=pa.array(first),
        )

    for batch in batches:
        rest = batch.schema.field("rest").type
        for i in range(0, batch.num_rows, 500):
            part = batch.slice(i, 500)
            texts, counts = utf8(part.column("text")), part.column("counts").to_pylist()
            ids = [np.fromiter(map(number.__getitem__, cut(t)), np.int32) for t in texts]
            seen = np.concatenate([seen, np.zeros(len(number) - len(seen), np.int64)])
            first = np.concatenate([first, np.full(len(number) - len(first), NO_DOC)])
            for doc, x in zip(part.column("doc_id").to_pylist(), ids, strict=True):
                if doc is not None:
                    first[x] = np.minimum(first[x], doc)
            if counted := [x for x, c in zip(ids, counts, strict=True) if c]:
                seen += np.bincount(np.concatenate(counted), minlength=len(number))
            yield _rows(
                len(ids), rest, chunk=pa.array(np.full(len(ids), chunk)), doc_id=part.column("doc_id"),
                ids=pa.array([packed(x, zstd) for x in ids], pa.binary()), rest=part.column("rest"),
            )
            size += sum(map(len, texts))
            if size >= chunk_bytes:
                yield vocabulary()
                chunk, size, seen, first = chunk + 1, 0, np.zeros(0, np.int64), np.zeros(0, np.int64)
                number.clear()
    if number:
        yield vocabulary()


def encode(docs: DataFrame, cut: Callable[[bytes], list[bytes] | list[str]], counts: Column | None = None, chunk_bytes: int = 32 << 20) -> DataFrame:
    """``docs`` (doc_id, text, ...) cut into words and written in chunks.

    One row per document has its chunk, ``ids`` (the words, see ``numbers``)
    and ``rest``, its other columns. One row per distinct word of a chunk has
    its number ``idx``, the ``word``, ``n``, its occurrences in documents for
    which ``counts`` holds, and ``first``, the smallest doc_id that has it.
    """
    others = [docs[c] for c in docs.columns if c not in ("doc_id", "text")]
    rows = docs.select(
        docs["doc_id"].cast("long").alias("doc_id"), docs["text"], (F.lit(False) if counts is None else F.coalesce(counts, F.lit(False))).alias("counts"),
        F.struct(*(others or [F.lit(0).alias("none")])).alias("rest"),
    )
    schema = StructType.fromDDL("chunk long, doc_id long, ids binary, idx int, word string, n long, first long")
    schema.add("rest", rows.schema["rest"].dataType)
    return written(rows.mapInArrow(partial(_encode, cut=cut, chunk_bytes=chunk_bytes), schema), "vocabulary", by="chunk")


def words_of(encoded: DataFrame) -> DataFrame:
    """chunk, idx, word, n and first of the chunks' words."""
    return encoded.where("word is not null").select("chunk", "idx", "word", "n", "first")


def answer(encoded: DataFrame, words: DataFrame, use: Callable[[pa.Table, pa.Table], pa.Table], schema: str | StructType) -> DataFrame:
    """Bring what ``words`` (chunk, idx, ...) says of the chunks' words back to the documents.

    ``use`` gets a chunk's documents (of, doc_id, ids, rest) and the rows of its
    words in the order of their numbers, and returns rows of ``schema``.
    """
    docs = encoded.where("ids is not null").select(F.col("chunk").alias("of"), "doc_id", "ids", "rest")

    def both(left: pa.Table, right: pa.Table) -> pa.Table:
        found = use(left, right.sort_by("idx"))
        pa.default_memory_pool().release_unused()  # the worker stays and serves other steps
        return found

    return docs.groupBy("of").cogroup(words.groupBy("chunk")).applyInArrow(both, schema)
