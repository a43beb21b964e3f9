"""The Merkle manifest against one built level by level in Python; all rows are made up for the tests."""

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from hotgrid.llm import manifest

digest = lambda text: sha256(text.encode()).hexdigest()


def _tree(level):
    """The root of the nodes, and the siblings of each on the way up."""
    ways, at = [[] for _ in level], list(range(len(level)))
    while len(level) > 1:
        for way, i in zip(ways, at):
            run = i - i % 8
            way.append(("".join(level[run:i]), "".join(level[i + 1 : run + 8])))
        at = [i // 8 for i in at]
        level = [digest("".join(level[i : i + 8])) for i in range(0, len(level), 8)]
    return level[0], ways


def test_row_digest_tells_nulls_lengths_and_bytes(spark):
    rows = [(1, None, "é\n"), (None, "", None), (12, "1:a", "")]
    got = [r[0] for r in spark.createDataFrame(rows, "a long, b string, c string").select(manifest.row_digest("a", F.col("b"), "c")).collect()]
    assert got == [digest("1:1-3:é\n"), digest("-0:-"), digest("2:123:1:a0:")]


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 8, None: 1, "": 2}, {"b": 9, "é": 65, "z": 64, "Z": 63}, {"a": 513, "b": 512, "c": 4097, None: 700}])
def test_manifest_matches_one_built_in_python(spark, sizes):
    rng = random.Random(1)
    rows = [(rng.randrange(10**9), lang, digest(str(rng.random()))) for lang, n in sizes.items() for _ in range(n)]
    rng.shuffle(rows)
    groups = {lang: sorted(r for r in rows if r[1] == lang) for lang in sorted(sizes, key=lambda g: (g is not None, (g or "").encode()))}
    trees = {lang: _tree([leaf for _, _, leaf in found]) for lang, found in groups.items()}
    root, above = _tree([r for r, _ in trees.values()])
    want = {
        doc: (leaf, trees[lang][0], root, way + up)
        for (lang, found), up in zip(groups.items(), above) for (doc, _, leaf), way in zip(found, trees[lang][1])
    }
    table = spark.createDataFrame(rows, "doc_id long, lang string, leaf string").repartition(5)
    built = manifest.build_manifest(table.withColumn("root", F.lit("x")).withColumn("place", F.lit(1)).withColumn("n", F.lit(2)), "lang", "doc_id", "leaf")
    changed = F.when(F.col("doc_id") % 2 == 0, F.sha2("leaf", 256)).otherwise(F.col("leaf"))
    got = built.withColumns({"proof": manifest.siblings_digest("siblings"), "folded": manifest.root_from(changed, "siblings")}).collect()
    assert {r.doc_id: (r.leaf, r.subroot, r.root, [tuple(s) for s in r.siblings]) for r in got} == want and len(got) == len(rows)
    assert all((r.folded == r.root) == (r.doc_id % 2 == 1) and r.proof == digest("".join(a + b for a, b in want[r.doc_id][3])) for r in got)
    assert all(r.place == 1 and r.n == 2 for r in got)


def test_manifest_of_odd_rows(spark):
    rows = [(1, "a", "x"), (1, "a", "x"), (1, "a", "w"), (None, "a", "v")]
    got = manifest.build_manifest(spark.createDataFrame(rows, "id long, g string, leaf string"), "g", "id", "leaf").collect()
    assert len(got) == 4 and {r.root for r in got} == {digest("vwxx")} == {r.subroot for r in got}
    assert manifest.build_manifest(spark.createDataFrame([], "id long, g string, leaf string"), "g", "id", "leaf").count() == 0
