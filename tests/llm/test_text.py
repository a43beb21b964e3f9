"""The text operations against brute force and on odd rows; all texts here are made up for the tests."""

import os
import random
import re
from collections import Counter
from math import log10
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from hotgrid.llm import credentials, jobs, language_model, lines, mixing, pages, pieces, quality, rules, simhash, vectors
from hotgrid.llm.common import components
from hotgrid.session import job_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, bits int, size string, id long"


def _documents(spark, rows):
    """Documents with extra columns whose names the operations use themselves."""
    return spark.createDataFrame([(i, t, "en", s, len(t or ""), 0.5, 7, "x", 9) for i, t, s in rows], SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(1, 8)))
    text = lambda n: " ".join(word() for _ in range(n))
    line = "a passage that stands in more than one of the documents"
    long = text(20_000)
    rows = [
        (1, None, "a"), (2, "", "a"), (3, " \n\t ", None), (4, "one", "b"), (5, f"{line}\n{text(30)}", "b"), (6, f"{text(30)}\n{line}!", "b"),
        (7, long, "c"), (8, long, "c"), (9, long + " x", "c"), (9, long + " x", "c"), (None, "no id here", None), (None, None, None), (10, "é ﬁ 漢字 🙂\x00 a  b\n", "é"),
    ]
    return _documents(spark, rows)


def _by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_components_reach_the_smallest_id(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(100, 160)] + [(rng.randint(200, 400), rng.randint(200, 400)) for _ in range(120)] + [(500, x) for x in range(501, 700)]
    root = {}
    for a, b in links:
        root.setdefault(a, {a})
        root.setdefault(b, {b})
        both = root[a] | root[b]
        for x in both:
            root[x] = both
    got = {r["id"]: r["component_id"] for r in components(spark.createDataFrame(links, "a long, b long").repartition(5)).collect()}
    assert got == {x: min(s) for x, s in root.items() if len(s) > 1}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_simhash_groups_match_all_pairs(spark, odd):
    rows = simhash.near_duplicates(odd).collect()
    prints = [(r.doc_id, int(r.fingerprint, 16)) for r in rows]
    group = list(range(len(prints)))
    for i, (_, a) in enumerate(prints):
        for j, (_, b) in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= 4:
                group = [group[j] if g == group[i] else g for g in group]
    for r, g in zip(rows, group, strict=True):
        ids = [d for (d, _), h in zip(prints, group, strict=True) if h == g and d is not None]
        assert r.component_id == (min(ids) if ids else None)
    named = odd.withColumns({"kept": F.lit("x"), "fingerprint": F.lit(1), "component_id": F.lit(2), "_row": F.lit(3)})
    assert simhash.drop_near_duplicates(named).columns == named.columns and {r.kept for r in simhash.drop_near_duplicates(named).collect()} == {"x"}
    kept = simhash.drop_near_duplicates(odd)
    assert kept.columns == odd.columns and kept.count() == len(set(group))
    assert simhash.near_duplicates(odd.limit(0)).count() == 0


def test_line_dedup_keeps_the_first_of_each_line(spark, odd):
    got = lines.drop_repeated_lines(odd)
    assert got.columns[: len(odd.columns)] == odd.columns or set(odd.columns) <= set(got.columns)
    assert got.count() == odd.count()
    rows = _by_id(got)
    assert "passage" in rows[5].text and "passage" not in rows[6].text and rows[6].first_seen_in == [5]
    assert rows[7].n_dropped == 0 and rows[8].text == "" and rows[8].first_seen_in == [7]
    assert rows[1].text == "" and rows[4].text == "one"
    assert lines.drop_repeated_lines(odd.limit(0)).count() == 0


def test_edit_join_finds_every_pair(spark):
    rng = random.Random(5)

    def far(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            new = [i]
            for j, y in enumerate(b, 1):
                new.append(min(new[-1] + 1, row[j] + 1, row[j - 1] + (x != y)))
            row = new
        return row[-1]

    texts = {"".join(rng.choice("abc") for _ in range(rng.randint(9, 12))) for _ in range(120)}
    texts = sorted(texts | {t[:3] + "z" + t[4:] for t in texts} | {t[1:] + "q" for t in texts})
    table = spark.createDataFrame(list(enumerate(texts)), "id long, word string")
    got = {(r.a, r.b) for r in lines.near_pairs(table, 2).collect()}
    assert got == {(i, j) for i in range(len(texts)) for j in range(i + 1, len(texts)) if far(texts[i], texts[j]) <= 2}


def test_changed_words_in_long_lines_still_repeat(spark):
    rng = random.Random(12)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(rng.randint(4, 9)))
    texts, want = [], set()
    for n in (17, 30, 60, 200, 700):
        for edits in (1, n // lines.PER_EDIT, n // lines.PER_EDIT + 1):
            first = [word() for _ in range(n)]
            other = list(first)
            for i in rng.sample(range(n), edits):
                other[i] = "replacement" + word()
            if edits <= n // lines.PER_EDIT:
                want.add((len(texts), len(texts) + 1))
            texts += [" ".join(first), " ".join(other)]
    for n in (15, 16, 18, 21, 40):  # two spaces lost
        first = " ".join(word() for _ in range(n))
        want.add((len(texts), len(texts) + 1))
        texts += [first, first.replace(" ", "", 2)]
    han = "".join(chr(rng.randint(0x4E00, 0x9000)) for _ in range(100))
    want.add((len(texts), len(texts) + 1))
    texts += [han, han[:50] + "漢字漢字" + han[54:]]
    table = spark.createDataFrame(list(enumerate(texts)), "id long, word string")
    assert {(r.a, r.b) for r in lines.near_pairs(table).collect()} == want
    docs = spark.createDataFrame([(1, texts[6]), (2, texts[7])], "doc_id long, text string")
    assert [r.n_dropped for r in lines.drop_repeated_lines(docs).orderBy("doc_id").collect()] == [0, 1]


def test_short_lines_repeat_only_if_equal(spark):
    texts = ["All rights reserved.\n\nfirst\n ", "All rights reserved.\n\nAll rights reserved!\n ", "first\nsecond\nsecond"]
    got = lines.drop_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.text for r in got] == [texts[0], "\nAll rights reserved!\n ", "second"]
    assert [r.n_dropped for r in got] == [0, 1, 2] and got[2].first_seen_in == [0, 2]


def test_lines_of_one_template_are_not_gathered(spark):
    rows = [(i, f"{i * 7919 % 10**6:06d}{i * 104729 % 10**6:06d} is the number of this visit to the page") for i in range(3000)]
    found = lines.candidates(spark.createDataFrame(rows, "id long, word string").repartition(4), 2)
    assert found.distinct().count() < 3000 * 3000 / 4
    found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "collect_" not in plan and "Join" in plan and "ReusedExchange" in plan


def test_texts_of_lines_are_not_shuffled_to_learn_their_group(spark, monkeypatch):
    plans, write = {}, lines.written

    def noting(df, name, by=None):
        plans[name] = df._jdf.queryExecution().executedPlan().toString()
        return write(df, name, by)

    monkeypatch.setattr(lines, "written", noting)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        texts = [f"a line of this page that others have with another number {i}" for i in range(9)]
        got = lines.drop_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert sum(r.n_dropped for r in got) == 8
    assert "Bucketed: true" in plans["keys"]


def test_tables_of_no_further_use_are_deleted(spark):
    folder = Path(job_dir(spark, "llm"))
    there = lambda: {(p.parent.name, p.name) for p in folder.glob("*/*")}
    before, entries = there(), spark.catalog.listTables()
    texts = [f"a line of this page that others have with another number {i}" for i in range(9)]
    got = lines.drop_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert sorted(name for name, _ in there() - before) == ["lines", "vocabulary"]
    assert len(spark.catalog.listTables()) == len(entries) + 1
    assert sum(r.n_dropped for r in got.collect()) == 8


def test_pieces_give_the_text_back_and_the_best_path(spark, odd):
    from sentencepiece import SentencePieceProcessor

    path = jobs.tokenizer_path()
    got = pieces.encode_texts(odd, pieces.Pieces.load(path)).collect()
    want = sorted((r.doc_id or 0, r.text or "") for r in odd.collect())
    assert sorted((r.doc_id or 0, r.decoded) for r in got) == want
    raw = open(path, "rb").read()
    at = raw.rindex(b"\x18\x02 ")  # the model type: the same pieces, read as a unigram model
    model = SentencePieceProcessor(model_proto=raw[:at] + b"\x18\x01" + raw[at + 2 :])
    total = lambda ids: sum(model.get_score(i) for i in ids)
    for r in got:
        assert total(r.token_ids) >= total(model.encode(r.decoded)) - 1 or len(r.decoded) > 1000 or "🙂" in r.decoded
    assert pieces.encode_texts(odd.limit(0), pieces.Pieces.load(path)).count() == 0


def test_unbroken_strings_are_encoded_in_linear_time(spark):
    import time

    found = pieces.Pieces.load(jobs.tokenizer_path())
    cut = pieces.Cutter(found)
    score = lambda part: sum(cut.scores.get(part[a:b], cut.unknown) for a, b in zip([0, *cut.nodes(part)], cut.nodes(part)))
    rng = random.Random(14)
    for part in ("=" * 300, "-" * 77 + "a" * 200, "".join(rng.choice("abcdeABCDE0123+/") for _ in range(500)), "🙂" * 70):
        parts = cut.shortened(part)
        assert "".join(parts) == part and max(map(len, parts)) <= pieces.LONG and sum(map(score, parts)) == pytest.approx(score(part))
    texts = ["=" * 100_000, " " * 3000 + "a" * 3000, "".join(rng.choice("abcdeABCDE0123+/") for _ in range(20_000))]
    begin = time.monotonic()
    got = pieces.encode_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), found).orderBy("doc_id").collect()
    assert [r.decoded for r in got] == texts and time.monotonic() - begin < 120


def test_mix_meets_its_targets(spark, odd):
    mixed = mixing.mix_sources(odd).collect()
    assert len(mixed) == odd.count()
    taken, target = {}, {}
    for r in mixed:
        assert 0 <= r.taken <= 3 * r.size
        taken[r.source] = taken.get(r.source, 0) + r.taken
        target[r.source] = r.target
    longest = {s: max(r.size for r in mixed if r.source == s) for s in taken}
    assert all(abs(taken[s] - target[s]) <= longest[s] / 2 + 1 for s in taken) and all(r.taken % max(1, r.size) == 0 for r in mixed)
    assert abs(sum(target.values()) - sum(r.size for r in mixed)) < 1
    again = mixing.mix_sources(odd.repartition(3)).collect()
    key = lambda r: (r.doc_id or 0, r.size, r.taken)
    assert sorted(map(key, again)) == sorted(map(key, mixed))
    docs = mixing.repeated(mixing.mix_sources(odd.drop("size"), with_text=True))
    assert sum(len((r.text or "").split()) for r in docs.collect()) == sum(r.taken for r in mixed)
    assert mixing.mix_sources(odd.limit(0)).count() == 0


def test_targets_are_cut_and_shared_anew(spark):
    sizes = {"a": 1000, "b": 10, "c": 400, None: 5}
    got = {r.source: r.target for r in mixing.source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()}
    weight, left, free = {"a": 1, "b": 2, "c": 3, None: 1}, sum(sizes.values()), set(sizes)
    want = {}
    while over := {s for s in free if left * weight[s] / sum(weight[x] for x in free) > 3 * sizes[s]}:
        for s in over:
            want[s] = 3 * sizes[s]
            left -= want[s]
        free -= over
    want |= {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
    assert got == pytest.approx(want)


def test_language_model_is_a_distribution_and_learns(spark, odd):
    rng = random.Random(9)
    vocabulary = [f"w{i}" for i in range(60)]
    docs = spark.createDataFrame([(i, " ".join(rng.choices(vocabulary, [1 / (k + 1) for k in range(60)], k=40))) for i in range(200)], "doc_id long, text string")
    got = language_model.score_texts(docs, F.col("doc_id") < 150).collect()
    held_out = [r for r in got if r.doc_id >= 150]
    assert len(got) == 200 and all(r.n_tokens == 41 and r.train_tokens == 150 * 41 for r in got)
    assert np.mean([r.score / r.n_tokens for r in held_out]) > -np.log10(61)
    rows = language_model.score_texts(odd, F.col("doc_id") != 4).collect()
    assert len(rows) == odd.count() and all(np.isfinite(r.score) and r.score <= 0 for r in rows)
    assert language_model.score_texts(odd.limit(0), F.lit(True)).count() == 0


def test_language_model_knows_the_order_of_words(spark):
    rng = random.Random(10)
    ring = [f"w{i}" for i in range(30)]
    turn = lambda k: ring[k:] + ring[:k]
    texts = [" ".join(turn(rng.randrange(30))) for _ in range(100)]
    mixed = rng.sample(ring, 30)
    docs = spark.createDataFrame(list(enumerate([*texts, " ".join(turn(7)), " ".join(mixed)])), "doc_id long, text string")
    got = _by_id(language_model.score_texts(docs, F.col("doc_id") < 100))
    assert got[100].base_score == pytest.approx(got[101].base_score) and got[100].score > got[101].score + 20


def test_pairs_of_words_are_packed_in_blocks(spark, monkeypatch):
    """Made-up texts of nearly as many different pairs as words: no table has a row for each, and blocks give the scores of one."""
    rng = random.Random(11)
    words = [f"w{i}" for i in range(300)]
    docs = spark.createDataFrame([(i, " ".join(rng.choices(words, k=200))) for i in range(200)], "doc_id long, text string").coalesce(2)
    whole = _by_id(language_model.score_texts(docs, F.col("doc_id") < 150))
    rows, write = [], language_model.written

    def counted(df, *args, **more):
        found = write(df, *args, **more)
        rows.append(found.count())
        return found

    monkeypatch.setattr(language_model, "written", counted)
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 8000)
    cut = _by_id(language_model.score_texts(docs, F.col("doc_id") < 150))
    assert max(rows) < 2000
    for i, r in whole.items():
        assert cut[i].base_score == pytest.approx(r.base_score) and cut[i].n_known == r.n_known
        assert cut[i].score == pytest.approx(r.score, rel=0.02)


def test_quality_is_learned_from_labels(spark, odd):
    rng = random.Random(4)
    good = lambda: " ".join(rng.choice(["river", "stone", "letter", "garden", "window"]) + "ing" * rng.randint(0, 1) for _ in range(40))
    bad = lambda: " ".join(rng.choice(["WIN", "FREE", "CASH"]) + "!!" for _ in range(40))
    docs = spark.createDataFrame([(i, bad() if i % 4 == 0 else good()) for i in range(240)], "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 4 != 0).cast("int").alias("quality"))
    model = quality.fit_quality(docs, labels.where("doc_id < 160"))
    rows = quality.score_quality(docs.where("doc_id >= 160"), model).collect()
    assert np.mean([(r.score >= 0.7) == (r.doc_id % 4 != 0) for r in rows]) > 0.95
    scored = quality.score_quality(odd, model)
    assert scored.count() == odd.count() and all(0 <= r.score <= 1 for r in scored.collect())
    none = quality.fit_quality(docs, labels.limit(0))
    assert all(r.score >= 0.7 for r in quality.score_quality(odd, none).collect())


def test_rules_are_learned_and_counts_are_exact(spark, odd):
    rng = random.Random(6)
    texts = [" ".join("".join(rng.choice("abcde") for _ in range(5)) + ("###" if i % 5 == 0 else "") for _ in range(50)) for i in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    measured = rules.measure(docs)
    found = rules.fit_rules(measured, docs.select("doc_id", (F.col("doc_id") % 5 != 0).cast("int").alias("quality")))
    assert found and all(r.kept == (r.doc_id % 5 != 0) for r in rules.apply_rules(measured, found).collect())
    eight = "a b c d e f g h"
    row = rules.measure(spark.createDataFrame([(1, f"{eight} x {eight}\nsame é\n\nsame é\n \n#*")], "doc_id long, text string")).first()
    assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (22, 29, 2, 1, 16)
    assert rules.apply_rules(rules.measure(odd), found).count() == odd.count()


def test_groups_of_near_lines_match_all_pairs(spark):
    """Groups found by way of the smallest line are those of all pairs, over made-up lines with changed characters and words."""
    rng = random.Random(12)
    word = lambda: "".join(rng.choice("abcdef") for _ in range(rng.randint(2, 7)))
    rows = []
    for size in (9, 9, 14, 20, 40):
        line = [word() for _ in range(size)]
        for _ in range(40):
            changed = [*line]
            for _ in range(rng.randint(0, 3)):
                changed[rng.randrange(size)] = word()
            rows.append(" ".join(changed))
    rows = sorted(set(rows))
    rng.shuffle(rows)
    label = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if label[i] != label[j] and lines.alike(rows[i], rows[j], 2):
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    want = {i: x for i, x in enumerate(label) if label.count(x) > 1}
    table = spark.createDataFrame(list(enumerate(rows)), "id long, word string")
    assert {r.id: r.component_id for r in lines.near_groups(table).collect()} == want
    assert len(set(want.values())) > 3


def test_base_scores_match_a_plain_count(spark, odd):
    rows = [(r.doc_id, r.text) for r in odd.where("doc_id is not null").collect()]
    tokens = lambda t: [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), ""]
    counted = Counter(w for i, t in rows if i % 3 for w in tokens(t))
    n, types = counted.total(), len(counted)
    want = sorted((i, len(w), sum(x in counted for x in w), n, round(sum(log10((counted[x] + 1) / (n + types + 1)) for x in w), 6)) for i, w in ((i, tokens(t)) for i, t in rows))
    scored = language_model.score_texts(odd.where("doc_id is not null"), F.col("doc_id") % 3 != 0).collect()
    assert sorted((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in scored) == want
    assert all(r.score < 0 for r in scored)


def test_secrets_of_fixed_and_learned_formats(spark, odd):
    rng = random.Random(8)
    # Made-up credentials.
    make = lambda: "".join(rng.choice("ABCDEFGH") + rng.choice("0123456789") for _ in range(10))
    docs = spark.createDataFrame([(i, f"some words here token = \"{make()}\" and more of them") for i in range(200)], "doc_id long, text string")
    model = credentials.fit_secrets(docs)
    bare = make()
    text = f"é plain {bare} and somethingelse.2020 or mail7.example.com"
    got = credentials.find_secrets(spark.createDataFrame([(1, text)], "doc_id long, text string"), model).first()
    assert got.base == [] and [(s.start, s.end) for s in got.spans] == [(8, 8 + len(bare))]
    fixed = credentials.base_spans("token=short secret: 'abcdefABCDEF' AKIA" + "A" * 14 + " " + "0f" * 8)
    assert [k for k, _, _ in fixed] == ["assign", "access", "hex"]
    assert credentials.base_spans("password=token:ABCDEFGHIJKLMNOP") == []
    assert credentials.find_secrets(odd, credentials.fit_secrets(odd)).count() == odd.count()


def test_credentials_without_digits_are_told_from_words_and_numbers(spark):
    rng = random.Random(5)
    # Made-up credentials of letters alone.
    make = lambda: "".join(rng.choice("ABCDEFGH") + rng.choice("abcdefgh") for _ in range(10))
    words = "an INTERNATIONAL agreement of 201411030915 about telecommunication by McDonald and JavaScript"
    docs = spark.createDataFrame([(i, f"{words} secret: {make()} {words}") for i in range(200)], "doc_id long, text string")
    model = credentials.fit_secrets(docs)
    bare = make()
    base, spans = credentials.spans_of(f"{words} {bare}, {words}", model)
    assert base == [] and spans == [("assign", len(words) + 1, len(words) + 1 + len(bare))]


def test_fixed_credentials_match_the_literal_patterns():
    """The quick searches find what the patterns say, over made-up texts full of near misses."""
    rng = random.Random(6)
    parts = ["password", "api_key", "APIKEY", "Secret", "token", '"', "'", " ", ":", "=", "\t", "AKIA", "A" * 13, "Z9" * 7, "0f" * 7, "deadbeef", "x", "é", "\u017f", "."]
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 14)))
        want = [("assign", m.start(), m.end()) for m in assign.finditer(text) if len(m[2]) >= 12]
        want += [("access", m.start(), m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
        want += [("hex", m.start(), m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
        assert credentials.base_spans(text) == want


def test_vector_links_match_all_pairs(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 16))
    x = np.concatenate([rng.normal(size=(80, 16)), centres.repeat(12, 0) + rng.normal(size=(144, 16)) * rng.choice([0.02, 0.3, 0.5], (144, 1))]).astype(np.float32)
    rows = [(i, v.tolist(), 0) for i, v in enumerate(x)]
    rows += [(900, None, 0), (901, [], 0), (902, [0.0] * 16, 0), (903, [float("nan")] * 16, 0), (904, [1.0, 2.0], 0), (905, [2.0, 4.0], 0), (0, x[0].tolist(), 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, n int")
    u = x.astype(float) / np.linalg.norm(x.astype(float), axis=1)[:, None]
    near = (u @ u.T >= 0.9) & ~np.eye(len(u), dtype=bool)
    label = np.arange(len(u))
    for _ in label:
        label = np.minimum(label, np.where(near, label, len(u)).min(1))
    for block in (4096, 40):
        got = {r.vec_id: r for r in vectors.near_vectors(table, 0.9, block=block).collect()}
        assert len(got) == len(x) + 6
        assert [got[i].n_links for i in range(len(x))] == near.sum(1).tolist()
        assert [got[i].component_id for i in range(len(x))] == label.tolist()
        assert [got[i].n_links for i in range(900, 906)] == [0, 0, 0, 0, 1, 1] and got[905].component_id == 904
    assert vectors.near_vectors(table.limit(0)).count() == 0


def test_vector_groups_all_meet_with_few_copies_at_a_time(spark):
    groups, rounds = 21, 11
    trees = spark.createDataFrame([(16, 0, g, groups, b"") for g in range(groups)], "dims int, cell int, group long, groups int, tree binary")
    met = Counter()
    for number in range(rounds):
        rows = vectors.meetings(trees, number, rounds).collect()
        assert max(Counter(r.group for r in rows).values()) <= vectors.COPIES
        met.update((r.a, r.b) for r in rows)
    assert met == {(a, b): 1 if a == b else 2 for a in range(groups) for b in range(a, groups)}


def test_page_text_without_what_surrounds_it(spark):
    page = """<html><head><title>T</title><style>p{}</style></head><body><div id="header"><p>The best site for all news of the day.</p></div>
    <ul class="menu"><li><a href="/">Home</a></li><li><a href="/n">News</a></li></ul><div class="cookie-notice"><p>We use cookies on this site, please accept.</p></div>
    <div class="post-body"><h2>A title</h2><p>First part, <b>bo</b>ld &amp; long enough to be read by all.</p><p>Short.</p><p>Last &#8212; part\n of  it.</p></div>
    <div class="sidebar"><p>Read this other story as well, it is long enough too.</p></div><form><label>Your name</label></form>
    <section id="comments"><p>I like this very much, thank you, dear author.</p></section><footer>All rights reserved.</footer></body></html>"""
    rows = [(1, "u", page), (2, None, None), (3, "u", ""), (4, "u", "just text"), (5, "u", "<div <p>< & <script>never closed")]
    got = {r.page_id: r.text for r in pages.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[1] == "A title First part, bold & long enough to be read by all. Short. Last — part of it."
    assert got[2] == got[3] == "" and got[4] == "just text" and len(got) == 5


def test_page_text_after_unseen_elements_left_open():
    text = "This part is long enough to be read by all who come here."
    for page in (
        f"<html><head><title>T</title><meta charset=utf-8><body><p>{text}", f"<head><style>p{{}}</style><p>{text}</p>", f"<head><title>T</title>{text}",
        f"<body><svg/><p>{text}</p>", f"<div><svg viewBox='0 0 1 1' /></div><p>{text}</p>", f"<svg><path d='M0'/><title/><text>no</text><p>{text}</p>",
        f"<div><button>Menu</div><p>{text}</p>", f"<div><select><option>One<option>Two</div><p>{text}</p>", f"<p>{text}<svg><g><path></g></svg></p><button>No</button>",
    ):
        assert pages.main_text(page) == text, page
    assert [b.text for b in pages.blocks_of("<p>one <svg><g><text>no</text></g></svg>and <button><div>no</div></button>two")] == ["one and two"]


def test_page_text_in_wrappers_named_after_the_layout():
    text = "This part is long enough to be read by all who come here, and it says what the page is about."
    for wrapper in ('div class="has-sidebar"', 'div class="no-sidebar wide"', 'div id="pageWithHeader"', 'div class="content-sidebar-wrap"', 'form id="all"'):
        tag = wrapper.split()[0]
        for inner in ("article", "main"):
            aside = '<div class="sidebar"><article><a href="/">Another story of the day</a></article></div><div id="comments"><article><p>Thank you, dear author.</p></article></div>'
            assert pages.main_text(f"<{wrapper}><{inner}><p>{text}</p></{inner}>{aside}</{tag}>") == text, (wrapper, inner)
    assert pages.main_text(f'<div class="with-header"><p>{text}</p></div>') == text
    assert pages.main_text(f'<div style="display: none"><main><p>{text}</p></main></div>') == ""


def test_page_text_in_wrappers_that_mention_other_things():
    text = "This part is long enough to be read by all who come here, and it says what the page is about. " * 3
    for name in ("content tags-politics", "search-engine-news", "post social", "share-price-story", "comment-on-europe", "newsletter-archive-2015"):
        for page in (f'<div class="{name}"><p>{text}</p></div>', f'<article><div class="{name}"><p>{text}</p></div></article>'):
            assert pages.main_text(page) == text.strip(), page[:60]
    for name in ("share-buttons", "cookie-notice-box", "post-comments", "site-footer", "comment-list", "main-nav", "sidebar-content", "ad", "ads top"):
        assert pages.main_text(f'<article><p>{text}</p></article><div class="{name}"><p>{text}</p></div>') == text.strip(), name
    between = "".join(f"<p>Sentence number {i} of the page, with enough words to be read.</p><p><a href='/'>More</a></p>" for i in range(300))
    assert pages.main_text(between).count("Sentence") == 300 and "More" not in pages.main_text(between)


def test_minimum_cut_is_minimal():
    rng = random.Random(7)
    for _ in range(200):
        n = rng.randint(1, 8)
        odds = [rng.uniform(-3, 3) for _ in range(n)]
        edges = [(a, b, rng.uniform(0, 2)) for a in range(n) for b in range(a) if rng.random() < 0.5]
        cost = lambda s: sum(max(0, o) if not x else max(0, -o) for o, x in zip(odds, s)) + sum(c for a, b, c in edges if s[a] != s[b])
        best = min(cost([m >> i & 1 for i in range(n)]) for m in range(1 << n))
        assert cost(pages.minimum_cut(odds, edges)) == pytest.approx(best)


def test_jobs_agree_with_their_tables(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    n = spark.read.parquet(f"{folder}/documents.parquet").count()
    for job in (jobs.score_document_quality, jobs.judge_documents_by_rules, jobs.scan_documents_for_secrets, jobs.mix_document_sources):
        assert job(spark, folder).count() == n
