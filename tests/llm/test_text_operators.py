"""The text operators against brute force, round trips and held-out accuracy, on
small rows made up here: nulls, empty and long texts, repeats and clashing columns."""

from __future__ import annotations

import hashlib
import os
import random
import re
import time
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from wellspring.llm import (fingerprints, language, licenses, mixing, near, passages, pieces, quality,
                            shards, topk)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, block string, shard string"


def prose(seed: int, words: int, vocabulary: int = 400) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("aeiou" if i % 2 else "bdklmnrst") for i in range(2 + rng.randrange(vocabulary) % 7))
                    for _ in range(words))


def table(spark, texts, **more):
    rows = [(i, t, "en", f"src{i % 3}", len(t or ""), "own", "own", "own") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def texts():
    base = [prose(i, 60 + 7 * i) for i in range(12)]
    edited = base[3].split()
    edited[30] = "changed"
    return [*base, base[2], " ".join(edited), None, "", "", "!!! ???", "one two", "x" * 70_000, base[5][:200] + " und so",
            "é" * 60 + base[7][40:260], "😀 " * 40, base[2]]


def test_license_expressions():
    assert licenses.postfix("MIT or (GPL-2.0 with Exc AND BSD)") == ["MIT", "GPL-2.0", "Exc", "with", "BSD", "and", "or"]
    assert licenses.evaluate("MIT OR GPL-3.0-only") == ({"mit", "gpl"}, 1.0)
    assert licenses.evaluate("MIT AND GPL-3.0-only")[1] == 0.5
    assert licenses.evaluate("GPL-2.0 WITH Classpath-exception-2.0") == ({"gpl"}, 0.75)
    for broken in ("", "MIT OR", "(MIT", "AND MIT"):
        with pytest.raises(ValueError):
            licenses.postfix(broken)


def test_license_scan_matches_word_search(spark):
    found = licenses.scan("CC-BY cc by, ALL  rights\nreserved. GNU General Public License\n"
                          "// SPDX-License-Identifier: MIT OR Apache-2.0 */")
    assert found[:5] == (19, 4, 0, 8, "cc-by,gpl,reserved")
    assert found[5] == "apache,cc-by,gpl,mit,reserved"
    rows = licenses.scan_licenses(table(spark, [None, "", "acc by accc by", "cc by by"])).collect()
    assert [(r.n_words, r.n_base, r.first_word, r.base_labels, r.score) for r in rows] == [
        (0, 0, None, "", 0.0), (0, 0, None, "", 0.0), (4, 0, None, "", 0.0), (3, 1, 0, "cc-by", 0.9)]


@pytest.mark.parametrize("text,labels,score", [
    ("Creative Commons Attribution-NonCommercial 4.0", "cc-by-nc", 0.2),
    ("Creative Commons Attribution 4.0", "cc-by", 0.9),
    ("Attribution-NoDerivatives 4.0 International", "cc-by-nd", 0.2),
    ("licence: CC BY-SA", "cc-by,cc-by-sa", 0.6),
    ("the GNU Lesser General Public License", "gpl,lgpl", 0.6),
    ("Permission is hereby granted, free of charge, to any person obtaining a copy of this", "mit", 1.0),
    ("CC BY-NC, and elsewhere CC BY", "cc-by,cc-by-nc", 0.2)])
def test_longest_phrase_names_the_licence(text, labels, score):
    assert licenses.scan(text)[5:] == (labels, score)


def test_tokens_of_any_script(spark):
    # Invented sources: equal amounts of text with spaces and without.
    rows = [(i, ("word " if i % 2 else "語言") * 60, "en", f"src{i % 2}") for i in range(400)]
    docs = spark.createDataFrame([(*r, 5) for r in rows], "doc_id long, text string, lang string, source string, tokens int")
    taken = dict(mixing.mix_sources(docs).groupBy("source").agg(F.sum("taken")).collect())
    assert 0.95 < taken["src0"] / taken["src1"] < 1.05


def test_pieces_match_the_reference_codec(spark, texts):
    model = pieces.read_model()
    own, other = pieces.PieceCodec(model), sentencepiece.SentencePieceProcessor(model_proto=model)
    rng = random.Random(3)
    odd = ["".join(rng.choice("aeinst ▁\n\t.,=-{}01😀中国 hing") for _ in range(rng.randrange(40))) for _ in range(3000)]
    for text in [*[t or "" for t in texts], *odd, *[" " * n + "x" for n in range(40)]]:
        ids = other.encode(text)
        assert own.encode(text).tolist() == ids
        assert own.decode(ids) == other.decode(ids)
    rows = pieces.encoded_digests(table(spark, texts), model).collect()
    for row in rows:
        ids = other.encode(texts[row.doc_id] or "")
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(other.decode(ids).encode()).hexdigest()


def test_very_long_runs_of_spaces():
    model = pieces.read_model()
    codec, library = pieces.PieceCodec(model), sentencepiece.SentencePieceProcessor(model_proto=model)
    for count in (*range(1, 70), 1000, 40_001):
        for text in ("a" + " " * count + "b", " " * count):
            assert codec.encode(text).tolist() == library.encode(text), count
    begin = time.process_time()
    long = codec.encode(" " * 1_000_000)
    assert time.process_time() - begin < 5 and codec.decode(long.tolist()) == " " * 1_000_000


def test_shards(spark, texts):
    df = table(spark, texts)
    rows = shards.assign_shards(df, ["doc_id"], 5).collect()
    assert len(rows) == len(texts)
    places = defaultdict(list)
    for row in rows:
        places[row.shard].append(row.slot)
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    assert max(map(len, places.values())) - min(map(len, places.values())) <= 1
    again = shards.assign_shards(df.repartition(7), ["doc_id"], 5).collect()
    assert {(r.doc_id, r.shard, r.slot) for r in rows} == {(r.doc_id, r.shard, r.slot) for r in again}
    assert shards.assign_shards(df.limit(0), ["doc_id"], 5).count() == 0


@pytest.mark.parametrize("rows", [1, 2, 3, 10, 1000, 1025])
def test_permutation_is_complete(spark, rows):
    moved = shards.permute(spark.range(rows), "id", rows, 1, "to").collect()
    assert sorted(r.to for r in moved) == list(range(rows))


def test_top_k_matches_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(0, 0.2, (900, 16)).tolist()
    vectors[7], vectors[8][3], vectors[9][2], vectors[20] = None, None, float("nan"), vectors[40]
    df = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    whole = topk.integer_vectors(df, "embedding")
    got = defaultdict(list)
    for row in topk.top_k(whole, whole.where("vec_id % 20 = 0"), 10).orderBy("query_id", "rank").collect():
        got[row.query_id].append((row.vec_id, row.score))
    table_ = {i: np.floor(np.array(v) * 64) for i, v in enumerate(vectors) if i not in (7, 8, 9)}
    for query in range(0, 900, 20):
        scores = sorted((-int(v @ table_[query]), i) for i, v in table_.items() if i != query)[:10]
        assert got[query] == [(i, -s) for s, i in scores]
    assert topk.top_k(whole.limit(0), whole.limit(0), 3).count() == 0


def test_top_k_of_repeated_ids(spark, monkeypatch):
    monkeypatch.setattr(topk, "SHARE", 4)
    vectors = spark.createDataFrame([(i, [i, 10 - i]) for i in range(1, 11)], "vec_id long, v array<long>")
    queries = spark.createDataFrame([(0, [1, 0]), (0, [0, 1]), (0, [0, 1])], vectors.schema)
    found = Counter((r.query_id, r.rank, r.vec_id, r.score) for r in topk.top_k(vectors, queries, 3).collect())
    assert found == Counter({(0, i + 1, 10 - i, 10 - i): 1 for i in range(3)} | {(0, i + 1, i + 1, 9 - i): 2 for i in range(3)})


def _similarity(a: str, b: str) -> float:
    def runs(text):
        words = re.findall(r"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", text.lower())
        return Counter(zip(*[words[i:] for i in range(5)], strict=False))
    a, b = runs(a), runs(b)
    return sum((a & b).values()) / max(1, sum((a | b).values()))


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(8)
    texts = []
    for family in range(25):
        words = prose(family, 150).split()
        for edits in (0, 1, 2, 4, 9):
            copy = list(words)
            for _ in range(edits):
                copy[rng.randrange(150)] = f"new{rng.random()}"
            texts.append(" ".join(copy))
    texts += [None, "", "one two three", "One two, three", "!!", "??"]
    classes = {r.doc_id: r.class_id for r in near.near_duplicates(table(spark, texts)).collect()}
    parent = list(range(len(texts)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i
    for i in range(125):
        for j in range(i - i % 5, i):
            if _similarity(texts[i], texts[j]) >= near.SIMILAR:
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    assert [classes[i] for i in range(125)] == [root(i) for i in range(125)]
    assert [classes[i] - 125 for i in range(125, 131)] == [0, 0, 2, 2, 4, 5]


def test_large_family_of_edited_copies(spark):
    rng = random.Random(4)
    page = [f"word{i}" for i in range(150)]
    texts = []
    for _ in range(1500):
        copy = list(page)
        for at in rng.sample(range(150), rng.randrange(7)):
            copy[at] = f"new{rng.random()}"
        texts.append(" ".join(copy))
    classes = {r.doc_id: r.class_id for r in near.near_duplicates(table(spark, texts)).collect()}
    runs = [{tuple(w[i:i + near.RUN]) for i in range(len(w) - near.RUN + 1)} for w in (re.findall(r"\w+", t) for t in texts)]
    expected = list(range(len(texts)))
    for i, own in enumerate(runs):
        for j in range(i):
            if expected[i] != expected[j] and (n := len(own & runs[j])) >= near.SIMILAR * (len(own) + len(runs[j]) - n):
                low, high = sorted((expected[i], expected[j]))
                expected = [low if root == high else root for root in expected]
    assert [classes[i] for i in range(len(texts))] == expected


def test_duplicates_dropped_once(spark, texts):
    df = table(spark, texts).withColumn("doc_id", F.when(F.col("doc_id") == 17, None).otherwise(F.col("doc_id")))
    kept = near.drop_near_duplicates(df.union(df))
    assert kept.columns == df.columns
    ids = sorted(r.doc_id for r in kept.collect() if r.doc_id is not None)
    assert ids == [i for i in range(len(texts)) if i not in (12, 13, 15, 16, 17, 23)]
    assert near.near_duplicates(df.limit(0)).count() == 0


def _without_repeats(texts):
    seen, out = {}, []
    for number, text in enumerate(texts):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - passages.LENGTH + 1):
            if seen.setdefault(data[at:at + passages.LENGTH], number) < number:
                gone[at:at + passages.LENGTH] = True
        out.append((int(gone.sum()), int((np.diff(np.append(False, gone).astype(int)) == 1).sum()),
                    hashlib.sha256(bytes(b for b, g in zip(data, gone, strict=True) if not g)).hexdigest()))
    return out


def test_cover_meets_every_distance():
    assert {(a - b) % passages.PERIOD for a in passages.COVER for b in passages.COVER} == set(range(passages.PERIOD))


def test_repeated_passages_match_brute_force(spark, texts):
    rng = random.Random(2)
    more = list(texts)
    for i in range(40):
        cuts = [rng.choice(texts[:12]) for _ in range(3)]
        more.append(prose(90 + i, 5) + "".join(c[(a := rng.randrange(len(c) - 90)):a + rng.randrange(40, 90)] for c in cuts))
    df = table(spark, more)
    rows = {r.doc_id: r for r in passages.remove_repeats(df, df.columns, text=True).collect()}
    assert [(rows[i].n_removed, rows[i].n_spans, rows[i].kept_sha256) for i in range(len(more))] == _without_repeats(more)
    assert rows[0].kept_text == more[0] and rows[0].block == "own"
    assert passages.remove_repeats(df.limit(0)).count() == 0


def test_copies_are_cut_by_row(spark):
    a, b, c, d, e = (prose(200 + i, 40) for i in range(5))
    rows = [(0, a), (5, b), (5, a), (5, c), (None, b), (None, d), (None, e), (None, d)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    left = passages.remove_repeats(df, ["doc_id"], text=True).select("doc_id", "kept_text").collect()
    expected = [(0, a), (5, b), (5, ""), (5, c), (None, ""), (None, d), (None, e), (None, d)]
    assert Counter(map(tuple, left)) == Counter(expected)


def test_packed_hashes_return():
    values = np.sort(np.random.default_rng(1).integers(0, 2 ** 60, 1001, dtype=np.uint64))
    for part in (values, values[:1], values[:0]):
        assert (passages.unpack(passages.pack(part)) == part).all()


def test_fingerprints_follow_edits(spark, texts):
    df = table(spark, texts).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = {r.doc_id: r.f for r in fingerprints.add_fingerprint(df, "text", "f").collect()}
    assert rows[2] == rows[12] == rows[23] and rows[14] == rows[15]
    shuffled = " ".join(sorted(texts[11].split()))
    trio = spark.createDataFrame([(texts[11], texts[11] + " end", shuffled)], "a string, b string, c string")
    for name in "abc":
        trio = fingerprints.add_fingerprint(trio, name, f"f{name}")
    close, far = trio.select(fingerprints.likeness("fa", "fb"), fingerprints.likeness("fa", "fc")).first()
    assert close > 0.8 > 0.2 > far


def test_next_document_wraps_around(spark, texts):
    df = table(spark, texts).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    for ranges in (1, 6):
        rows = fingerprints.with_next(df, ranges, "text", {"after": F.col("doc_id")}).collect()
        assert {r.doc_id: r.after for r in rows} == {i: (i - 1) % len(texts) for i in range(len(texts))}


def test_mixture_meets_weights_and_passes_shortages_on(spark):
    rows = [(f"{d}{i}", d, s, 10) for d, s, n in (("en", "a", 400), ("en", "b", 20), ("de", "c", 400)) for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id string, lang string, source string, tokens long")
    mix = mixing.Mixture(weights={"lang": {"en": 3, "de": 1}}, share=0.5, epochs=1)
    taken = {(r.lang, r.source): r.n for r in mixing.mix_sources(docs, mix, "tokens").groupBy("lang", "source")
             .agg(F.sum("taken").alias("n")).collect()}
    # Of 4100 tokens, English gets 3075; source b gives what it lacks to a.
    assert taken == {("en", "a"): 2875, ("en", "b"): 200, ("de", "c"): 1025}
    twice = mixing.mix_sources(docs, mixing.Mixture(share=1.5, epochs=3), "tokens")
    assert twice.agg(F.sum("taken")).first()[0] == pytest.approx(12300, abs=3)
    assert mixing.mix_sources(docs.limit(0), mix, "tokens").count() == 0


def test_quality_on_held_out_documents(spark, small):
    docs, labels = spark.read.parquet(f"{small}/documents.parquet"), spark.read.parquet(f"{small}/labels.parquet")
    scored = quality.quality_scores(spark, small).join(labels, "doc_id").where("held_out").collect()
    assert sum(r.predicted == r.quality for r in scored) >= 0.85 * len(scored)
    empty = quality.fit_quality(docs, labels.limit(0))
    assert {r.score for r in quality.score_quality(docs.limit(3), empty).collect()} == {0.5}


def test_language_on_held_out_documents(spark, small, texts):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    rows = language.language_of_documents(spark, small).join(docs.select("doc_id", "lang"), "doc_id").where("held_out").collect()
    assert sum(r.lang_pred == r.lang for r in rows) >= 0.9 * len(rows)
    model = language.train_language(docs)
    odd = language.identify_language(table(spark, [None, "", "123 !", "the of and"]), model).collect()
    assert [r.lang_pred == "und" for r in odd] == [True, True, True, False]
    assert {r.lang_pred for r in language.identify_language(docs.limit(2), language.train_language(docs.limit(0))).collect()} == {"und"}


def test_rare_languages_are_learned(spark):
    # Invented languages: one text in 2,000 is not English.
    rows = [(i, "zu xo qua " * 20 if i == 1234 else prose(i, 12), "xx" if i == 1234 else "en") for i in range(2000)]
    model = language.train_language(spark.createDataFrame(rows, "doc_id long, text string, lang string"), 60)
    assert model.languages == ("en", "xx")


def test_pipeline_keeps_columns_and_effects(spark, odd):
    import corpus_pipeline

    docs = spark.read.parquet(os.path.join(odd, "documents.parquet")).withColumn("score", F.lit("own"))
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs, columns = corpus_pipeline.stored(stage(spark, docs, odd), name), docs.columns
        assert docs.columns == columns
        assert 0 < docs.count() <= before
        before = docs.count()
    last = corpus_pipeline.encode(spark, docs, odd)
    assert last.count() == before and last.where("n_tokens != size(ids)").count() == 0
