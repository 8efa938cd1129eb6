"""The corpus operators on small tables against brute force, round trips and held-out labels."""

from __future__ import annotations

import hashlib
import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from riskframe.llm import chat, exact_dedup, mixing, packing, passages, quality, token_files, toxicity, vector_search
from riskframe.llm.tokens import TextEncoder, tokenizer_json

SCHEMA = "doc_id long, text string, source string, row string, id long, key string, epoch string"


def words(seed, n):
    draw = random.Random(seed)
    return " ".join(draw.choice("an ba co du el fi go ha".split()) + str(draw.randrange(400)) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Made up for the test: copies, near copies, missing, empty and very long texts, clashing column names."""
    base = words(1, 200)
    texts = [base, base.replace(" ", "\t\n "), base.upper(), base + " end", base[: len(base) // 2], None, "", " ", "one", "one",
             "four words are here", words(2, 9000), "é ́x  0 7\n", base, words(3, 300), words(3, 300) + " x", None]
    made = [(i, t, [None, "a", "b"][i % 3], "r", i, None, "e") for i, t in enumerate(texts)]
    return [*made, made[0], (None, "no id", None, None, None, None, None), (None, None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def ids(name, text, end):
    tokenizer = Tokenizer.from_str(tokenizer_json(name))
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, end]


def test_cached_encoding_equals_the_tokenizer():
    texts = ["", " a b", "a  b", "x \n y 0 7 0", "don't 's 0.", "word, word. Word!", "\0a b", "1\n2 0\n3", "a ", "10 0 20"]
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        encoder = TextEncoder(tokenizer_json(name))
        assert [np.frombuffer(b, "<u4").tolist() for b in encoder.encode(texts)] == [ids(name, t, 0)[:-1] for t in texts]


def test_encoding_equals_the_tokenizer_for_all_of_unicode():
    draw = random.Random(8)
    ranges = [(0x20, 0x7F), (0x80, 0x250), (0x300, 0x370), (0x370, 0x530), (0x590, 0x700), (0x900, 0xE00), (0x1E00, 0x2070), (0xF900, 0xFB50), (0x1F300, 0x1F650)]
    texts = ["ALİ, geldi", "a<|endoftext|>b", "x <|startoftext|> <|endoftext|>. y", "<|EndOfText|>!", "ALİ. ALİ", "e\u0301. E\u0301,"]
    for _ in range(3000):
        word = [chr(draw.randrange(*draw.choice(ranges))) for _ in range(draw.randint(1, 12))]
        texts.append(" ".join(["".join(word) + draw.choice(".,;:!?") for _ in range(2)]) + draw.choice(["", "\n", " a."]))
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        tokenizer, encoder = Tokenizer.from_str(tokenizer_json(name)), TextEncoder(tokenizer_json(name))
        want = [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
        got = [np.frombuffer(b, "<u4").tolist() for b in encoder.encode(texts)]
        assert [t for t, a, b in zip(texts, got, want, strict=True) if a != b] == []


def test_packing_holds_every_id_once(docs, empty, rows):
    tokenizer = tokenizer_json("byte_bpe_50k.json")
    packed = packing.pack_documents(docs, tokenizer, capacity=256).collect()
    found = {}
    for r in packed:
        found.setdefault((r["doc_id"], r["piece"]), []).append(np.frombuffer(r["ids"], "<u4").tolist())
    for i, text, *_ in rows[1:-3]:
        pieces = [found[i, p][0] for p in range(sum(k == i for k, _ in found))]
        assert sum(pieces, []) == ids("byte_bpe_50k.json", text, 0) and all(len(p) == 256 for p in pieces[1:])
    places = {}
    for r in packed:
        places.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for filled in places.values():
        at = 0
        for offset, length in sorted(filled):
            assert offset == at
            at += length
        assert at <= 256
    assert packing.pack_documents(empty, tokenizer).count() == 0


def test_packing_comes_close_to_the_bound():
    counts = np.bincount(np.random.default_rng(0).integers(1, 65, 20_000), minlength=65)
    plan = packing.pack_histogram(counts, 64)
    assert (np.bincount(np.concatenate([np.repeat(c, n) for c, n in plan]), minlength=65) == counts).all()
    assert sum(n for _, n in plan) <= 1.01 * packing.fewest_possible(counts, 64)


def test_exact_copies_by_grouping(docs, empty, rows):
    norm = [re.sub(r"[\x20\x09-\x0D]+", " ", r[1] or "") for r in rows]
    marked = exact_dedup.mark_copies(docs).collect()
    for r in marked:
        assert r["group_size"] == sum(hashlib.sha256(n.encode()).hexdigest() == r["text_sha256"] for n in norm)
    assert sum(r["kept"] for r in marked) == len(set(norm)) == exact_dedup.drop_copies(docs).count()
    assert {r["keep_id"] for r in marked if r["doc_id"] in (0, 1, 13)} == {0}
    assert exact_dedup.drop_copies(docs).columns == docs.columns
    assert exact_dedup.mark_copies(empty).count() == exact_dedup.drop_copies(empty).count() == 0


def test_token_files_round_trip(spark, docs, empty, rows, tmp_path):
    token_files.write_tokens(docs, str(tmp_path / "t"), tokenizer_json("word_bpe_49k.json"), 1, 49408)
    back = sorted(token_files.read_tokens(spark, str(tmp_path / "t")).collect(), key=lambda r: r["start"])
    texts = {r[0]: r[1] for r in rows[:-2]}
    at = 0
    for r in back:
        assert r["start"] == at
        at += r["n_tokens"]
        if r["doc_id"] is not None:
            assert np.frombuffer(r["ids"], "<u4").tolist() == ids("word_bpe_49k.json", texts[r["doc_id"]], 1)
    assert [r["doc_id"] for r in back if r["doc_id"] is not None] == sorted(r[0] for r in rows if r[0] is not None)
    block = spark.read.parquet(str(tmp_path / "t")).orderBy(F.desc(F.size("doc_ids"))).first().asDict()
    whole = token_files.decode_range(block, 0, sum(block["lengths"]))
    assert token_files.decode_range(block, 5, 17).tolist() == whole[5:17].tolist()
    token_files.write_tokens(empty, str(tmp_path / "e"), tokenizer_json("word_bpe_49k.json"), 1, 49408)
    assert token_files.read_tokens(spark, str(tmp_path / "e")).count() == 0


def test_top_k_by_computing_all_products(spark):
    draw = np.random.default_rng(3)
    vectors = [[float(x) for x in draw.normal(size=6)] for _ in range(300)]
    vectors[7] = vectors[8] = vectors[20]
    made = [(i, v) for i, v in enumerate(vectors)] + [(300, None), (301, [1.0, None]), (302, [float("nan")] * 6), (None, vectors[0])]
    table = spark.createDataFrame(made, "vec_id long, embedding array<double>")
    found = vector_search.top_k(table, F.col("vec_id") % 20 == 0, k=5).collect()
    whole = np.floor(1024 * np.array(vectors)).astype(int)
    want = {(q, n + 1, int(j), int(whole[q] @ whole[j])) for q in range(0, 300, 20)
            for n, j in enumerate([j for j in np.lexsort((np.arange(300), -(whole @ whole[q]))) if j != q][:5])}
    assert {tuple(r) for r in found} == want
    assert vector_search.top_k(table.limit(0), F.lit(True)).count() == 0


def test_chat_round_trip(spark):
    # Made up for the test: turns that hold control strings, share beginnings, repeat or lack values.
    odd = ["<|end|>", "\\<|user|>\\", "<", "", None, "a<|b"]
    made = [(c, t, ["user", "assistant"][t % 2], odd[(c * (t > 1) + t) % 6]) for c in range(12) for t in range(5)] + [(3, None, None, "x"), (3, 1, "user", "y")]
    table = spark.createDataFrame(made, "conv_id long, turn long, role string, text string")
    sequences = chat.format_conversations(table, capacity=400)
    for r in chat.restore_conversations(sequences).collect():
        want = sorted((m for m in made if m[0] == r["conv_id"]), key=lambda m: (m[1] is not None, m[1] or 0, m[2] or "", m[3] or ""))
        assert [(t["role"], t["text"]) for t in r["turns"]] == [(m[2] or "", m[3] or "") for m in want]
        assert all(t["in_loss"] == (t["text"] if t["role"] == "assistant" else "") for t in r["turns"])
    assert sequences.agg(F.sum(F.size("nodes"))).first()[0] < len(made)
    assert chat.format_conversations(table.limit(0)).count() == 0


def test_mixing_keeps_all_and_repeats_small_sources(spark, docs, empty):
    made = [(i, words(i, 20), "big" if i % 10 else "small") for i in range(2000)]
    mixed = mixing.mix_sources(spark.createDataFrame(made, "doc_id long, text string, source string"), max_epochs=2.0)
    count = {r["source"]: (r["n"], r["d"]) for r in mixed.groupBy("source").agg(F.count("*").alias("n"), F.countDistinct("doc_id").alias("d")).collect()}
    assert count["big"] == (1800, 1800)
    assert count["small"][1] == 200 and 395 <= count["small"][0] <= 400
    assert mixing.mix_sources(docs).filter("epoch = 0").count() == docs.count()
    assert mixing.mix_sources(empty).count() == 0


def test_classifiers_tell_held_out_texts_apart(spark, docs, empty):
    made = [(i, words(i, 60) + (" vile" if i % 2 else "") + (" ###" * 40 if i % 3 == 0 else ""), i % 2, int(i % 3 != 0)) for i in range(600)]
    table = spark.createDataFrame(made, "doc_id long, text string, toxic int, good int")
    train, test = table.filter("doc_id < 400"), table.filter("doc_id >= 400")
    model = toxicity.fit(train.withColumnRenamed("toxic", "label"))
    assert toxicity.score(test, model).filter((F.col("score") >= 0.7) != (F.col("toxic") == 1)).count() <= 10
    assert toxicity.score(docs, model).filter(F.col("score").between(0, 1)).count() == docs.count()
    assert toxicity.score(empty, toxicity.fit(train.limit(0).withColumnRenamed("toxic", "label"))).count() == 0
    measured = quality.measure(table).join(table, "doc_id")
    judge = quality.fit(measured.filter("doc_id < 400").withColumnRenamed("good", "label"))
    assert quality.score(measured.filter("doc_id >= 400"), judge).filter((F.col("score") >= 0.5) != (F.col("good") == 1)).count() <= 4
    assert quality.score(quality.measure(docs), judge).filter(F.col("score").between(0, 1)).count() == docs.count()


def test_common_words_and_stretches_by_brute_force():
    draw = random.Random(5)
    for _ in range(200):
        a, b = ([draw.randrange(4) for _ in range(draw.randrange(9))] for _ in range(2))
        longest = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, j in np.ndindex(len(a), len(b)):
            longest[i + 1, j + 1] = longest[i, j] + 1 if a[i] == b[j] else max(longest[i, j + 1], longest[i + 1, j])
        pairs = passages.common_words(a, b)[::-1]
        assert len(pairs) == longest[-1, -1] and all(a[i] == b[j] for i, j in pairs)
        assert all(p[0] < q[0] and p[1] < q[1] for p, q in zip(pairs, pairs[1:]))
    match = np.array([-1] * 3 + [0] * 9 + [-1] + [0] * 6 + [-1] * 5 + [0] * 4)
    assert passages.stretches(match) == [(3, 19), (24, 28)]


@pytest.mark.parametrize("size", [5, 64, 1 << 20])
def test_word_hashes_tell_words_apart_in_parts_of_any_size(monkeypatch, size):
    monkeypatch.setattr(passages, "HASHED", size)
    # Made up for the test: white space of all kinds, missing and empty texts, anagrams and a word longer than a part.
    texts = [" ab\tba  AB\x0b", None, "", "É é e\u0301\nab", "x" * 99, words(4, 900), " ", "aab aba baa \ud800", None]
    split = [(t or "").encode("utf-8", "surrogatepass").lower().split() for t in texts]
    hashed = passages.word_hashes(texts)
    assert [len(h) for h in hashed] == [len(w) for w in split]
    pairs = {(w, int(h) & 0xFFFFFFFF) for ws, hs in zip(split, hashed, strict=True) for w, h in zip(ws, hs, strict=True)}
    assert len(pairs) == len({w for w, _ in pairs}) == len({h for _, h in pairs})


def test_alignment_follows_changed_words():
    here, there = np.arange(40, dtype=np.uint32), np.arange(40, dtype=np.uint32)
    there[[12, 30]] = 99
    match = passages.align(here, np.insert(there, 25, 98), [15], [15])
    assert match.tolist() == [-1 if i in (12, 30) else i + (i >= 25) for i in range(40)]


def test_seeds_take_few_bytes_and_keep_their_places():
    words = np.random.default_rng(1).integers(0, 2**63, 20_000).astype(np.uint64)
    batch = pa.RecordBatch.from_pylist([{"key": 7, "text": " ".join(map(str, words)), "parts": [{"first": 0, "end": 2**31 - 1}]}])
    [rows] = passages._seed_rows(8, passages.SEED)([batch])
    places = np.concatenate([passages.from_bytes(v, "<i4") for v in rows.column("at").to_pylist()])
    assert sorted(places) == list(range(len(words) - passages.SEED + 1))
    packed = sum(len(pa.compress(v, "lz4", asbytes=True)) for c in ("seed", "key", "times", "at") for v in rows.column(c).to_pylist())
    assert packed < 7 * len(words)
    copy = rows.set_column(2, "key", pa.array([passages.by_byte(np.array([8])) for _ in range(rows.num_rows)]))
    matched = passages._match_rows([rows, copy])
    found = pa.Table.from_batches(matched).to_pydict()
    assert set(found["key"]) == {8} and set(found["source"]) == {7}
    assert found["at"] == found["source_at"] and sorted(found["at"]) == sorted(places)


def test_chains_keep_moved_passages_apart():
    assert sorted(passages.chains([0, 9, 20, 30, 400], [50, 60, 0, 12, 420])) == [[0, 1], [2, 3], [4]]


def test_repeated_passages_are_found_with_changes(spark, docs, empty):
    # Made up for the test: a passage of 60 words in many texts, once with two words changed, once in two halves.
    shared = words(50, 60).split()
    changed = [w if i not in (20, 41) else "new" for i, w in enumerate(shared)]
    around = {i: (words(100 + i, 90), words(200 + i, 70)) for i in range(40)}
    made = [(i, " ".join([a, *(changed if i == 7 else shared if i < 30 else []), b])) for i, (a, b) in around.items()]
    made += [(40, words(300, 80) + " " + " ".join(shared[:30])), (41, words(301, 3000) + "\n" + " ".join(shared).upper()), (42, made[35][1]), made[3]]
    found = passages.repeated_passages(spark.createDataFrame(made, "doc_id long, text string")).collect()
    assert {r["doc_id"] for r in found} | {r["source_id"] for r in found} == {*range(30), 35, 41, 42}
    texts, reach = {i: t.lower().split() for i, t in made}, {}
    for r in found:
        here, there = texts[r["doc_id"]][r["start"] : r["end"]], texts[r["source_id"]][r["source_start"] : r["source_end"]]
        assert r["matching"] >= 0.8 * len(here) and (here == there or 7 in (r["doc_id"], r["source_id"]))
        if r["doc_id"] < 30:
            reach.setdefault(r["doc_id"], set()).update(range(r["start"], r["end"]))
    assert len(reach) >= 28 and all(at == set(range(90, 150)) for at in reach.values())
    assert passages.repeated_passages(empty).count() == 0
    assert {r["doc_id"] for r in passages.repeated_passages(docs).collect()} <= {0, 1, 2, 3, 4, 13, 14, 15}


def test_passages_with_evenly_scattered_changes_are_found(spark):
    # Made up for the test: 60 words that two texts share but for every 12th word, in 60 pairs of texts.
    made = []
    for i in range(60):
        shared = words(1000 + i, 60).split()
        changed = [f"new{i}" if k % 12 == 11 else w for k, w in enumerate(shared)]
        made += [(2 * i, " ".join([words(2000 + i, 80), *shared, words(3000 + i, 40)])), (2 * i + 1, " ".join([words(4000 + i, 30), *changed, words(5000 + i, 90)]))]
    found = passages.repeated_passages(spark.createDataFrame(made, "doc_id long, text string")).collect()
    assert sorted(min(r["doc_id"], r["source_id"]) for r in found) == list(range(0, 120, 2))
    assert all(abs(r["doc_id"] - r["source_id"]) == 1 and r["end"] - r["start"] >= 59 and r["matching"] >= 55 for r in found)


def test_passages_made_of_common_lines_are_found(spark):
    # Made up for the test: many texts hold one of two lines, some both in a row. Others hold the words where the lines meet.
    one, two = words(70, 30).split(), words(71, 30).split()
    inner = [one, two, one[-8:] + two[:8]]
    made = [(i, " ".join([words(6000 + i, 60), *(one + two if i < 12 else inner[i % 3]), words(7000 + i, 60)])) for i in range(400)]
    found = passages.repeated_passages(spark.createDataFrame(made, "doc_id long, text string")).collect()
    long = [r for r in found if r["end"] - r["start"] >= 60]
    assert {r["doc_id"] for r in long} | {r["source_id"] for r in long} == set(range(12))


def test_ends_without_a_run_of_equal_words_change_no_stretch(monkeypatch):
    draw = random.Random(8)
    made = []
    for _ in range(300):
        a, b = (np.array([draw.randrange(12) for _ in range(40)], np.uint32) for _ in range(2))
        b[15:20] = a[20:25]
        made.append((a, b))

    def spans():
        return [[s for s in passages.stretches(passages.align(a, b, [20], [15])) if s[1] - s[0] >= 5] for a, b in made]

    quick = spans()
    monkeypatch.setattr(passages, "may_lengthen", lambda a, b: True)
    assert quick == spans()


def test_packing_few_lengths_solves_the_program():
    counts = np.zeros(2049, dtype=np.int64)
    counts[[1100, 850, 348]] = 1000, 1000, 500
    plan = packing.pack_histogram(counts, 2048)
    assert (np.bincount(np.concatenate([np.repeat(c, n) for c, n in plan]), minlength=2049) == counts).all()
    assert all(sum(c) <= 2048 for c, _ in plan) and sum(n for _, n in plan) <= 1105


def test_near_copies_go_by_row_and_not_by_id(spark):
    # Made up for the test: id 5 belongs to a near copy and to another text, and two near copies have no id.
    base, other, third = words(80, 200), words(81, 200), words(82, 200)
    made = [(1, base), (5, base + " end"), (5, other), (None, third), (None, third + " end")]
    kept = [r["text"] for r in corpus_pipeline.drop_near_copies(spark, spark.createDataFrame(made, "doc_id long, text string"), "").collect()]
    assert len(kept) == 3 and base in kept and other in kept


def test_scores_of_large_components_are_exact(spark):
    draw = random.Random(6)
    vectors = {i: [draw.uniform(-2e6, 2e6) for _ in range(2)] for i in range(60)}
    vectors |= {100: [2e6, 2e6], 101: [2e6, 2e6 - 1 / 1024], 102: [2.9e6, 0.0]}
    table = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>")
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in vectors.items()}
    want = []
    for q in (0, 100):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v, strict=True)), i) for i, v in whole.items() if i != q)
        want += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:5], 1)]
    got = vector_search.top_k(table, F.col("vec_id") % 100 == 0, k=5, scale=1024)
    assert sorted(map(tuple, got.collect())) == want


def test_pipeline_keeps_clashing_columns_through_all_stages(spark, docs, tmp_path):
    clashing = docs.select("doc_id", "text", "source", *[F.concat(F.lit(f"{c}-"), F.col("doc_id").cast("string")).alias(c) for c in (
        "row", "row_hash", "row_key", "score", "toxicity_score", "epoch", "block", "draw")])
    clashing.write.parquet(str(tmp_path / "documents.parquet"))
    ids = docs.filter("doc_id IS NOT NULL").select("doc_id").distinct()
    ids.select("doc_id", (F.col("doc_id") % 2).alias("toxic")).limit(0).write.parquet(str(tmp_path / "labels.parquet"))
    held = clashing
    for name, stage in corpus_pipeline.STAGES[:-1]:
        held = stage(spark, held, str(tmp_path)).cache()
        assert held.columns == clashing.columns, name
        assert held.count() > 0 and held.exceptAll(clashing.withColumn("twice", F.explode(F.array(F.lit(1), F.lit(2)))).drop("twice")).isEmpty(), name
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r[0] for r in packed.select("doc_id").collect()} == {r[0] for r in held.select("doc_id").collect()}
