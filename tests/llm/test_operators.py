"""Corpus operators against plain versions of what they compute, on small rows with odd ones among them.

All texts, addresses and keys here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kassa.llm import (
    jobs,
    line_dedup,
    mixing,
    packing,
    pii,
    quality_model,
    quality_rules,
    sharding,
    simhash,
    token_counts,
    tokens,
    top_k,
)
from kassa.llm.tokens import read_vocabulary

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, size string, kept string"


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice("the of and a house tree river walks quickly över Öl l'eau in to was").strip() if rng.random() < 0.05
                    else rng.choice(["the", "of", "house", "tree", "river", "walks", "über", "l'eau", "in", "was", "green", "It's"])
                    for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    texts = [prose(rng, rng.choice([3, 60, 200])) for _ in range(40)]
    texts += [texts[1], "".join(c.upper() if c.isascii() else c for c in texts[1]), texts[1] + " x", None, "", " \n\t ", "one", "one two", "a b a b a b a b\na b a b a b a b"]
    texts += ["Shared line here.\nown " + str(i) + "\n  SHARED LINE HERE. \nshort" for i in range(5)]
    texts += [prose(rng, 9000)]
    sources = ["b", "a", None, "c", ""]
    return [(i, t, sources[i % 5], "clash", "clash") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_near_duplicates_match_all_pairs(docs, none, rows):
    found = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    assert len(found) == len(rows)
    prints = {i: np.uint64(r.fingerprint & (2**64 - 1)) for i, r in found.items()}
    group = {i: i for i in found}
    for _ in found:
        for i in found:
            group[i] = min(group[j] for j in found if np.bitwise_count(prints[i] ^ prints[j]) <= 3)
    assert {i: r.component_id for i, r in found.items()} == group
    assert group[40] == group[41] == 1 and prints[43] == prints[44] == prints[45] == 0
    assert simhash.near_duplicates(none).count() == 0


@pytest.mark.parametrize("radius", [1, 3, 5])
def test_bit_sliced_comparison_links_what_all_pairs_link(radius):
    rng = np.random.default_rng(radius)
    sizes = np.array([1, 2, 64, 65, 300])
    centers = rng.integers(0, 2**63, 8, np.uint64)
    members = rng.choice(centers, sizes.sum())
    for _ in range(2):
        members = members ^ (np.uint64(1) << rng.integers(0, 64, len(members)).astype(np.uint64))
    # The top bits name the group, so that no value is in two of them.
    members = members & np.uint64(2**58 - 1) | np.repeat(np.arange(len(sizes)), sizes).astype(np.uint64) << np.uint64(58)
    a, b = simhash.near_in_groups(members, sizes, radius)

    def classes(values, near):
        label = np.arange(len(values))
        for _ in range(len(values)):
            new = np.where(near, label[None, :], len(values)).min(axis=1)
            if (new == label).all():
                return label
            label = new
        return label

    start = 0
    for size in sizes:
        own = np.unique(members[start:start + size])
        want = classes(own, np.bitwise_count(own[:, None] ^ own[None, :]) <= radius)
        linked = np.eye(len(own), dtype=bool)
        for x, y in zip(a, b):
            if x in own and y in own:
                i, j = np.searchsorted(own, [x, y])
                linked[i, j] = linked[j, i] = True
        assert (classes(own, linked) == want).all()
        start += size


def test_quality_rules_count_as_plain_python_does(docs, rows):
    judged = {r.doc_id: r.v for r in docs.select("doc_id", quality_rules.verdict(F.col("text")).alias("v")).collect()}
    for i, text, *_ in rows:
        w = WORD.findall(text or "")
        windows = list(zip(w, w[1:], w[2:]))
        counts = Counter(windows)
        repeated = {k + j for k, x in enumerate(windows) if counts[x] > 1 for j in range(3)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        m = judged[i].measures
        assert (m.n_words, m.word_chars, m.n_repeat_words) == (len(w), sum(map(len, w)), len(repeated))
        assert m.n_dup_lines == len(lines) - len(set(lines))
        assert judged[i].base_failed == (len(w) < 50 or len(repeated) > 0.5 * len(w))


def test_quality_rules_reject_symbols_and_shouting(spark):
    good = "The river runs to the sea and it was green. " * 2 + " ".join(f"word{i} of tree{i}" for i in range(30))
    bad = [" | ".join(f"w{i}" for i in range(80)), " ".join(f"THE W{i}!!" for i in range(80)), " ".join(f"tree{i}" for i in range(80))]
    kept = spark.createDataFrame([(t,) for t in [good, *bad]], "text string").select(quality_rules.verdict(F.col("text"))["kept"])
    assert [r[0] for r in kept.collect()] == [True, False, False, False]


def test_packing_round_trip(docs, none, rows, vocabulary, tokenizer):
    packed = packing.pack(packing.token_pieces(docs, vocabulary, 1).checkpoint()).collect()
    ids: dict[int, list[int]] = {}
    sequences: dict[int, list] = {}
    for p in sorted(packed, key=lambda p: (p.doc_id, p.piece)):
        assert p.start == len(ids.setdefault(p.doc_id, []))
        ids[p.doc_id] += np.frombuffer(bytes(p.ids), "<u4").tolist()
        sequences.setdefault(p.sequence_id, []).append(p)
    assert ids == {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for i, t, *_ in rows}
    for pieces in sequences.values():
        end = 0
        for p in sorted(pieces, key=lambda p: p.offset):
            assert p.offset == end
            end += p.length
        assert end <= 4096
    assert len(sequences) == -(-sum(map(len, ids.values())) // 4096)
    assert packing.pack_documents(none, vocabulary, 1).count() == 0


def test_packing_plan_uses_every_piece_once():
    rng = np.random.default_rng(1)
    for high in (5, 40, 101):
        counts = np.bincount(rng.integers(1, high, 500), minlength=101)
        plan = packing.plan_sequences(counts)
        assert (np.bincount(plan["length"], plan["pieces"], minlength=101) == counts).all()
        filled = Counter()
        for row in plan.itertuples():
            assert row.pieces % row.each == 0
            for s in range(row.pieces // row.each):
                filled[row.sequence + s] += row.length * row.each
        assert max(filled.values()) <= 100
        assert len(filled) <= 1.05 * (counts * np.arange(101)).sum() / 100 + 1


def test_token_counts(docs, none, rows, vocabulary, tokenizer):
    found = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.token_counts(docs, vocabulary).collect()}
    assert found == {i: (len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False).ids)) for i, t, *_ in rows}
    assert token_counts.token_counts(none, vocabulary).count() == 0


def test_token_counts_of_odd_characters(spark, vocabulary, tokenizer):
    rng = random.Random(2)
    texts = ["".join(rng.choice("abXY'’.,!<|> \ńéÉßİſǅ0½²_-\x1f漢") for _ in range(40)) for _ in range(300)]
    texts += ["<|endoftext|>x a<|startoftext|> <|ENDOFTEXT|>", "it's I'LL 'd", "a" * 5000]
    found = token_counts.token_counts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), vocabulary)
    assert [r.n_tokens for r in found.orderBy("doc_id").collect()] == [len(tokenizer.encode(t, add_special_tokens=False).ids) for t in texts]


def test_remembered_words_stay_within_their_bytes(vocabulary, tokenizer, monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED", 5_000)
    counts = tokens.ChunkCounts(vocabulary)
    for text in ["".join(random.Random(i).choices("abc1-é漢", k=i)) for i in range(1, 400)]:
        assert counts.of_text(text) == len(tokenizer.encode(text, add_special_tokens=False).ids)
        assert sum(tokens.ENTRY + 5 * len(chunk) for chunk in counts) == counts.used <= 5_000
        assert all(len(chunk) <= tokens.LONGEST for chunk in counts)


def test_equal_pieces_without_an_id_spread_over_tasks(spark):
    pieces = spark.range(20_000).select(F.lit(None).cast("long").alias("doc_id"), F.lit(100).cast("long").alias("length")).checkpoint()
    merging = "spark.sql.adaptive.coalescePartitions.enabled"  # joins small partitions again, as these are
    spark.conf.set(merging, "false")
    try:
        packed = packing.pack(pieces, 1000)
        assert packed.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0] < 10_000
    finally:
        spark.conf.set(merging, "true")
    places = packed.groupBy("sequence_id").agg(F.sort_array(F.collect_list("offset")).alias("offsets")).collect()
    assert len(places) == 2000 and all(p.offsets == list(range(0, 1000, 100)) for p in places)


def test_repeated_lines(docs, none, rows):
    first: dict[str, int] = {}
    keys = {i: [x.strip(" \t\n\x0b\f\r").lower() for x in (t or "").split("\n")] for i, t, *_ in rows}
    for i in sorted(keys):
        for key in keys[i]:
            first.setdefault(key, i)
    found = {r.doc.doc_id: r.kept for r in line_dedup.without_repeated_lines(docs).collect()}
    for i, text, *_ in rows:
        if text is None or text.isascii():
            assert found[i] == "\n".join(x for x, k in zip((text or "").split("\n"), keys[i]) if len(k) < 10 or first[k] == i)
    assert found[50] == "own 1\nshort"
    assert line_dedup.without_repeated_lines(none).count() == 0


def test_one_row_of_each_group_stays(spark):
    rng = random.Random(8)
    a, b, c = (" ".join(rng.choice("abcdefgh") * rng.randint(1, 9) for _ in range(80)) for _ in range(3))
    rows = [(None, a), (None, a), (None, b), (4, b), (4, b), (4, c), (9, c), (None, c)]
    kept = simhash.without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter(map(tuple, kept)) == Counter([(None, a), (4, b), (4, c)])


def test_stop_words_judge_only_languages_with_a_list(spark):
    text = " ".join(f"дом{i} река{i}" for i in range(40))
    docs = spark.createDataFrame([("ru", text), ("pt-BR", text), ("en", text), ("de-AT", text), (None, text)], "lang string, text string")
    judged = docs.select("lang", quality_rules.verdict(F.col("text"), language=F.col("lang"))["kept"].alias("kept")).collect()
    assert {r.lang: r.kept for r in judged} == {"ru": True, "pt-BR": True, "en": False, "de-AT": False, None: False}


def test_mix_meets_its_targets(docs, none, rows):
    copies = mixing.document_copies(docs).collect()
    assert len(copies) == len(rows) and all(0 <= r.copies <= 2 for r in copies)
    total = sum(r.size for r in copies)
    targets = {r.source: r.target for r in copies}
    assert sum(targets.values()) == pytest.approx(1.5 * total)
    for source, target in targets.items():
        own = [r for r in copies if r.source == source]
        assert target <= 2 * own[0].source_size == 2 * sum(r.size for r in own)
        assert abs(sum(r.size * r.copies for r in own) - target) <= max(r.size for r in own) / 2
    assert sorted(copies) == sorted(mixing.document_copies(docs.repartition(5)).collect())
    mixed = Counter(r.doc_id for r in mixing.mixed(docs).collect())
    assert mixed == {r.doc_id: r.copies for r in copies if r.copies}
    assert mixing.mixed(none).columns == none.columns and mixing.mixed(none).count() == 0


def test_mix_takes_every_row_as_a_document(spark):
    rows = [(None, "one two", "a")] * 3 + [(None, "two three", "a"), (7, "one two", "a"), (7, "six seven", "a"), (8, "x y z", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    copies = mixing.document_copies(docs).collect()
    assert len(copies) == len(rows)
    assert {r.source: r.source_size for r in copies} == {"a": 12, "b": 3}
    taken = Counter()
    for r in copies:
        taken[r.doc_id, r.size] += r.copies
    assert Counter((r.doc_id, len(r.text.split())) for r in mixing.mixed(docs).collect()) == +taken


def test_personal_data(spark, none):
    # Made-up addresses, numbers and keys.
    keys = ["0123456789abcdef" * 2 + str(i) for i in range(4)]
    texts = ["Mail é.a@b.example.org, or 10.0.0.256 and 10.0.0.25", "4111 1111 1111 1111 or 4111 1111 1111 1112", "Call +1 (555) 010-9999 now", None, ""]
    texts += [f'token = "{k}" end' for k in keys] + ['token = "abc-999-short" end', "version = 2.10.33-b1", "a" * 20000 + "@"]
    found = pii.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    spans = {r.doc_id: [(s.kind, (texts[r.doc_id] or "")[s.start:s.end]) for s in r.found] for r in found.collect()}
    assert spans[0] == [("email", ".a@b.example.org"), ("ip", "10.0.0.25")]
    assert spans[1] == [("card", "4111 1111 1111 1111")]
    assert spans[2] == [("phone", "+1 (555) 010-9999")]
    assert [spans[5 + i] for i in range(4)] == [[("secret", k)] for k in keys]
    assert spans[9] == [("secret", "abc-999-short")]  # only its context gives it away
    assert spans[3] == spans[4] == spans[10] == spans[11] == []
    assert pii.find_personal_data(none).count() == 0


def test_personal_data_by_the_words_around_it(spark):
    # Made-up numbers and keys.
    long_name = "service_" * 8 + "key"
    texts = [f"Phone: +1 (614) 555-800{i}" for i in range(4)] + [f"Well, my phone number is +1 (614) 555-810{i}." for i in range(8)]
    texts += [f'{long_name} = "{"0123456789abcdef" * 2}{i}"' for i in range(4)]
    hidden = {
        "Phone: (614) 555-8001 or later": ("phone", "(614) 555-8001"),
        "phone: 030 1234567": ("phone", "030 1234567"),
        "Now my phone number is 614-555-8001.": ("phone", "614-555-8001"),
        f'{long_name} = "{"x" * 70}-1"': ("secret", "x" * 70 + "-1"),
    }
    others = ["The number is 2024-10-11 today", "It took 1234567 steps", "Its number is unknown-7"]
    texts += [*hidden, *others]
    found = pii.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    spans = {texts[r.doc_id]: [(s.kind, texts[r.doc_id][s.start:s.end]) for s in r.found] for r in found.collect()}
    assert {t: spans[t] for t in hidden} == {t: [span] for t, span in hidden.items()}
    assert all(spans[t] == [] for t in others)


def test_quality_model_on_held_out_texts(spark):
    rng = random.Random(3)
    texts = [prose(rng, 80) if i % 2 else " | ".join(prose(rng, 80).split()) for i in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = quality_model.learn(docs, docs.where("doc_id < 300").selectExpr("doc_id", "doc_id % 2 AS label"))
    assert model.rules
    scored = docs.where("doc_id >= 300").select("doc_id", quality_model.score(F.col("text"), model).alias("p")).collect()
    assert all((r.p >= 0.5) == bool(r.doc_id % 2) for r in scored)
    empty = spark.createDataFrame([(None,), ("",)], "text string").select(quality_model.score(F.col("text"), model)).collect()
    assert all(0 <= r[0] <= 1 for r in empty)
    assert quality_model.learn(docs, docs.selectExpr("doc_id", "1 AS label").limit(0)).rules == ()


def shards_of(docs, max_bytes):
    """(doc_id, n_bytes, shard) of each document, by the directory and by a plain walk down the hash bits."""
    shards = sharding.directory(docs, max_bytes)
    rows = sharding.with_shard(docs, shards).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).alias("n_bytes"), F.col("_shard").alias("shard"),
        F.lpad(F.bin(F.xxhash64("doc_id", "text")), 64, "0").alias("bits")).collect()
    names = {r.shard: r.shard_bytes for r in shards.collect()}
    for r in rows:
        assert [name for name in names if r.bits.startswith(name)] == [r.shard]
    for name, n_bytes in names.items():
        own = [r for r in rows if r.shard == name]
        assert n_bytes == sum(r.n_bytes for r in own) and (n_bytes <= max_bytes or len({r.bits for r in own}) == 1)
    return shards, rows


def test_shards_fit_their_limit(docs, none, rows, tmp_path):
    shards, found = shards_of(docs, 5000)
    assert len(found) == len(rows) and len({r.shard for r in found}) > 10
    path = str(tmp_path / "shards")
    sharding.write_shards(docs, shards, path)
    written = docs.sparkSession.read.parquet(path)
    assert written.count() == len(rows) and len(written.inputFiles()) == shards.count()
    assert sharding.directory(none, 5000).count() == 0


def test_rows_without_an_id_or_with_one_id_spread_over_shards(spark):
    rows = [(None if i % 2 else 7, f"text number {i} " * 6, "", "", "") for i in range(1000)]
    _, found = shards_of(spark.createDataFrame(rows, SCHEMA), 5000)
    assert len({r.shard for r in found}) > 20


def test_shard_job_writes_the_documents(spark, docs, none, tmp_path, monkeypatch):
    monkeypatch.setattr(jobs, "SHARD_BYTES", 5000)
    for name, table in (("some", docs), ("none", none)):
        table.write.parquet(str(tmp_path / name / "documents.parquet"))
        spark.conf.set("spark.kassa.outputDir", str(tmp_path / name / "out"))
        try:
            found = jobs.document_shards(spark, str(tmp_path / name)).collect()
        finally:
            spark.conf.unset("spark.kassa.outputDir")
        assert sorted((r.doc_id, r.n_bytes, r.shard) for r in found) == sorted(tuple(r)[:3] for r in shards_of(table, 5000)[1])
        (folder,) = (tmp_path / name / "out" / "shards").iterdir()
        assert len(list(folder.glob("_shard=*/*.parquet"))) == len({r.shard for r in found})


def test_top_k_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(top_k, "SHARD_ROWS", 150)
    monkeypatch.setattr(top_k, "BLOCK_ROWS", 20)
    rng = np.random.default_rng(4)
    matrix = rng.integers(-9, 9, (600, 8)).astype(float)
    matrix[100:300] = matrix[100]  # a very common vector
    rows = [(i, v.tolist()) for i, v in enumerate(matrix)] + [(900, None), (901, [1.0, None]), (902, [float("nan")] * 8), (None, [1.0] * 8)]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    found: dict[int, list] = {}
    for r in top_k.top_k(vectors, vectors.where("vec_id % 10 = 0"), 7).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert sorted(found) == list(range(0, 600, 10))
    for q, got in found.items():
        scores = matrix @ matrix[q]
        want = sorted((i for i in range(600) if i != q), key=lambda i: (-scores[i], i))[:7]
        assert got == [(i, scores[i]) for i in want]
    assert top_k.top_k(vectors.limit(0), vectors.limit(0), 3).count() == 0
    assert top_k.top_k(vectors.where("vec_id < 3"), vectors.where("vec_id < 3"), 7).count() == 6


def test_very_many_addresses_and_lines_in_one_text(spark):
    """Work that grew with the square of the matches or lines of a text would take many minutes here."""
    addresses = " ".join(f"u{i}@host{i % 7}.example.com" for i in range(100_000))
    found = spark.createDataFrame([(addresses,)], "text string").select(pii.matches(F.col("text"), pii.EMAIL).alias("m")).first().m
    assert [(m.start, m.end) for m in found] == [m.span() for m in re.finditer(r"\S+", addresses)]
    lines = "\n".join(f"line number {i} of this text" for i in range(100_000))
    began = time.monotonic()
    kept = line_dedup.without_repeated_lines(spark.createDataFrame([(1, lines), (2, lines + "\nown")], "doc_id long, text string"))
    assert sorted((r.doc.doc_id, r.n_dropped, r.kept[-3:]) for r in kept.collect()) == [(1, 0, "ext"), (2, 100_000, "own")]
    assert time.monotonic() - began < 60
