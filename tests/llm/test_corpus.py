import base64
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from eventprep.llm import byte_bpe, warc
from eventprep.llm.jobs import read_ranks
from eventprep.llm.mixing import mix_sources, source_targets
from eventprep.llm.neighbours import nearest_neighbours
from eventprep.llm.sharding import assign_shards
from tests.llm.rows import ODD, documents, sentence

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def test_targets_stop_at_three_times_a_source(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 500), ("c", 400), (None, 90)], "source string, source_size long")
    target = {r.source: r.target for r in source_targets(sizes).collect()}
    assert target["a"] == 30 and target[None] == 270  # weights 5, 2, 1, 5
    assert target["b"] == pytest.approx(700 * 2 / 3) and target["c"] == pytest.approx(700 / 3)


def test_mix_takes_each_target(spark):
    texts = [sentence(i, 5 + i % 90) for i in range(400)] + ODD
    rows = mix_sources(documents(spark, texts), block=16).collect()
    assert len(rows) == len(texts)
    for source in ("a", "b", "c", None):
        own = [r for r in rows if r.source == source]
        assert sum(r.taken for r in own) == pytest.approx(own[0].target, abs=17)
        assert own[0].source_size == sum(r.size for r in own)
    assert all(r.taken <= 3 * r.size for r in rows)
    assert mix_sources(documents(spark, [])).count() == 0


def test_tiny_sources_reach_their_targets_beside_a_large_one(spark):
    sizes = {"a": 200_000, "b": 20, "c": 60, "d": 130, "e": 1}
    rows = [(n, "word " * (size // parts), source) for source, size in sizes.items() for parts in [100 if size > 1000 else 1] for n in range(parts)]
    mixed = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    for source, size in sizes.items():
        own = [r for r in mixed if r.source == source]
        assert sum(r.taken for r in own) == round(own[0].target) and (source == "a" or own[0].target == 3 * size)


def test_mixing_stage_keeps_documents_without_words(spark):
    docs = documents(spark, [None, "", " \n\t ", "some words"])
    assert sorted(r.doc_id for r in corpus_pipeline.mix(spark, docs, "").collect() if r.doc_id < 3) == [0, 1, 2]


def test_stages_keep_columns_with_names_of_their_own(spark):
    docs = documents(spark, ["some words here", "some words here", None])
    for name in ("_kept", "_Doc", "_copies", "_copy"):
        docs = docs.withColumn(name, F.lit(name))
    for stage in (corpus_pipeline.remove_exact_copies, corpus_pipeline.mix):
        rows = stage(spark, docs, "").collect()
        assert rows and all(r[name] == name for r in rows for name in ("_kept", "_Doc", "_copies", "_copy"))


def test_shards_only_grow_into_the_new_one(spark):
    texts = ODD + [str(i) for i in range(500)]
    rows = assign_shards(documents(spark, texts), 40).collect()
    assert all(r.grown_shard in (r.shard, 40) for r in rows) and 0 < sum(r.grown_shard == 40 for r in rows) < 40
    for shard in range(40):
        own = sorted(r.slot for r in rows if r.shard == shard)
        assert own == list(range(len(own)))
    assert all(r.size == len((texts[r.doc_id] or "").encode()) + 16 and r.text_crc32 == zlib.crc32((texts[r.doc_id] or "").encode()) for r in rows)
    again = assign_shards(documents(spark, texts).repartition(7), 41).collect()
    assert {r.doc_id: r.shard for r in again} == {r.doc_id: r.grown_shard for r in rows}


def test_archive_round_trip(spark, scratch):
    long = "<p>é" + "x" * 1000
    pages = [(1, "http://a", long), (2, None, "short"), (3, "http://b\r\nX: y", long), (4, "u", None), (5, "u", "short"), (6, "u", long), (7, "u", "")]
    warc.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{scratch}/archive")
    rows = {r.page_id: r for r in warc.read_archive(spark, f"{scratch}/archive").collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in rows.items() if r.record_type == "revisit"} == {1: ("revisit", 6), 3: ("revisit", 6)}
    for page, _, html in pages:
        r = rows[page]
        head, _, rest = bytes(r.record).partition(b"\r\n\r\n")
        size = int(head.rpartition(b"Content-Length: ")[2])
        assert r.intact and bytes(r.payload) == (html or "").encode() and rest[size:] == b"\r\n\r\n"
        assert r.record_type == "revisit" or rest[:size].endswith(bytes(r.payload))
    assert spark.read.parquet(f"{scratch}/archive/payloads").count() == 3


def test_archive_notices_a_payload_under_a_wrong_digest(spark, scratch):
    pages = spark.createDataFrame([(1, "u", "one"), (2, "u", "two")], "page_id long, url string, html string")
    warc.write_archive(pages, f"{scratch}/sound")
    # Only the digest that "one" is stored under is changed; its bytes and header still agree.
    wrong = F.when(F.col("payload_key") == F.sha2(F.lit("one"), 256), "0" * 64).otherwise(F.col("payload_key"))
    for part in ("payloads", "records"):
        spark.read.parquet(f"{scratch}/sound/{part}").withColumn("payload_key", wrong).write.parquet(f"{scratch}/changed/{part}")
    assert {r.page_id: r.intact for r in warc.read_archive(spark, f"{scratch}/changed").collect()} == {1: False, 2: True}


@pytest.mark.parametrize("rows", [2, 20, 21])
def test_small_tables_give_every_candidate(spark, rows):
    vectors = np.random.default_rng(rows).normal(size=(rows, 64)).tolist()
    df = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    found = nearest_neighbours(df, F.col("vec_id") == 0).orderBy("rank").collect()
    scores = {i: float(np.dot(vectors[0], vectors[i])) for i in range(1, rows)}
    assert [r.vec_id for r in found] == sorted(scores, key=lambda i: -scores[i])


def test_neighbours_match_brute_force(spark):
    seed = np.random.default_rng(3)
    vectors = seed.normal(size=(600, 24))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    vectors[100:400] = vectors[100]  # one vector very often: ties go to the smaller id
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(1000, None), (1020, [0.0] * 24), (1040, [float("nan")] * 24), (1060, [None] * 24), (1080, [1.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {}
    for r in nearest_neighbours(df, F.col("vec_id") % 20 == 0, k=10).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
        assert r.score == pytest.approx(vectors[r.query_id] @ vectors[r.vec_id], abs=1e-12)
    hits = 0
    for i in range(0, 600, 20):
        scores = (vectors * vectors[i]).sum(1)
        best = [j for j in np.lexsort([np.arange(600), -scores]) if j != i][:10]
        hits += len(set(best) & set(found[i]))
    assert set(found) == set(range(0, 600, 20)) and hits >= 0.9 * 300
    assert found[200] == list(range(100, 110))
    assert nearest_neighbours(df.limit(0), F.lit(True)).count() == 0


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the public vocabulary files")
def test_tokens_match_the_reference_library_and_decode(spark):
    tiktoken = pytest.importorskip("tiktoken")
    ranks = read_ranks()
    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    expected = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})
    parts = ["'", "s", "t", "re", "ve", "ll", "m", "d", " ", "  ", "\n", "\t", "1", "²", "é", "漢", "!", "\U0001f600", "R", "\x1c", "́", "　"]
    pick = random.Random(5)
    texts = ["".join(pick.choices(parts, k=pick.randrange(14))) for _ in range(3000)] + ODD
    encoded = byte_bpe.encode(documents(spark, texts), ranks)
    for r in byte_bpe.decode(encoded, ranks).collect():
        text = texts[r.doc_id] or ""
        assert r.ids == expected.encode_ordinary(text) and bytes(r.decoded) == text.encode()
        assert len(r.ends) == len(r.ids) and (not r.ends or r.ends[-1] == len(text.encode()))
