import hashlib
import random
import re

import pyarrow as pa
from pyspark.sql import functions as F

from eventprep.llm import line_dedup, near_dedup
from eventprep.llm.components import connected_components
from eventprep.llm.exact_dedup import exact_duplicates
from eventprep.llm.line_dedup import duplicate_lines, remove_lines, within_edits
from eventprep.llm.near_dedup import near_duplicates
from eventprep.llm.shared import written
from tests.llm.rows import COLUMNS, ODD, documents, sentence


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def components(texts):
    sets, group = [shingles(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 75 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def near_texts():
    texts = []
    for seed in range(12):
        words = sentence(seed, 120).split()
        texts.append(" ".join(words))
        for k in range(seed % 5):
            changed = list(words)
            for place in range(k + 1):
                changed[(17 * k + 31 * place) % 120] = f"other{k}"
            texts.append(" ".join(changed))
    return texts + ODD


def test_near_duplicates_match_all_pairs(spark):
    texts = near_texts()
    rows = near_duplicates(documents(spark, texts)).collect()
    expected = components(texts)
    assert {r.doc_id: r.component_id for r in rows} == dict(enumerate(expected))
    assert {r.doc_id: r.n_shingles for r in rows} == {i: len(shingles(t)) for i, t in enumerate(texts)}
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)


def test_links_are_confirmed_without_a_shuffle_of_texts(spark, monkeypatch):
    plans = []

    def noted(df, label):
        if label == "sets":
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        return written(df, label)

    monkeypatch.setattr(near_dedup, "written", noted)
    texts = near_texts()
    rows = near_duplicates(documents(spark, texts)).collect()
    assert {r.doc_id: r.component_id for r in rows} == dict(enumerate(components(texts)))
    assert plans and not any("Exchange" in plan for plan in plans)


def test_only_sets_that_links_need_are_made(spark):
    texts = [None, *near_texts()]
    ids = spark.createDataFrame([(3,), (7,), (3,), (0,)], "id long")
    found = near_dedup._full_sets(documents(spark, texts), ids).collect()
    assert {r.id: len(r.shingles) for r in found} == {i: len(shingles(texts[i])) for i in (0, 3, 7)}


def test_near_duplicates_without_id_or_rows(spark):
    rows = near_duplicates(spark.createDataFrame([(None, "a b c"), (None, "a b c"), (4, "a b c")], "doc_id long, text string")).collect()
    assert sorted((r.doc_id is None, r.component_id, r.kept) for r in rows if r.doc_id == 4) == [(False, 4, True)]
    assert all(r.kept for r in rows)
    assert near_duplicates(documents(spark, [])).count() == 0


def test_components_of_a_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 140)]
    found = {r.id: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(21)} | {i: 100 for i in range(100, 140)}


def exact(texts):
    groups = {}
    for i, t in enumerate(texts):
        groups.setdefault(t or "", []).append(i)
    return {i: (max(g), len(g)) for g in groups.values() for i in g}


def test_exact_duplicates(spark):
    texts = ODD + ["a", "b", "a", "a"]
    rows = exact_duplicates(documents(spark, texts).repartition(3), files_per_batch=1).collect()
    assert {r.doc_id: (r.keep_id, r.group_size) for r in rows} == exact(texts)
    assert all(r.digest == hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest() for r in rows)
    assert exact_duplicates(documents(spark, [])).count() == 0


def test_texts_that_share_a_digest_stay_apart(spark):
    texts = ["aa", "bb", "aa", "c", "dd", "c"]
    rows = exact_duplicates(documents(spark, texts), digest=lambda text: F.length(text).cast("string")).collect()
    assert {r.doc_id: (r.keep_id, r.group_size) for r in rows} == exact(texts)
    assert {r.doc_id for r in rows if r.kept} == {1, 2, 4, 5}


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_banded_edit_distance(spark):
    words = ["", "a", "ab", "ba", "abc", "abcabc", "bcabc", "abcab", "axcabc", "éaé", "aéé", "cabcab", "aabbcc", "abbccc"]
    pairs = spark.createDataFrame([(a, b) for a in words for b in words], "a string, b string")
    for most in (1, 2, 3):
        for r in pairs.withColumn("near", within_edits(F.col("a"), F.col("b"), most)).collect():
            assert r.near == (edits(r.a, r.b) <= most), (r.a, r.b, most)


def test_near_lines_match_all_pairs(spark):
    base = [sentence(s, 9) for s in range(8)]
    changed = [b[:k] + c + b[k + d :] for k, (b, c, d) in enumerate(zip(base, ["x", "", "yy", "é", "", "z", "q", ""], [0, 1, 1, 1, 2, 3, 0, 1], strict=True))]
    texts = ["\n".join(base), "\n".join(changed), "short\n\nshort", base[0]]
    for most in (1, 2):
        found = {r.doc_id: r for r in duplicate_lines(documents(spark, texts), edits=most).collect()}
        near = [i for i, line in enumerate(changed) if any(0 < edits(line, b) <= most for b in base)]
        assert found[1].near_lines == near and found[0].near_lines == []
        assert found[2].equal_lines == [2] and found[3].equal_lines == [0]


def test_longer_lines_may_differ_by_more_edits(spark):
    texts, expected = [], []
    for length in (30, 49, 50, 99, 100, 101, 149, 165, 203, 333, 407, 1010, 2449, 2499, 2500, 2530, 5200):
        for inserted in (0, 1, 2):
            for more in (0, 1):
                pick = random.Random(len(texts))
                line = changed = sentence(len(texts), length)[:length].strip().ljust(length, "x")
                # The lines hold no "#", so each one is an edit.
                for n, at in enumerate(sorted(pick.sample(range(length), max(1, length // 50) + more), reverse=True)):
                    changed = changed[:at] + "#" + changed[at + (inserted == 0 or inserted == 1 and n % 2) :]
                texts += [line, changed]
                expected += [[], [] if more else [0]]
    found = {r.doc_id: r.near_lines for r in duplicate_lines(documents(spark, texts)).collect()}
    assert [found[i] for i in range(len(texts))] == expected


def test_keys_grow_with_the_length_of_a_line():
    line = sentence(5, 2000)
    found = []
    for length in (600, 1200, 2400, 4800):
        columns = {"id": pa.array([1]), "line": pa.array([line[:length]]), "length": pa.array([length], pa.int32())}
        found.append(sum(b.num_rows for b in line_dedup._long_keys(iter([pa.RecordBatch.from_pydict(columns)]), 1)) / length)
    assert max(found) < 0.2


def test_lines_are_removed_and_odd_texts_pass(spark):
    docs = documents(spark, ["one\ntwo\none", *ODD])
    left = {r.doc_id: r.text for r in remove_lines(docs, duplicate_lines(docs)).collect()}
    assert left[0] == "one\ntwo" and left[1] is None and len(left) == len(ODD) + 1
    assert duplicate_lines(spark.createDataFrame([], COLUMNS)).count() == 0
