import hashlib
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventprep.llm import alignment, jobs, token_counts
from eventprep.llm.jobs import PIECE_FILE, RANK_FILE, read_vocabulary
from tests.llm.rows import ODD, documents, sentence

#: Special strings as plain text, a piece's own space mark, and repeated spaces.
TEXTS = [*ODD, "<s> </s> <unk> <|endoftext|>", "a ▁ b", "two  spaces   and\n\nlines ", "\x00 naïve café", *(sentence(i, 40) for i in range(30))]


@pytest.fixture()
def folder(spark, tmp_path):
    documents(spark, TEXTS).write.parquet(f"{tmp_path}/documents.parquet")
    return str(tmp_path)


def test_token_counts_are_those_of_the_library(spark, folder):
    pieces = read_vocabulary(PIECE_FILE).load()
    rows = {r.doc_id: r for r in jobs.count_document_tokens(spark, folder).collect()}
    assert len(rows) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        n = len(pieces.encode([text or ""])[0])
        assert tuple(rows[i]) == (i, len((text or "").encode()), n, n > 4096)
    assert any(r.over_limit for r in rows.values())


def test_cached_texts_are_not_encoded_again(spark, tmp_path):
    pieces, cache = read_vocabulary(PIECE_FILE), str(tmp_path)
    first = token_counts.count_tokens(documents(spark, ["one text", "one text", None]), pieces, cache).collect()
    stored = spark.read.parquet(cache)
    assert stored.count() == 2 and {r.doc_id: r.n_tokens for r in first} == {0: 2, 1: 2, 2: 0}
    # A count that was changed in the cache comes back, so it was not computed anew.
    planted = stored.select("digest", (F.col("n_tokens") + 1000).alias("n_tokens"))
    planted.write.parquet(f"{cache}-changed/tokenizer={pieces.digest}")
    again = token_counts.count_tokens(documents(spark, ["one text", "another one"]), pieces, f"{cache}-changed").collect()
    assert {r.doc_id: r.n_tokens for r in again} == {0: 1002, 1: 2}
    assert spark.read.parquet(f"{cache}-changed").count() == 3
    # Another tokenizer has counts of its own.
    ranks = token_counts.count_tokens(documents(spark, ["one text"]), read_vocabulary(RANK_FILE), f"{cache}-changed").collect()
    assert ranks[0].n_tokens == 2


def test_token_counts_of_no_documents_and_of_missing_ids(spark, tmp_path):
    pieces = read_vocabulary("byte_bpe_50k.json")
    assert token_counts.count_tokens(documents(spark, []), pieces, f"{tmp_path}/a").count() == 0
    rows = spark.createDataFrame([(None, "x", 1), (None, "x", 2), (3, None, 3)], "doc_id long, text string, digest int")
    assert sorted(r.n_tokens for r in token_counts.count_tokens(rows, pieces, f"{tmp_path}/b").collect()) == [0, 1, 1]


def _expected(texts):
    """Groups and links token by token, from the byte ranges of the two libraries' tokens."""
    ranks = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ranks.encode_special_tokens = True
    spelt, pieces = read_vocabulary(RANK_FILE).load().token_bytes, read_vocabulary(PIECE_FILE).load()
    found = []
    for text in texts:
        goal = b" " + (text or "").encode()
        sides = []
        for ids, table in ((ranks.encode(" " + (text or ""), add_special_tokens=False).ids, spelt), (pieces.encode([text or ""])[0], pieces.token_bytes)):
            at, tokens = 0, []
            for i in ids:
                tokens.append((i, at, at + len(table[i])))
                at += len(table[i])
            sides.append(tokens if text and b"".join(table[i] for i in ids) == goal else [])
        found.append(sides if all(sides) else [[], []])
    linked = [[(a, c) for a, s, e in one for c, t, f in two if s < f and t < e] for one, two in found]
    counts = Counter(pair for links in linked for pair in links)
    most = {}
    for (_, c), n in counts.items():
        most[c] = max(n, most.get(c, 0))
    for (one, two), links in zip(found, linked, strict=True):
        cuts = sorted({e for _, _, e in one} & {e for _, _, e in two})
        inside = lambda tokens, low, high: ",".join(str(i) for i, s, _ in tokens if low <= s < high)
        groups = ";".join(f"{inside(one, low, high)}|{inside(two, low, high)}" for low, high in zip([0, *cuts], cuts))
        digest = hashlib.sha256(groups.encode()).hexdigest() if groups else ""
        yield len(one), len(two), len(cuts), len(links), sum(counts[p] == most[p[1]] for p in links), sum(counts[p] for p in links), digest


@pytest.mark.parametrize("frequent", [1_000_000, 20, 1])
def test_alignment_equals_comparing_all_tokens(spark, tmp_path, monkeypatch, frequent):
    # With few frequent pairs, most links are joined instead of looked up.
    monkeypatch.setattr(alignment, "FREQUENT_PAIRS", frequent)
    monkeypatch.setattr(alignment, "SLICE_TOKENS", 200)
    texts = [t for t in TEXTS if len(t or "") < 10_000]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    rows = sorted(jobs.align_vocabularies(spark, str(tmp_path)).collect())
    assert [tuple(r) for r in rows] == [(i, *x) for i, x in enumerate(_expected(texts))]
    assert sum(r.n_groups == 0 for r in rows) == 3  # none, empty, and the one with the piece's own space mark


def test_alignment_of_no_documents(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert jobs.align_vocabularies(spark, str(tmp_path)).count() == 0
