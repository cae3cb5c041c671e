import time

import numpy as np
import pyarrow as pa

from eventprep.llm import byte_bpe
from eventprep.llm.hashed_text import hash_slices
from eventprep.llm.jobs import read_ranks
from eventprep.llm.near_dedup import near_duplicates
from tests.llm.rows import documents

#: Two made-up words that agree under every sum of letters times powers of an odd number modulo 2**64.
ALIKE = ["".join("ab"[(bin(i).count("1") + k) % 2] for i in range(1024)) for k in (0, 1)]


def test_regular_words_are_told_apart(spark):
    data = np.frombuffer("".join(ALIKE).encode(), np.uint8)
    one, two = hash_slices(data, np.array([0, 1024]), np.array([1024, 2048]))
    assert one != two
    docs = documents(spark, ALIKE)
    assert [r.component_id for r in near_duplicates(docs).orderBy("doc_id").collect()] == [0, 1]
    ranks = read_ranks()
    decoded = byte_bpe.decode(byte_bpe.encode(documents(spark, [" ".join(ALIKE)]), ranks), ranks)
    assert bytes(decoded.first().decoded).decode() == " ".join(ALIKE)


def test_hashes_depend_on_the_bytes_of_a_slice_alone():
    data = np.frombuffer(b"xx0123456789abcdefgh0123456789abcdefgh0123456789abcdefg\x00", np.uint8)
    hashes = hash_slices(data, np.array([2, 20, 38, 38, 5, 56]), np.array([20, 38, 55, 56, 5, 56]))
    assert hashes[0] == hashes[1] and hashes[4] == hashes[5] and len(set(hashes.tolist())) == 4


def test_very_long_words_are_merged_quickly_and_alike():
    pairs = byte_bpe.BytePairs(byte_bpe.parse_ranks(read_ranks()))
    letters = np.random.default_rng(3).choice(np.frombuffer(b"abcdethonins", np.uint8), 1_000_000).tobytes()
    for piece in (letters[:3000], b"a" * 1001, ALIKE[0].encode(), b"ab"):
        assert pairs.merge_long(piece) == pairs.merge([piece])[0]
    began = time.process_time()
    assert len(pairs.encode([letters])[0]) < len(letters)
    assert time.process_time() - began < 60


def test_pieces_keep_their_ids_when_the_cache_grows_and_starts_anew(monkeypatch):
    texts = [f"word{i} wort{i * 7919} {i * 31} it's" for i in range(60)]

    def encoded(pairs, size):
        slices = (pa.array(texts[i : i + size]) for i in range(0, len(texts), size))
        return [ids[a:b].tolist() for s in slices for _, _, ids, cuts in byte_bpe.encode_texts(s, pairs) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]

    ranks = byte_bpe.parse_ranks(read_ranks())
    at_once = encoded(byte_bpe.BytePairs(ranks), len(texts))
    assert encoded(byte_bpe.BytePairs(ranks), 7) == at_once
    monkeypatch.setattr(byte_bpe, "CACHED_PIECES", 20)
    pairs = byte_bpe.BytePairs(ranks)
    assert encoded(pairs, 7) == at_once
    # Only the pieces of the last slices are held.
    assert len(pairs.hashes) < 60
