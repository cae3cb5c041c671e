import random
from collections import Counter

import pytest

from eventprep.llm import spelling
from tests.llm.rows import documents


def _edits(word: str, letters: str) -> set[str]:
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    shorter = {a + b[1:] for a, b in cuts if b}
    return (shorter | {a + c + b[1:] for a, b in cuts if b for c in letters} | {a + c + b for a, b in cuts for c in letters}) - {word}


def _expected(occurrences: list[str]) -> set[tuple]:
    counts = {w: n for w, n in Counter(occurrences).items() if len(w) >= 6 and n >= 5}
    letters = "".join({c for w in counts for c in w})
    near = {w: [x for x in _edits(w, letters) if x in counts] for w in counts}
    best = {w: min(found, key=lambda x: (-counts[x], x), default=None) for w, found in near.items()}
    form = {w: b if b and counts[b] >= 5 * counts[w] else None for w, b in best.items()}
    out = set()
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        out.add((w, form[w], root, counts[w], len(near[w]), counts.get(form[w])))
    return out


def _vocabulary(seed: int) -> list[str]:
    """Made-up words with misspellings of them and of those, at very different counts."""
    pick, out = random.Random(seed), []
    for _ in range(60):
        word, n = "".join(pick.choices("aeinrstéñÀ×", k=pick.randint(5, 9))), pick.choice([5, 40, 700])
        while n >= 3:
            out += [word] * n
            word, n = pick.choice(sorted(_edits(word, "aeé"))), n // pick.choice([2, 5, 6])
    return out


@pytest.mark.parametrize("limit", [20_000, 10])
def test_variants_equal_trying_all_edits(spark, monkeypatch, limit):
    monkeypatch.setattr(spelling, "WORDS_PER_TASK", limit)
    monkeypatch.setattr(spelling, "BLOCK", 50)
    words = [*_vocabulary(1), *["anagram"] * 9, *["nagaram"] * 9, *["aaaaaaa"] * 6, *["aaaaaaaa"] * 60, *["aaaaaaaaa"] * 300, None]
    rows = spelling.group_variants(spark.createDataFrame([(w,) for w in words], "word string")).collect()
    expected = _expected([w for w in words if w])
    assert {tuple(r) for r in rows} == expected and len(rows) == len(expected)
    assert any(r.form and r.root != r.form for r in rows)


def test_words_are_runs_of_latin_letters(spark):
    found = spelling.document_words(documents(spark, [None, "", "Don't ÀB-çD2e", "漢字 ÿ×÷Z"])).collect()
    assert sorted(tuple(r) for r in found) == sorted([(2, "don"), (2, "t"), (2, "Àb"), (2, "çd"), (2, "e"), (3, "ÿ×÷z")])


def test_no_words_give_no_variants(spark):
    assert spelling.group_variants(spelling.document_words(documents(spark, []))).count() == 0
