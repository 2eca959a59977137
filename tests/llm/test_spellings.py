"""Spelling variants against brute force, on made-up words."""

import random
from collections import Counter

import pytest

from flowsight.llm import spellings
from flowsight.llm.spellings import group_spellings, letter_runs


def one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def brute(words, letters, least, times):
    counts = {w: n for w, n in Counter(w for w in words if w is not None).items() if len(w) >= letters and n >= least}
    near = {w: [v for v in counts if one_apart(w, v)] for w in counts}
    forms = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        if best is not None and counts[best] >= times * counts[w]:
            forms[w] = best

    def root(w):
        return root(forms[w]) if w in forms else w

    return {(w, forms.get(w), root(w), counts[w], len(near[w]), counts.get(forms.get(w))) for w in counts}


@pytest.mark.parametrize("letters,least,indexed", [(5, 3, 20_000), (1, 1, 20_000), (1, 1, 50)])
def test_groups_match_brute_force(spark, monkeypatch, letters, least, indexed):
    monkeypatch.setattr(spellings, "_INDEXED_LETTERS", indexed)
    pick = random.Random(3)
    kinds = {"".join(pick.choices("abñ", k=pick.randint(1, 9))) for _ in range(400)} | {"ab" * 400, "ab" * 399 + "a", "ÿ", "𝛼b"}
    words = [w for w in sorted(kinds) for _ in range(pick.choice([1, 2, 3, 5, 9, 20, 60]))] + [None, ""]
    found = group_spellings(spark.createDataFrame([(w,) for w in words], "word string"), letters, least)
    rows = [tuple(r) for r in found.collect()]
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert len(rows) == len(set(rows)) and set(rows) == brute(words, letters, least, 2)


def test_no_words(spark):
    assert group_spellings(spark.createDataFrame([], "word string")).count() == 0


def test_letter_runs(spark):
    rows = [(1, "Ab-cÉ1ß", "x"), (2, None, "x"), (3, "", "x"), (None, "×x Ā", "x"), (1, "Ab", None)]
    found = letter_runs(spark.createDataFrame(rows, "doc_id bigint, text string, word string")).collect()
    assert Counter(map(tuple, found)) == Counter([(1, "ab"), (1, "cÉ"), (1, "ß"), (None, "×x"), (1, "ab")])
