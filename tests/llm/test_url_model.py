"""The character models against their plain formula, on made-up sites."""

import math
import random
from collections import Counter

import pytest

from flowsight.llm.url_filter import ORDER, SMOOTHING, score_sites, train_model


def plain_score(examples, site):
    counts = {kind: Counter() for kind in (True, False)}
    for text, accepted in examples:
        padded = "\1" * ORDER + text
        for i in range(ORDER, len(padded)):
            for k in range(ORDER + 1):
                counts[accepted][padded[i - k:i], padded[i]] += 1
                counts[accepted][padded[i - k:i], None] += 1

    def chance(kind, context, letter, k):
        if k < 0:
            return 1 / 256
        own = context[len(context) - k:]
        return ((counts[kind][own, letter] + SMOOTHING * chance(kind, context, letter, k - 1))
                / (counts[kind][own, None] + SMOOTHING))

    padded = "\1" * ORDER + site
    return sum(math.log(chance(True, padded[:i], padded[i], ORDER) / chance(False, padded[:i], padded[i], ORDER))
               for i in range(ORDER, len(padded))) / len(site)


def test_scores_equal_the_plain_formula(spark):
    pick = random.Random(8)
    examples = [("".join(pick.choices("abcd/.", weights=[9, 4, 2, 1, 1, 1] if i % 3 else [1, 3, 3, 5, 1, 1], k=pick.randint(1, 12))), bool(i % 3))
                for i in range(120)]
    examples = list({site: (site, accepted) for site, accepted in examples}.values())
    sites = [(s,) for s, _ in examples[:30]] + [("abfe",), ("aaff",), ("é𝛼a",), ("zzzzzz",), ("a" * 300,), ("",)]
    model = train_model(spark.createDataFrame(examples, "site string, accepted boolean"))
    found = {r.site: r.score for r in score_sites(spark.createDataFrame(sites, "site string"), model).collect()}
    assert found == pytest.approx({s: plain_score(examples, s) for s, in sites if s})
