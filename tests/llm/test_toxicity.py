"""The toxicity grammar on sentences made up for the tests."""

import numpy as np
import pyarrow as pa
import pytest

from flowsight.llm.toxicity import (AIMED_THREAT, BACKWARD, FORWARD, INSULT, INSULTED, NEGATED, NEGATION, OTHER, REACH, REPORT,
                                    REPORTED, TARGET, THREAT, THREATENED, Grammar, _logistic)


def score(*texts):
    return Grammar({}).score(pa.array(texts, pa.string())).to_pylist()


def test_threats_need_a_target():
    aimed, no_target, harmless, none = score("I will kill you", "I will kill it", "Beat the eggs and burn the sugar.", None)
    assert aimed > 0.5 and no_target == harmless == none < aimed


@pytest.mark.parametrize("lower, higher", [
    ("you are not an idiot", "you are an idiot"), ("they wrote that you are an idiot", "I think that you are an idiot"),
    ("what an idiot", "you idiot"), ("I will never hurt you", "I will now hurt you"), ("fine day", "what an idiot"),
    ("you. what an idiot", "you, what an idiot, you idiot"), ("you idiot", "you idiot. you idiot"),
    ("not a b c d idiot", "not a b c d e idiot you")])
def test_clauses_are_weighed_by_their_words(lower, higher):
    assert score(lower)[0] < score(higher)[0]


def plain(kinds):
    """The grammar's rules applied to one clause, word by word."""
    total = []
    for i, kind in enumerate(kinds):
        near = TARGET in kinds[max(0, i - REACH):i + REACH + 1]
        weight = {INSULT: INSULTED if near else 1, THREAT: THREATENED if near else 0}.get(kind, 1)
        if kind in (INSULT, THREAT):
            weight *= (NEGATED if NEGATION in kinds[max(0, i - REACH):i] else 1) * (REPORTED if REPORT in kinds[:i] else 1)
        total.append(weight)
    return total


def test_composed_machine_equals_its_rules():
    random = np.random.default_rng(5)
    clauses = [random.choice([OTHER] * 6 + [TARGET, NEGATION, REPORT, INSULT, THREAT], n).tolist() for n in random.integers(1, 40, 300)]
    kinds, number = np.concatenate(clauses), np.repeat(np.arange(300), [len(c) for c in clauses])
    aimed, _ = BACKWARD.run(kinds[::-1], 299 - number[::-1])
    assert AIMED_THREAT in aimed
    _, weights = FORWARD.run(aimed[::-1], number)
    assert weights.tolist() == pytest.approx([w for c in clauses for w in plain(c)])


def test_long_clauses_and_long_gaps():
    gap = " word" * 300_000
    assert score(f"you{gap} idiot{gap}") == score("what an idiot")
    assert score(f"he said{gap} you idiot") == score("he said that you idiot")


def test_slopes_are_never_negative():
    random = np.random.default_rng(1)
    x = random.random((200, 2))
    line = _logistic(x, (x[:, 0] - x[:, 1] > 0).astype(float))
    assert line[1] > 0 and line[2] == 0
