"""Personal data against a plain search with the same formats. All names, numbers and addresses are made up for the tests."""

import random
import re

import pytest

from flowsight.llm.personal_data import find_personal_data, redacted

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    total = sum(sum(divmod(2 * int(d), 10)) if i % 2 else int(d) for i, d in enumerate(reversed(digits)))
    return total % 10 == 0


def plain(text):
    out = []
    for k, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == "email" or kind == "ip" and all(int(x) <= 255 for x in m[0].split("."))
                    or kind == "card" and 14 <= len(digits) <= 19 and luhn(digits) or kind == "phone" and 10 <= len(digits) <= 15):
                out.append((m.start(), k, kind, m.end()))
    return [(kind, start, end) for start, _, kind, end in sorted(out)]


def texts():
    pick = random.Random(4)
    pieces = ["a", "b.c", "@", "@x.org", ".", "..", "_", "+", "+1 (201) 555-0101", "+49", " ", " ", "-", "(", ")", "12", "255", "256", "0001.2.3.4",
              "4111 1111 1111 1111", "4111111111111112", "10.0.0.1", "1.2.3.4.5.6.7.8", "é𝛼", "\n", "7", "00", "x@y.com_foo@bar.org", "%"]
    return ["".join(pick.choices(pieces, k=pick.randint(1, 25))) for _ in range(1500)] + [
        None, "", " ", "9" * 5000, "a" * 5_000, "1." * 20_000, "a." * 1_000 + "@b" + ".c" * 20_000, "+1" + " " * 100_000, "0" * 16]


def test_strict_formats_match_a_plain_search(spark):
    rows = [(i // 2, t, "x") for i, t in enumerate(texts())]
    found = find_personal_data(spark.createDataFrame(rows, "doc_id bigint, text string, spans string")).collect()
    strict = [(r.doc_id, tuple((s.kind, s.start, s.end) for s in r.spans if s.strict)) for r in found]
    assert sorted(strict) == sorted((i, tuple(plain(t))) for i, t, _ in rows)


@pytest.fixture(scope="module")
def learned(spark):
    pick = random.Random(6)
    digits = lambda n: "".join(pick.choices("0123456789", k=n))
    word = lambda: "".join(pick.choices("abcdefgh", k=pick.randint(2, 8)))
    rows = []
    for i in range(1200):
        kind = i % 4
        item = (f"+1 ({digits(3)}) 555-{digits(4)}" if kind == 0 else f"{digits(4)}/{digits(2)}/{digits(2)}" if kind == 1
                else digits(pick.randint(8, 13)) if kind == 2 else f"{word()}@{word()}.org")
        rows.append((i, f"{word()} {word()} {item} {word()}"))
    rows += [(5000, "aa bb (201) 555-0123 cc"), (5001, "aa bb 2024/10/11 cc"), (5002, "write ab [at] cd [dot] org now"), (5003, "aa bb")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = find_personal_data(docs)
    return {r.doc_id: r for r in found.join(docs, "doc_id").select("doc_id", "text", "spans", redacted().alias("clean")).collect()}


def test_candidates_that_look_alike_are_added(learned):
    assert [(s.kind, s.strict) for s in learned[5000].spans] == [("phone", False)]
    assert "555" not in learned[5000].clean and learned[5000].clean.startswith("aa bb ") and learned[5000].clean.endswith(" cc")
    assert learned[5002].clean == "write [email] now"


def test_other_numbers_are_left_alone(learned):
    assert learned[5001].spans == [] and learned[5003].spans == []
    wrong = [i for i in range(1200) if i % 4 in (1, 2) and any(not s.strict for s in learned[i].spans)]
    assert len(wrong) <= 12


def test_redaction_covers_overlapping_spans(spark):
    rows = [("ab cd ef", [("x", 0, 4), ("y", 3, 5), ("z", 6, 8)]), ("ab", []), (None, []), ("ñ𝛼b", [("x", 1, 2)])]
    found = spark.createDataFrame(rows, "text string, spans array<struct<kind string, start bigint, end bigint>>").select(redacted()).collect()
    assert [r[0] for r in found] == ["[x] [z]", "ab", None, "ñ[x]b"]


def test_very_long_words_take_no_longer(spark):
    rows = [(1, "a" * 2_000_000), (2, "1" * 2_000_000), (3, "a." * 1_000_000 + "@b.c"), (4, "1-" * 1_000_000)]
    found = find_personal_data(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r.doc_id: len(r.spans) for r in found} == {1: 0, 2: 0, 3: 1, 4: 0}


def test_empty_table(spark):
    assert find_personal_data(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
