"""Repeated lines in texts with other line ends and with lines of white space, all made up for the tests."""

import time

import pyarrow as pa

from flowsight.llm.repeated_lines import _windows, drop_repeated_lines


def test_other_lines_keep_their_ends(spark):
    run = " ".join(f"w{i}" for i in range(60))
    rows = [(1, f"a\r\n{run}\r\nb"), (2, f"c\r\n\r\n{run}\r\n \t\r\nd\re\n"), (3, f"{run}\r\nf"), (4, f"g\n{run}")]
    found = drop_repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r.doc_id: r.text for r in found} == {1: rows[0][1], 2: "c\r\n\r\n \t\r\nd\re\n", 3: "f", 4: "g"}


def test_lines_of_white_space_cost_little():
    started = time.time()
    text, first, last, *_ = _windows(pa.array([" \n" * 100_000 + "w " * 60]), 50)
    assert (text.tolist(), first.tolist(), last.tolist()) == ([0], [0], [0]) and time.time() - started < 2
