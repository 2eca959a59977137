"""Short benchmark items, and benchmarks larger than one index. All texts are made up for the tests."""

import pytest

from flowsight.llm import decontaminate
from flowsight.llm.decontaminate import find_passages, without_passages

ITEMS = [(1, "who wrote the red book"), (2, "name the seven old rivers of the north"), (3, "too short an item"),
         (4, " ".join(f"w{i}" for i in range(40))), (4, "another text with the same id as the one before it has, in fourteen words")]
DOCS = [(1, "q: Who wrote the RED book"), (2, "name the seven old towns of the north"), (3, "too short an item"),
        (4, " ".join(f"w{i}" for i in range(40)) + " " + ITEMS[4][1]), (5, "x name the seven old rivers of the north x"), (6, None)]


@pytest.mark.parametrize("block_words", [4_000_000, 12])
def test_short_items_and_many_blocks(spark, monkeypatch, block_words):
    monkeypatch.setattr(decontaminate, "BLOCK_WORDS", block_words)
    docs = spark.createDataFrame(DOCS, "doc_id bigint, text string")
    items = spark.createDataFrame(ITEMS, "item_id bigint, text string")
    found = {tuple(r) for r in find_passages(docs, items).collect()}
    assert found == {(1, 1, 1, 5, 5), (4, 4, 0, 40, 40), (5, 2, 1, 8, 8)}
    assert sorted(r.doc_id for r in without_passages(docs, items).collect()) == [2, 3, 6]
