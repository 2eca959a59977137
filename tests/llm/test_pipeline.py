"""The whole corpus pipeline over small folders of made-up documents, with odd rows."""

import random

import pytest

import corpus_pipeline

LABELS, BENCHMARK = "doc_id bigint, toxic int", "item_id bigint, text string"


def prose(n, seed):
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefghklmnorst", k=pick.randint(3, 8))) for _ in range(n))


def folder(spark, path, documents, schema, labels=(), benchmark=()):
    for name, rows, kind in (("documents", documents, schema), ("labels", labels, LABELS), ("benchmark", benchmark, BENCHMARK)):
        spark.createDataFrame(list(rows), kind).write.parquet(f"{path}/{name}.parquet")
    return str(path)


def test_stages_drop_what_they_should(spark, tmp_path):
    passage = prose(20, 900)
    # The last three columns have names that stages use for their own.
    docs = [(i, prose(80, i), "ab"[i % 2], 1, "x", None) for i in range(40)]
    docs += [(100, docs[0][1] + " end", "a", 1, "x", None), (101, "You stupid idiot, I will kill you", "a", 1, "x", None),
             (102, f"{prose(30, 901)} {passage}", "b", 1, "x", None), (103, None, None, None, None, None), (104, "", "a", 1, "x", None),
             (None, prose(60, 902), None, None, None, None)]
    data = folder(spark, tmp_path / "data", docs, "doc_id bigint, text string, source string, shard int, size string, score double",
                  benchmark=[(1, passage), (2, None)])
    found = corpus_pipeline.run(spark, data)
    assert {"doc_id", "text", "source", "size", "score", "shard", "bytes", "shard_bytes"} == set(found.columns)
    kept = {r.doc_id for r in found.collect()}
    assert not kept & {101, 102} and len(kept & {0, 100}) <= 1
    texts = {d[0]: d[1] for d in docs}
    assert all(r.text == texts[r.doc_id] for r in found.collect()) and len(kept) > 20


@pytest.mark.parametrize("rows", [[], [(None, None, None), (None, None, None)]])
def test_empty_tables(spark, tmp_path, rows):
    data = folder(spark, tmp_path / "data", rows, "doc_id bigint, text string, source string")
    assert corpus_pipeline.run(spark, data).where("text is not null").count() == 0


def test_stages_keep_columns(spark):
    docs = spark.createDataFrame([(1, prose(50, 1), "a", "hit", 2)], "doc_id bigint, text string, source string, words string, row int")
    assert corpus_pipeline.drop_near_duplicates(spark, docs, "").collect() == docs.collect()
    assert corpus_pipeline.mix(spark, docs, "").columns == docs.columns
