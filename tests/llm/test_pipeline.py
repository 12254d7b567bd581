"""All stages of the corpus pipeline over a small corpus, and which documents each one keeps."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
QUESTION = "which of these seven rivers flows north through the old town before it meets the sea"  # made up


def prose(seed, count):
    choose = random.Random(seed)
    return " ".join("".join(choose.choices("aeioustrn", k=choose.randint(3, 8))) for _ in range(count))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rows = [(k, f"{prose(k, 80)}\nAll rights reserved", "en", "site", 1) for k in range(10)]
    rows += [
        (20, prose(3, 80) + " end", None, "other", 1),  # near copy of 3
        (21, "again and again " * 60, "en", "site", 1),  # repeats itself
        (22, f"{prose(22, 30)} {QUESTION} {prose(23, 30)}", "en", None, None),
        (23, None, None, None, None), (24, "", "en", "site", 0), (25, "short one", "en", "else", 9),
        (26, prose(26, 30_000), "en", "long", 1), (27, prose(27, 60), "en", "else", 1), (27, prose(27, 60), "en", "else", 1)]
    path = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, QUESTION), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def test_each_stage_keeps_what_it_should(spark, folder):
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept[name] = sorted(r.doc_id for r in docs.collect())
    rest = [*range(10), 20, 22, 23, 24, 25, 26, 27, 27]
    assert kept["quality rules"] == kept["line dedup"] == rest
    rest = [k for k in range(28) if k in rest and k != 20]
    assert kept["near dedup"] == rest
    assert kept["benchmark decontamination"] == [k for k in rest if k != 22]
    assert not docs.filter("text like '%rights reserved%'").count()


def test_every_kept_document_is_packed(spark, folder):
    pieces = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in pieces} == {*range(10), 23, 24, 25, 26, 27}
    assert max(r.offset + r.length for r in pieces) <= 2048


def test_empty_tables(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
