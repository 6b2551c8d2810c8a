"""The corpus pipeline on a small folder of tables made up for these tests."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, n: int = 90) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdeéß") for _ in range(draw.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    item, passage = prose(1, 25), prose(2, 60)
    good = [prose(i) for i in range(10, 200)]
    texts = [*good, good[0], f"{prose(201)} {item}", f"{prose(202)} {passage}", f"{prose(203)} {passage} {prose(204, 9)}", "yes " + prose(205),
             *["buy now *** " * (i % 7 + 5) for i in range(190)], None, ""]
    out = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(i, t, "en", "web", None if t is None else len(t)) for i, t in enumerate(texts)], COLUMNS).write.parquet(f"{out}/documents.parquet")
    spark.createDataFrame([(i, int(i < 195)) for i in range(385)], "doc_id long, quality int").write.parquet(f"{out}/labels.parquet")
    spark.createDataFrame([(1, item), (2, "yes"), (3, None)], "item_id long, text string").write.parquet(f"{out}/benchmark.parquet")
    return out


def test_stages_keep_what_they_should(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    good = corpus_pipeline.keep_good(spark, docs, folder).checkpoint()
    assert {r.doc_id for r in good.collect()} - {385, 386} == set(range(195)) and good.columns == docs.columns
    single = corpus_pipeline.keep_one_of_near_duplicates(spark, good, folder).checkpoint()
    assert {r.doc_id for r in single.collect()} - {385, 386} == set(range(195)) - {190}
    cut = corpus_pipeline.cut_earlier_passages(spark, single, folder).checkpoint()
    before, after = ({r.doc_id: r.text for r in df.collect()} for df in (single, cut))
    assert before.keys() == after.keys() and cut.schema == docs.schema
    assert [i for i in after if (before[i] or "") != after[i]] == [193] and len(after[193]) < len(before[193]) - 100
    clean = corpus_pipeline.drop_benchmark_leaks(spark, cut, folder)
    assert after.keys() - {r.doc_id for r in clean.collect()} == {191}


def test_run_packs_all_that_stays(spark, folder):
    packed = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} - {385, 386} == set(range(195)) - {190, 191}


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES)
def test_stages_take_empty_tables(spark, folder, name, stage):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    assert stage(spark, docs, folder).count() == 0
