"""The corpus pipeline on tables with nulls, repeated rows and clashing columns.

The added texts are made up for the tests.
"""

from __future__ import annotations

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

from fleetscope.llm import jobs

#: Columns that operators use for their own results.
CLASHING = ["quality_score", "toxicity_score", "kept", "label", "node", "component_id"]
COPIED = " ".join(f"copied{k} passage of a text" for k in range(40))


@pytest.fixture(scope="module")
def docs(spark, odd_dir):
    """The documents with odd rows, three near copies and one row that comes twice."""
    found = jobs.table(spark, odd_dir, "documents")
    added = spark.createDataFrame(
        [(-1, COPIED), (-2, COPIED + " end"), (-3, COPIED.upper()), (-4, None), (-5, ""), (-6, "only one"), (-6, "only one"), (None, "no id")],
        "doc_id long, text string")
    both = found.unionByName(added, allowMissingColumns=True)
    return both.withColumns({name: F.lit("own") for name in CLASHING}).cache()


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES[:-1]])
def test_stages_keep_columns_and_add_no_rows(spark, odd_dir, docs, name):
    got = dict(corpus_pipeline.STAGES)[name](spark, docs, odd_dir)
    assert got.schema.simpleString() == docs.schema.simpleString()
    count = lambda rows: {r["doc_id"]: r["count"] for r in rows.groupBy("doc_id").count().collect()}
    before, after = count(docs), count(got)
    assert all(after[k] <= before[k] for k in after)
    assert all(r[c] == "own" for r in got.select(*CLASHING).collect() for c in CLASHING)
    none = dict(corpus_pipeline.STAGES)[name](spark, docs.limit(0), odd_dir)
    assert none.columns == docs.columns and none.count() == 0


def test_one_near_copy_stays_and_repeated_rows_count_once(spark, odd_dir, docs):
    got = corpus_pipeline.drop_near_duplicates(spark, docs, odd_dir).where("doc_id < 0 or doc_id is null")
    assert sorted(r.doc_id or 0 for r in got.select("doc_id").collect()) == [-6, -5, -4, -3, 0]


def test_a_text_that_shares_its_id_with_a_copy_stays(spark, odd_dir):
    rows = [(1, COPIED), (2, COPIED), (2, "another text found nowhere else"), (3, COPIED)]
    got = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), odd_dir)
    assert sorted(map(tuple, got.collect())) == [(1, COPIED), (2, "another text found nowhere else")]


def test_whole_pipeline_packs_what_the_stages_keep(spark, odd_dir):
    packed = corpus_pipeline.run(spark, odd_dir)
    known = jobs.table(spark, odd_dir, "documents").select("doc_id")
    assert packed.count() > 0 and packed.join(known, "doc_id", "left_anti").count() == 0
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 2048").count() == 0
