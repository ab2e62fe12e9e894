import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cardrisk.llm import queries

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, spans int, lines string, score string"


def rows_of(texts):
    """Rows with all columns of documents, and some whose names the stages use inside."""
    return [(i, t, "en", "web", len(t or ""), i, "kept", "kept") for i, t in enumerate(texts)]


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]])
def test_stages_keep_clean_rows_and_columns(spark, small, stage):
    clean = "A walk along the river in the morning sun\nwith bread and cheese for later."
    repeated = "the very same line of words stands in two documents"
    docs = spark.createDataFrame(rows_of([None, "", clean, repeated, repeated]), COLUMNS)
    docs = docs.union(docs.where("doc_id = 2"))
    kept = stage(spark, docs, small)
    assert kept.schema.simpleString() == docs.schema.simpleString()
    found = {r.doc_id: r for r in kept.collect()}
    assert found[2].text == clean and found[2].n_chars == len(clean) and found[2].score == "kept"
    assert found.keys() >= {0, 2, 3}
    assert stage(spark, docs.limit(0), small).collect() == []
    assert stage(spark, docs.select("doc_id", "text"), small).columns == ["doc_id", "text"]


def test_toxic_and_contaminated_documents_go(spark, medium):
    documents, labels = (queries.read(spark, medium, t) for t in ("documents", "labels"))
    toxic = documents.join(labels.where("toxic = 1"), "doc_id", "left_semi")
    assert corpus_pipeline.drop_toxic(spark, toxic, medium).count() < toxic.count() / 4
    item = queries.read(spark, medium, "benchmark").where(F.length("text") > 60).first().text
    docs = spark.createDataFrame(rows_of(["some words before " + item, "no such passage"]), COLUMNS)
    assert [r.doc_id for r in corpus_pipeline.drop_contaminated(spark, docs, medium).collect()] == [1]


def test_a_run_gives_token_ids_of_what_is_left(spark, small):
    tokens = corpus_pipeline.run(spark, small)
    assert tokens.columns == ["doc_id", "lang", "source", "ids", "decoded"]
    ids = [r.doc_id for r in tokens.select("doc_id").collect()]
    total = queries.read(spark, small, "documents").count()
    assert len(ids) == len(set(ids)) and total / 2 < len(ids) < total


def test_one_row_of_each_group_of_near_duplicates_stays(spark, tmp_path):
    text = "the quick brown fox jumps over the lazy dog and runs away"
    rows = [(None, "a text of its own without id"), (None, text), (7, text), (7, text), (9, text.upper())]
    rows += [(None, "twice without id"), (None, "twice without id"), (3, "one id"), (3, "and two texts"), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    docs.repartition(3).write.parquet(str(tmp_path / "docs"))
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.read.parquet(str(tmp_path / "docs")), "")
    assert kept.columns == docs.columns
    expected = [rows[0], rows[2], rows[5], *rows[7:]]
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(expected, key=str)
