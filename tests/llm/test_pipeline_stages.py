"""Every pipeline stage on small made-up documents, odd rows among them."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from pricelake.sources.tables import table_path
from tests.llm.corpus_rows import ODD_TEXTS, documents, prose

# Invented texts: the words stand in for insults.
TOXIC, CLEAN = "grmblfx zzurk you vlopt qwyxt", "lovely day"
BENCHMARK = prose(40, 900)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    texts = [f"{prose(60, k)} {(TOXIC, CLEAN)[k % 2]} {prose(20, k + 500)}" for k in range(300)]
    docs = documents(spark, texts)
    docs.write.parquet(table_path(path, "documents"))
    spark.createDataFrame([(k, int(k % 3 > 0), 1 - k % 2) for k in range(300)],
                          "doc_id long, quality int, toxic int").write.parquet(table_path(path, "labels"))
    spark.createDataFrame([(1, BENCHMARK), (2, None)], "item_id long, text string").write.parquet(
        table_path(path, "benchmark"))
    return path


def ids(df):
    return sorted((-1 if r["doc_id"] is None else r["doc_id"]) for r in df.select("doc_id").collect())


def test_toxic_documents_go_and_others_stay(spark, folder):
    odd = documents(spark, ODD_TEXTS).withColumn("doc_id", F.col("doc_id") + 1000)
    docs = spark.read.parquet(table_path(folder, "documents")).unionByName(odd)
    left = corpus_pipeline.drop_toxic(spark, docs, folder)
    assert left.columns == docs.columns
    assert ids(left) == [*range(1, 300, 2), *range(1000, 1000 + len(ODD_TEXTS))]


def test_fragments_fail_the_quality_stage(spark, folder):
    docs = documents(spark, [None, "", "too short", "same " * 300])
    assert ids(corpus_pipeline.drop_low_quality(spark, docs, folder)) == []


def test_one_document_of_each_class_stays(spark, folder):
    long = prose(100, 1)
    docs = documents(spark, [long, long + " end", prose(100, 2), long, None, ""])
    nameless = docs.selectExpr("cast(null as long) doc_id", "text", "lang", "score", "part", "node").limit(1)
    docs = docs.unionByName(docs.where("doc_id = 2")).unionByName(nameless)
    left = corpus_pipeline.drop_near_duplicates(spark, docs, folder)
    assert left.columns == docs.columns and ids(left) == [-1, 0, 2, 4, 5]


def test_documents_with_benchmark_text_go(spark, folder):
    docs = documents(spark, [None, prose(80, 3), f"{prose(30, 4)} {BENCHMARK} {prose(30, 5)}"])
    assert ids(corpus_pipeline.drop_contaminated(spark, docs, folder)) == [0, 1]


@pytest.mark.parametrize("stage", [f for _, f in corpus_pipeline.STAGES])
def test_stages_take_no_documents(spark, folder, stage):
    assert stage(spark, documents(spark, []), folder).count() == 0


def test_every_kept_document_is_packed(spark, folder):
    packed = corpus_pipeline.run(spark, folder)
    kept = set(ids(packed))
    assert kept and all(k % 2 for k in kept)
