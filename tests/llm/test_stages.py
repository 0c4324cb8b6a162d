"""The corpus stages one after another, on invented documents with nulls, repeats and columns named as the operators' own."""

import os

from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, component_id string, kept int, `row` string, size long"


def prose(seed, sentences=30):
    """Made-up sentences in which no three words come twice."""
    return "\n".join(f"The keeper{seed}x{i} saw lantern{seed}y{i} near harbour{seed}z{i}." for i in range(sentences))


def documents(spark, rows):
    return spark.createDataFrame([(i, t, "en", s, len(t or ""), "mine", 7, None, None) for i, t, s in rows], SCHEMA)


def test_stages_keep_clean_documents_and_all_columns(spark, scratch_dir):
    shared = " ".join(f"passage{i}" for i in range(60))
    rows = [(1, prose(1), "a"), (2, prose(2) + "\n" + shared, None), (3, prose(3) + "\n" + shared, "b"),
            (4, prose(1), "b"), (5, None, "a"), (6, "", None), (7, "too short", "a"), (2, prose(2) + "\n" + shared, None)]
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    docs, seen = documents(spark, rows), {}
    for i, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, scratch_dir).write.parquet(os.path.join(scratch_dir, str(i)))
        before, docs = docs, spark.read.parquet(os.path.join(scratch_dir, str(i)))
        if name != "tokens":
            assert set(before.columns) <= set(docs.columns)
            assert {(r.component_id, r.kept, r.row, r["size"]) for r in docs.collect()} == {("mine", 7, None, None)}
        seen[name] = sorted(r.doc_id for r in docs.collect())
    assert seen["quality rules"] == [1, 2, 2, 3, 4]
    assert seen["near-duplicates"] == [1, 2, 2, 3]
    assert set(seen["repeated passages"]) == {1, 2, 3}
    assert seen["repeated passages"] == seen["source mix"] == seen["tokens"]
    texts = {r.doc_id: r.text for r in spark.read.parquet(os.path.join(scratch_dir, "2")).collect()}
    assert texts[1] == prose(1) and shared not in texts[3] and "keeper3x29" in texts[3]


def test_stages_accept_no_documents(spark, scratch_dir):
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, documents(spark, []).withColumn("slot", F.lit(0).cast("long")), scratch_dir).isEmpty()
