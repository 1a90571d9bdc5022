import os

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_columns_and_drop_what_they_should(spark, data_dir):
    sf_dir = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    item = spark.read.parquet(f"{sf_dir}/benchmark.parquet").where("text is not null").orderBy(F.length("text").desc()).first().text
    prose = " ".join(f"word{i} of{i % 17}" for i in range(60))
    # Made-up documents: a copied pair, a benchmark passage, one that is too short, and one with an address.
    extra = [(10**9, prose), (10**9 + 1, prose), (10**9 + 2, f"{prose[::-1]} {item} {item}"), (10**9 + 3, "short"), (10**9 + 4, prose.upper() + " me@a.io 10.1.2.3")]
    extra = spark.createDataFrame([(doc_id, text, "en", "test", len(text)) for doc_id, text in extra], docs.schema)
    rows = docs.unionByName(extra)
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, rows, sf_dir)
        assert found.columns == docs.columns
        kept[name] = {row.doc_id - 10**9 for row in found.where(f"doc_id >= {10**9}").collect()}
    assert kept["quality rules"] == {0, 1, 2, 4}
    assert kept["near-duplicates"] == {0, 2, 3, 4}
    assert kept["benchmark decontamination"] == {0, 1, 3, 4}
    hidden = stage(spark, rows, sf_dir).where(f"doc_id = {10**9 + 4}").first()
    assert "me@a.io" not in hidden.text and "10.1.2.3" not in hidden.text and hidden.n_chars == len(hidden.text)


def test_the_whole_pipeline(spark, data_dir):
    for folder in ("sf0.001", "odd"):
        found = corpus_pipeline.run(spark, os.path.join(data_dir, folder))
        assert 0 < found.where("size(ids) = n_tokens").count() == found.count()


def test_stages_keep_columns_of_any_name(spark, data_dir):
    sf_dir = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").where("doc_id < 40")
    docs = docs.withColumns({name: F.lit("own") for name in ("quality_stratum", "quality_kept", "quality_measures", "n_entities", "row")})
    for _, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, sf_dir)
        assert found.columns == docs.columns
        assert found.where("quality_stratum || quality_kept || quality_measures || n_entities || row != 'ownownownownown'").isEmpty()
