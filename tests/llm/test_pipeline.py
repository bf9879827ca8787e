"""The corpus pipeline on tables with nulls, repeated rows and repeated keys."""

import corpus_pipeline


def test_stages_keep_columns_and_only_remove_documents(spark, data_root):
    tables = f"{data_root}/odd"
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        kept = corpus_pipeline.saved(stage(spark, docs, tables), "stage")
        assert 0 < kept.count() <= docs.count(), name
        assert kept.columns == columns or name == "pieces"
        docs = kept
    assert docs.where("size(ids) != n_pieces").count() == 0
