"""From raw documents to token ids: filter, de-duplicate, decontaminate, mask, encode.

``STAGES`` lists the stages in order.  Each takes ``(spark, docs, tables)``, the
documents its predecessor kept, and returns a DataFrame; all but the last return
documents with all their columns.  ``run`` writes each stage's result as Parquet
and reads it back for the next one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from payscope.llm import golay, leaks, novelty, preference, transducer
from payscope.llm.common import saved


def keep_good(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents whose quality score is below the threshold."""
    score = preference.quality(preference.learnt_ranking(docs, spark.read.parquet(f"{tables}/labels.parquet")))
    return docs.where(score("text") >= preference.ACCEPTED)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of every near-duplicate group."""
    return golay.without_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return leaks.without_leaks(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))


def mask_secrets(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Replace secrets in the texts."""
    return novelty.without_secrets(docs)


def encode(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Piece ids of the remaining documents."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], transducer.MODEL_FILE)
    return transducer.encoded(docs, transducer.Transducer.compile(model_file))


STAGES = [
    ("quality", keep_good),
    ("near-duplicates", keep_one_of_each),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("pieces", encode),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
