"""Prepare a training corpus: filter, deduplicate, mix and tokenise documents.

Each stage takes the documents that the one before kept and is written as Parquet before the
next begins, so a stopped run loses one stage at most.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aula.llm.batches import limit_batches
from aula.llm.bpe import encode
from aula.llm.mixing import take_mix
from aula.llm.quality import clean
from aula.llm.repeats import cut_passages
from aula.llm.simhash import drop_near_duplicates
from aula.llm.storage import stored


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
#: The columns of documents that stages read; others go through them as one.
DOCUMENT = ("doc_id", "text", "lang", "source", "n_chars")


def _keeps_columns(stage: Stage) -> Stage:
    """Keep further columns of any name out of the way of the stage's own, and batches small."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        limit_batches(spark)
        own, further = [c for c in docs.columns if c in DOCUMENT], [c for c in docs.columns if c not in DOCUMENT]
        if not further:
            return stage(spark, docs, sf_dir)
        done = stage(spark, docs.select(*own, F.struct(*further).alias("further_columns")), sf_dir)
        added = [c for c in done.columns if c not in (*own, "further_columns")]
        kept = [c if c in own else F.col("further_columns")[c].alias(c) for c in docs.columns if c not in added]
        return done.select(*kept, *added)

    return run_stage


def _measured(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))


@_keeps_columns
def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject short, repetitive and depleted documents; cut lines that a source repeats everywhere."""
    return _measured(clean(docs))


@_keeps_columns
def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return drop_near_duplicates(docs)


@_keeps_columns
def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds; a document without any word left goes."""
    return _measured(cut_passages(docs))


@_keeps_columns
def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source's documents as often as its target weight asks for."""
    return take_mix(docs)


@_keeps_columns
def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the token ids of every text."""
    return encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("repeated_passages", repeated_passages),
    ("source_mix", source_mix),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
