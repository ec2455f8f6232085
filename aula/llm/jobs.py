"""One function per corpus job: ``(spark, source_dir) -> DataFrame``.

The folder holds the Parquet tables ``documents``, ``embeddings``, ``pages`` and
``conversations``. Every job runs over its whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aula.llm.bpe import decode, encode
from aula.llm.chat import format_chats, read_chats, text_part
from aula.llm.licences import find_licences
from aula.llm.mixing import mix
from aula.llm.neighbours import nearest
from aula.llm.pages import main_text
from aula.llm.quality import judge
from aula.llm.repeats import remove_repeats
from aula.llm.runs import periodic_runs
from aula.llm.simhash import simhash_components
from aula.llm.storage import scratch_dir, stored
from aula.llm.token_files import read_tokens, write_tokens
from aula.llm.warc import read_pages, write_archive
from aula.llm.whitening import whiten


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def near_duplicate_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of each document."""
    return simhash_components(_table(spark, source_dir, "documents"))


def token_digests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token count, and digests of token ids and of the text decoded from them, per document."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    documents = _table(spark, source_dir, "documents").select("doc_id", "text")
    return decode(encode(documents, ranks).drop("text"), ranks).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words that the mix of sources takes of each document."""
    return mix(_table(spark, source_dir, "documents"))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations (conv_id, turn, role, text), read the texts back and describe them."""
    turns = conversations.select("conv_id", "turn", "role", text_part(F.col("text")).alias("parts"))
    read = read_chats(format_chats(turns))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for each document."""
    return judge(_table(spark, source_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "removed_words"
    )


def document_licences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licences that each document names or quotes."""
    return find_licences(_table(spark, source_dir, "documents"))


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive all pages as WARC records and list what the archive says of each."""
    path = scratch_dir(spark, "pages-warc")
    write_archive(_table(spark, source_dir, "pages"), path)
    read = read_pages(spark, path)
    response = F.col("record_type") == "response"
    return read.select(
        "page_id",
        F.when(response, F.octet_length("payload")).otherwise(F.col("payload_bytes")).cast("long").alias("payload_bytes"),
        F.when(response, F.sha2("payload", 256)).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type",
        "refers_to",
        "intact",
    )


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of each web page."""
    return main_text(_table(spark, source_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return nearest(_table(spark, source_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of each document without passages that an earlier one holds."""
    documents = _table(spark, source_dir, "documents").select("doc_id", "text")
    return remove_repeats(documents).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def run_digests(documents: DataFrame) -> DataFrame:
    """Periodic runs of every text of ``documents`` (doc_id, text), the longest one, and what is left without repetitions."""
    found = periodic_runs(documents.select("doc_id", "text"))
    # The longest run; of several, the first, then that with the smallest period.
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    line = lambda r: F.concat(F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")), F.lit("\n"))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        longest.alias("longest"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    ).selectExpr(
        "doc_id",
        "n_runs",
        "-longest.start AS start",
        "longest.length AS length",
        "-longest.period AS period",
        "1000 * longest.length div -longest.period AS exponent_milli",
        "runs_sha256",
        "collapsed_sha256",
    )


def token_file_digests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the tokens of all documents to binary files, and list what the files hold of each.

    ``start`` counts the tokens of all documents before; each document ends with token 2.
    """
    path = scratch_dir(spark, "token-files")
    write_tokens(_table(spark, source_dir, "documents"), path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=2)
    read = stored(read_tokens(spark, path).select("file", "start", "doc_id", "n_tokens", F.crc32("token_ids").alias("ids_crc32")), "token-digests")
    # One row a file, of millions of tokens each: few enough for one ordered window.
    files = read.groupBy("file").agg(F.sum("n_tokens").alias("held"))
    before = F.sum("held").over(Window.orderBy("file")) - F.col("held")
    return read.join(files.select("file", before.alias("before")), "file").select("doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids_crc32")


def whitened_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Coordinates of each vector on the first four principal components, with unit variance."""
    return whiten(_table(spark, source_dir, "embeddings"))
