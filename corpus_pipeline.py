"""From raw documents to training tokens, in five stages.

Each stage takes ``(spark, docs, folder)`` and returns a table that is written
before the next stage reads it, so a lost executor never costs more than one
stage. All but the last return the columns of ``documents``.

Rows with a null or empty text, or without words, fail the quality rules. Repeated
rows are copies of one document. A null source is a source of its own. Further
columns pass through all stages but the last, which returns ``doc_id``, ``source``,
``n_tokens``, ``ids`` and ``restored``. The stages that hand texts to Python set the
session's Arrow batches to TEXT_ROWS rows.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketstar.llm import line_dedup, mixing, quality, set_join, subwords
from marketstar.llm.queries import MODEL_FILE, read
from marketstar.session import scratch_path


#: Texts handed to Python at once. The usual 10,000 take hundreds of megabytes outside the heap of each executor.
TEXT_ROWS = 1_000


def _small_batches(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", TEXT_ROWS)


def _with_text(docs: DataFrame, row: str, text: Column) -> list[Column]:
    """The columns of ``docs`` from the struct ``row``, with a new text and its length."""
    new = {"text": text, "n_chars": F.length(text).cast("long")}
    return [new.get(c, F.col(row).getField(c)).alias(c) for c in docs.columns]


def clean(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop failed lines, and documents that are mostly made of them."""
    _small_batches(spark)
    kept = quality.clean_documents(docs)
    return kept.select(*[F.length("text").cast("long").alias(c) if c == "n_chars" else c for c in docs.columns])


def drop_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines that many documents of one source share; every document stays."""
    return line_dedup.drop_boilerplate_lines(docs).select(*_with_text(docs, "row", F.col("text")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of similar ones, the one with the smallest id."""
    _small_batches(spark)
    groups = set_join.similar_groups(docs)
    gone = groups.where("component_id <> doc_id").select(F.col("doc_id").alias("gone")).distinct().checkpoint()
    return docs.join(set_join.sized(gone), docs["doc_id"] == F.col("gone"), "left_anti")


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat documents until all sources weigh the same, and shuffle them."""
    return mixing.mix_sources(docs).select("row.*")


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the texts; ``restored`` says whether the ids decode to the text again."""
    _small_batches(spark)
    model = subwords.read_model(os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    ids = docs.select("doc_id", "source", "text", subwords.encode_texts(model)("text").alias("ids"))
    # The model writes a blank as "▁", so that character comes back as a blank.
    restored = subwords.decode_ids(model)("ids") == F.replace(F.coalesce("text", F.lit("")), F.lit("▁"), F.lit(" "))
    return ids.select("doc_id", "source", F.size("ids").alias("n_tokens"), "ids", restored.alias("restored"))


STAGES = [
    ("quality rules", clean),
    ("line dedup", drop_boilerplate),
    ("near duplicates", drop_near_duplicates),
    ("source mixing", mix),
    ("subword encoding", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
