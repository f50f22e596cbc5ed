"""The corpus operators applied to the standard tables of a data folder.

Every function takes ``(spark, folder)`` and reads whole tables: ``documents``
(doc_id, text, lang, source), ``labels`` (doc_id, toxic) or ``pages``
(page_id, url, html). Results hold ids, counts and digests where the operator's
own output would repeat the corpus.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketstar.llm import (
    exact_dedup,
    line_dedup,
    main_text,
    manifest,
    mixing,
    nearest,
    personal_data,
    quality,
    set_join,
    source_audit,
    substring_dedup,
    subwords,
    toxicity,
)

#: The subword model's file in the tokenizer folder.
MODEL_FILE = "piece_bpe_32k.model"


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def _joined_digest(parts: Column) -> Column:
    return F.sha2(F.array_join(parts, ","), 256)


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the line-first quality rules for every document."""
    docs = read(spark, folder, "documents")
    judged = docs.select("doc_id", quality.line_quality()("text").alias("q"))
    return judged.select("doc_id", *[f"q.{c}" for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_failed_lines", "lost")])


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of identical texts of every document, and which one stays."""
    return exact_dedup.exact_groups(read(spark, folder, "documents"))


def site_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that many pages of its site share."""
    found = line_dedup.drop_boilerplate_lines(read(spark, folder, "documents"))
    return found.select("row.doc_id", "row.source", "text", "n_dropped")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, from a model fitted to labelled ones.

    A third of all documents, chosen by a checksum of their id, is held out of
    the fitting, so that the model's accuracy can be measured on them.
    """
    docs, labels = read(spark, folder, "documents"), read(spark, folder, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    model = toxicity.fit_labelled(docs.select("doc_id", "text"), labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(model)("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    pages = read(spark, folder, "pages").select("page_id", "url", main_text.main_text()("html").alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by 90 % similar sets of three-word shingles."""
    return set_join.similar_groups(read(spark, folder, "documents"), width=3, percent=90)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    found = personal_data.find_personal_data(read(spark, folder, "documents"))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, personal_data.KINDS), F.sha2(written("base"), 256).alias("base_sha256"), written("spans").alias("spans"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """A shuffled training mixture in which every source has the same share of the text."""
    mixed = mixing.mix_sources(read(spark, folder, "documents"))
    return mixed.select("row.doc_id", "copy", "row.source", "row.lang", "row.text")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that stand in an earlier one, and what was cut where."""
    found = substring_dedup.drop_repeated_passages(read(spark, folder, "documents"))
    return found.select("row.doc_id", "text", F.size("removed").alias("n_removed"), "removed")


def subword_round_trip(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's subword ids and the text decoded from them, as digests.

    ``tokenizers`` is the folder of the model; it defaults to ``TOKENIZER_DIR``.
    """
    model = subwords.read_model(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], MODEL_FILE))
    texts = read(spark, folder, "documents").select("doc_id", subwords.round_trip(model)("text").alias("t"))
    return texts.select(
        "doc_id", F.size("t.ids").cast("long").alias("n_tokens"),
        _joined_digest(F.col("t.ids").cast("array<string>")).alias("ids_sha256"), F.sha2("t.decoded", 256).alias("decoded_sha256"))


def tamper_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """A Merkle manifest of all documents, grouped by language, and whether each row still matches it.

    To show that changes are noticed, the text of every third document (by a
    checksum of its id) is put into lower case before its row is checked.
    """
    docs = read(spark, folder, "documents").select("doc_id", "source", "lang", "n_chars", "text")
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    digest = lambda text: manifest.row_digest(*[F.col(c) for c in ("doc_id", "source", "lang", "n_chars")], text)
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    leaves = docs.select(F.col("lang").alias("tree"), F.col("doc_id").alias("id"), digest(F.col("text")).alias("digest"),
                         F.when(changed, digest(F.translate("text", upper, lower))).alias("altered"))
    proofs = manifest.prove_rows(leaves.withColumn("claimed", F.coalesce("altered", "digest")))
    return proofs.select(F.col("id").alias("doc_id"), "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified")


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language lie apart, and the terms that mark each of them."""
    return source_audit.source_divergence(read(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other embeddings of every twentieth one."""
    found = nearest.nearest(read(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
