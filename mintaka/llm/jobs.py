"""Jobs over the corpus tables: each applies one operator with production settings.

Every function takes the session and the folder of Parquet tables, works on
the whole table and returns one compact row per result.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mintaka.llm import (
    exact_dedup,
    importance,
    language_id,
    license_scan,
    mixing,
    multi_index,
    packing,
    pseudonyms,
    quality_rules,
    simhash,
    site_style,
    token_alignment,
)
from mintaka.llm.sampling import hash_sample
from mintaka.sources.tables import read_table

#: Labelled documents that stand for the target text, at most; they are broadcast.
TARGET_DOCS = 10_000


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and verdict of the voting quality rules for every document."""
    docs = read_table(spark, tables, "documents")
    f = F.col("figures")
    return quality_rules.judged(docs, keep=("doc_id",)).select(
        "doc.doc_id",
        *(f[c].cast("long").alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        "base_failed", "kept", "quality",
    )


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(read_table(spark, tables, "documents"))
    return found.select(
        F.col("id").alias("doc_id"),
        F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"),
        F.col("component").alias("component_id"),
    )


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How many words the source mix takes of every document."""
    return mixing.mixed_sizes(read_table(spark, tables, "documents"))


def packed_windows(spark: SparkSession, tables: str) -> DataFrame:
    """Where every piece of every document lies in the packed training windows."""
    return packing.packed(read_table(spark, tables, "documents"), packing.tokenizer_text()).drop("ids")


def pseudonym_key(spark: SparkSession) -> bytes:
    """The secret key that the session sets in ``spark.mintaka.pseudonym.key``, or a new one.

    Under one key, equal values get equal pseudonyms in every run; a new key
    links them within this run alone.
    """
    return (spark.conf.get("spark.mintaka.pseudonym.key", None) or secrets.token_hex(16)).encode()


def documents_with_pseudonyms(spark: SparkSession, tables: str) -> DataFrame:
    """All documents, with personal data and secrets replaced by pseudonyms."""
    return pseudonyms.with_pseudonyms(read_table(spark, tables, "documents"), pseudonym_key(spark))


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, by inner product."""
    return multi_index.neighbours(read_table(spark, tables, "embeddings"), F.col("vec_id") % 20 == 0)


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predicted language of every document; a fifth of them is held out of the training."""
    docs = read_table(spark, tables, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = language_id.fit(docs.where(~held_out))
    return docs.select(
        "doc_id", held_out.alias("held_out"), language_id.predicted(model, F.col("text")).alias("p")
    ).select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score")


def documents_like_good_ones(spark: SparkSession, tables: str) -> DataFrame:
    """Documents drawn for their likeness to those labelled good and harmless.

    As large a share of all documents is drawn as is good among the labelled:
    none if no label is good, or if there are no labels.
    """
    labels = read_table(spark, tables, "labels")
    rows, share = labels.agg(F.count(F.lit(1)), F.avg(F.when(F.col("quality") == 1, 1.0).otherwise(0.0))).first()
    wanted = labels.where("quality = 1 and toxic = 0").select("doc_id").distinct()
    targets = hash_sample(wanted, rows, TARGET_DOCS, "doc_id", seed=importance.SEED).withColumn("target", F.lit(True))
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    drawn = importance.resampled(docs.join(F.broadcast(targets), "doc_id", "left"), share or 0.0)
    return drawn.select("doc_id", "log_weight", "key", F.lit(True).alias("kept"))


def licence_mentions(spark: SparkSession, tables: str) -> DataFrame:
    """Licences that every document mentions or quotes."""
    return license_scan.licences(read_table(spark, tables, "documents"))


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Main text of every web page."""
    return site_style.main_text(read_table(spark, tables, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def exact_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents are copies of another one but for white space, and which one of them stays."""
    return exact_dedup.copies(read_table(spark, tables, "documents")).select(
        "doc.doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def token_alignments(spark: SparkSession, tables: str) -> DataFrame:
    """How the tokens of two tokenizers match in every document."""
    return token_alignment.alignments(
        read_table(spark, tables, "documents"), packing.tokenizer_text(), token_alignment.piece_model()
    )
