"""The corpus pipeline: raw documents in, packed training windows out.

Each stage works on all that the one before it kept, and its result is
written to shared storage before the next one starts, so a lost executor or
a stopped job costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mintaka.llm import jobs, mixing, packing, pseudonyms, quality_rules, simhash
from mintaka.llm.durable import written
from mintaka.sources.tables import read_table


def quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Leave out documents that the quality rules reject."""
    return quality_rules.good_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.one_per_group(docs)


def personal_data(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Replace personal data and secrets by pseudonyms of the same format."""
    return pseudonyms.with_pseudonyms(docs, jobs.pseudonym_key(spark))


def source_mix(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Take each source's share of words, repeating small sources."""
    return mixing.mixed_documents(docs)


def windows(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Pack the documents' tokens into training windows."""
    return packing.packed(docs, packing.tokenizer_text())


STAGES = [
    ("quality rules", quality),
    ("near-duplicates", near_duplicates),
    ("personal data", personal_data),
    ("source mix", source_mix),
    ("packing", windows),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """The packed windows of the documents table after all stages, with their token ids."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables), f"corpus/{name.replace(' ', '_')}")
    return docs
