"""The corpus operators applied to a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emporium.llm import (collocations, credentials, decontaminate, language, lines, mixing, quality_rules, sharding,
                          simhash, substrings, toxicity, vector_codes)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents pass the quality rules, with the counts behind the verdict."""
    return quality_rules.quality_rules(table(spark, folder, "documents"))


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document stands in benchmark items."""
    return decontaminate.leak_report(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint and the group of near copies it belongs to."""
    return simhash.near_duplicate_report(table(spark, folder, "documents"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where the documents hold credentials."""
    return credentials.secret_report(table(spark, folder, "documents"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's toxicity by a model of the labels."""
    return toxicity.toxicity_report(table(spark, folder, "documents"), table(spark, folder, "labels"))


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document repeat passages of earlier ones."""
    return substrings.repeat_report(table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of each document."""
    return sharding.shard_report(table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language by a model of the known ones."""
    return language.language_report(table(spark, folder, "documents"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of the sources by weight takes of each document."""
    return mixing.mix_report(table(spark, folder, "documents"))


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines of each document stand in many others."""
    return lines.line_report(table(spark, folder, "documents"))


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """A short code for each embedding, with its error."""
    return vector_codes.code_report(table(spark, folder, "embeddings"))


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases that are typical of each language."""
    return collocations.phrase_report(table(spark, folder, "documents"))
