"""The corpus operators applied to the stored tables, with production settings.

Each function takes (spark, tables_dir), reads ``<tables_dir>/<table>.parquet`` and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from soclake.llm import language_id, language_model, license_scan, mixing, ngram_join, packing, personal_data, secret_scan, source_divergence, spot_signatures, url_rules
from soclake.llm.exact_copies import ExactCopies
from soclake.llm.staging import share_package
from soclake.sources.tables import read_table

#: Wanted shares of the words.
DOMAIN_SHARES = {"good": 0.9, "poor": 0.1, "toxic": 0.0}

#: (host, beginning of the path, verdict)
URL_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/fr/", "allow"), ("com", "/de/", "block")]


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    share_package(spark)
    return read_table(spark, tables_dir, "documents")


def fold(folds: int) -> Column:
    """A document's fold: a checksum of its id, so that it never depends on the rest of the table."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def predicted_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled documents of two folds in three."""
    docs = _documents(spark, tables_dir)
    model = language_id.fit(docs.where(fold(3) != 1))
    return model.predict(docs.select("doc_id", (fold(3) == 1).alias("held_out"), "text"))


def exact_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are copies but for the case of A-Z; the one with the largest id stays."""
    return ExactCopies(_documents(spark, tables_dir)).members()


def quality_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labelled documents' domains: toxic, else good or poor by quality."""
    labels = read_table(spark, tables_dir, "labels")
    return labels.select("doc_id", F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "good").when(F.col("quality") == 0, "poor").alias("domain"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's chance to be kept so that good, poor and toxic text get their wanted shares."""
    docs = _documents(spark, tables_dir)
    model = mixing.fit_domains(docs, quality_domains(spark, tables_dir), language="lang")
    return mixing.mixing_rates(docs, model, DOMAIN_SHARES)


def near_copy_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents linked by sharing nine tenths of their three-word runs."""
    return ngram_join.ngram_components(_documents(spark, tables_dir), width=3, percent=90)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as token pieces in sequences of 2048, similar documents near each other."""
    return packing.pack(_documents(spark, tables_dir), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is by a model of the words of four folds in five."""
    docs = _documents(spark, tables_dir).withColumn("held_out", fold(5) == 1)
    scores = language_model.score_texts(docs, ~F.col("held_out"))
    return scores.select("doc_id", (fold(5) == 1).alias("held_out"), *scores.columns[1:])


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's fingerprint, and how it changes when another text replaces the last third."""
    return spot_signatures.edited_fingerprints(_documents(spark, tables_dir))


def secrets_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passwords, keys and random strings in every document."""
    return secret_scan.find_secrets(_documents(spark, tables_dir))


def licenses_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices in every document, with their places."""
    return license_scan.find_licenses(_documents(spark, tables_dir))


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's address may be used."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(read_table(spark, tables_dir, "pages"), rules)


def differing_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much the sources of each language differ in their words, and which words tell them apart."""
    return source_divergence.source_divergence(_documents(spark, tables_dir))


def personal_data_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """E-mail and IP addresses, card and phone numbers in every document, also where they are written another way."""
    return personal_data.find_personal_data(_documents(spark, tables_dir))
