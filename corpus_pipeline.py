"""Preparing the documents table for training: known languages, no copies, a wanted mix, packed sequences.

Each stage takes (spark, documents, tables_dir) and returns what it keeps of the documents; the last returns
token pieces. ``run`` writes every stage's result to the shared working folder and reads it for the next.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from soclake.llm import language_id, mixing, ngram_join, packing
from soclake.llm.exact_copies import ExactCopies
from soclake.llm.queries import DOMAIN_SHARES, quality_domains
from soclake.llm.staging import share_package, staged
from soclake.sources.tables import read_table


def known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that resemble no language of the labelled ones."""
    share_package(spark)
    return language_id.fit(docs).accept(docs)


def distinct_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of every group of equal texts."""
    return ExactCopies(docs).kept()


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of every group that shares most five-word runs."""
    groups = ngram_join.ngram_components(docs)
    return docs.join(groups.where("doc_id != component_id").select("doc_id"), "doc_id", "left_anti")


def wanted_mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops toxic documents, and so many poor ones that good text has its wanted share."""
    model = mixing.fit_domains(docs, quality_domains(spark, tables_dir), language="lang")
    rates = mixing.mixing_rates(docs, model, DOMAIN_SHARES)
    return docs.join(rates.where("not kept").select("doc_id"), "doc_id", "left_anti")


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents as token pieces in sequences of 2048."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("known languages", known_languages),
    ("distinct texts", distinct_texts),
    ("without near copies", without_near_copies),
    ("wanted mix", wanted_mix),
    ("packed", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages applied to the table ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir), name.replace(" ", "_"))
    return docs
