"""Turn raw documents into a training mix of token ids.

Each stage takes the session, the documents that the stage before it kept, and the folder of all tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lumen.llm.decontamination import drop_contaminated
from lumen.llm.language import keep_known_languages
from lumen.llm.mixing import mix_sources
from lumen.llm.near_duplicates import drop_near_duplicates
from lumen.llm.text import saved
from lumen.llm.token_files import tokenize_documents
from lumen.session import read_table


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text shows none of the languages."""
    return keep_known_languages(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def clean_of_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that consist of benchmark passages to a twentieth or more."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source's documents as often as its weight asks for."""
    return mix_sources(docs)


def token_pages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the mix as compressed token ids and list where each document lies."""
    return tokenize_documents(docs)


STAGES = [
    ("language", known_languages),
    ("near duplicates", distinct_documents),
    ("benchmarks", clean_of_benchmarks),
    ("mix", mixed_sources),
    ("tokens", token_pages),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; what each one keeps is written before the next begins."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, sf_dir), "stage")
    return STAGES[-1][1](spark, docs, sf_dir)
