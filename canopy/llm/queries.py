"""The corpus operators applied to whole tables, with the settings used in production.

Each function takes a session and a folder with the tables ``documents``,
``pages``, ``benchmark`` and ``labels``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from canopy.llm import archive, collocations, decontamination, fingerprint, jaccard, language, licenses, packing, personal_data, search, toxicity, url_filter, web_text
from canopy.llm.common import read_table


def similar_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that share at least 90% of their three-word shingles."""
    return jaccard.similar_documents(read_table(spark, tables, "documents"), jaccard.Similarity(words=3, percent=90))


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of those not held out."""
    return toxicity.predict_toxicity(read_table(spark, tables, "documents"), read_table(spark, tables, "labels"))


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Main text of every web page."""
    return web_text.extract_text(read_table(spark, tables, "pages"))


def benchmark_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """Benchmark passages in every document."""
    return decontamination.contamination(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))


def personal_data_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data.personal_data(read_table(spark, tables, "documents"))


def page_archive(spark: SparkSession, tables: str) -> DataFrame:
    """All pages written to a content-addressed archive, as read back from it."""
    return archive.archive_pages(read_table(spark, tables, "pages"))


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, tables, "documents"))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Language of every document, learned from those not held out."""
    return language.predict_languages(read_table(spark, tables, "documents"))


def document_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint of every document, and its likeness to an edited text and to the next document."""
    return fingerprint.fingerprint_neighbours(read_table(spark, tables, "documents"))


def license_statements(spark: SparkSession, tables: str) -> DataFrame:
    """Licence statements in all documents."""
    return licenses.find_licenses(read_table(spark, tables, "documents"))


def benchmark_rankings(spark: SparkSession, tables: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search.rank_documents(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))


def phrase_collocations(spark: SparkSession, tables: str) -> DataFrame:
    """The 2,000 best phrases of each language."""
    return collocations.collocations(read_table(spark, tables, "documents"))


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Whether the address of each page is allowed or blocked."""
    return url_filter.judge_urls(read_table(spark, tables, "pages"))
