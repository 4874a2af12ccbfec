"""Prepare a text corpus for training: filter, deduplicate, decontaminate, sanitise and pack.

Each stage takes the documents that its predecessor kept and returns those it
keeps, with the same columns. The last returns the packed pieces. ``run``
stores every stage's result before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.llm import decontamination, jaccard, packing, personal_data, toxicity
from canopy.llm.common import bound_batches, held_out, read_table
from canopy.session import materialize, temporary_tables


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that do not count as toxic, by the labels of those not held out."""
    labels = read_table(spark, sf_dir, "labels").where(~held_out(F.col("doc_id")))
    scored = toxicity.score_toxicity(docs, toxicity.train(docs, labels), "_toxicity")
    return scored.where(F.col("_toxicity") < toxicity.THRESHOLD).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80% of its five-word shingles: the one with the smallest id.

    Documents without words are in no group, and all stay. Rows that repeat
    both id and text count as copies.
    """
    groups = jaccard.similar_documents(docs)
    leaders = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).groupBy("doc_id").agg((F.sum(F.signum("n_shingles")) > 1).alias("_repeated"))
    leaders = materialize(leaders.withColumnRenamed("doc_id", "_leader"), "group-leaders")
    kept = docs.join(leaders, docs["doc_id"].eqNullSafe(leaders["_leader"]))
    if leaders.where("_repeated").isEmpty():
        return kept.select(*docs.columns)
    once = kept.where("_repeated").dropDuplicates(["doc_id", "text"])
    return kept.where("NOT _repeated").unionByName(once).select(*docs.columns)


def remove_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut benchmark passages out of the documents; one that holds nothing else goes."""
    found = decontamination.find_benchmark(docs, read_table(spark, sf_dir, "benchmark"), "_benchmark")
    at = F.col("_benchmark")
    rest = found.where((at["n_hit"] == 0) | (at["n_hit"] < at["n_words"]))
    cut = F.when(at["n_hit"] > 0, decontamination.remove_spans(F.col("text"), at["spans"])).otherwise(F.col("text"))
    return rest.withColumn("text", cut).select(*docs.columns)


def sanitise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data, and the words that disclose it, by what kind they are."""
    bound_batches(spark)
    return personal_data.sanitise(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the remaining documents into training sequences."""
    bound_batches(spark)
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", remove_benchmark),
    ("personal data", sanitise),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of the folder ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with temporary_tables(spark) as keep:
            docs = keep(stage(spark, docs, sf_dir), "corpus-" + name.replace(" ", "-"))
    return docs
