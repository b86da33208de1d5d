"""Clean a corpus for language-model training, stage by stage.

Each stage takes what the one before it kept. All but the last return documents with their original
columns; the last returns each document's token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelflow.llm import byte_pairs, decontaminate, quality_rules, repeated_text, simhash
from panelflow.llm.jobs import table
from panelflow.session import cut_lineage


def _only(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Documents whose id is listed; a null id counts as an id of its own."""
    wanted = ids.select(F.col("doc_id").alias("_wanted")).distinct()
    return docs.join(wanted, docs["doc_id"].eqNullSafe(wanted["_wanted"]), "left_semi")


def reject_poor_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules learned from ``labels`` reject."""
    return _only(docs, quality_rules.judge(docs, table(spark, sf_dir, "labels")).where("kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Where rows repeat an id, those with the same text count as one; the others stay apart."""
    kept = _only(docs, simhash.near_duplicates(docs).where("doc_id <=> component_id"))
    repeated = docs.groupBy("doc_id").count().where("count > 1").limit(1).count()
    return kept.dropDuplicates(["doc_id", "text"]) if repeated else kept


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut stretches of 100 bytes or more that an earlier document holds; drop what is left empty.

    A character that a cut divides goes too. Documents with a null id stay as they are."""
    kept = (repeated_text.remove_repeats(docs.where("doc_id is not null"), whole_characters=True)
            .where("n_removed < n_bytes or n_bytes = 0").select("doc_id", F.col("kept").cast("string").alias("text")))
    rest = docs.where("doc_id is not null").drop("text", "n_chars").dropDuplicates(["doc_id"])
    joined = kept.join(rest, "doc_id").withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return joined.select(docs.columns).union(docs.where("doc_id is null"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of ``benchmark``."""
    found = decontaminate.find_passages(docs, table(spark, sf_dir, "benchmark"))
    return _only(docs, found.where("n_hit = 0"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document."""
    return byte_pairs.encode(docs)


STAGES = [
    ("quality rules", reject_poor_text),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each writes its result before the next one reads it."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
