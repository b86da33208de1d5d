"""Whole-table jobs of the corpus operators.

Each takes the session and a folder of Parquet tables (``documents``, ``benchmark``, ``labels``,
``pages``), applies one operator to the whole table and reduces its texts, spans and ids to counts and
digests that two runs, or two implementations, can be compared by.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelflow.llm import (byte_pairs, context_tree, decontaminate, hard_negatives, language_id, page_templates,
                           quality_rules, repeated_text, resampling, simhash, toxicity, url_rules, web_archive)

#: Sites whose pages are wanted or not, whatever their address looks like otherwise.
SITES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"),
         ("block", "net/fr/")]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Which words of each document lie inside a passage of the benchmark, and from which items."""
    found = decontaminate.find_passages(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of each document and whether the learned quality rules keep it."""
    judged = quality_rules.judge(table(spark, folder, "documents"), table(spark, folder, "labels"))
    return judged.select("doc_id", *quality_rules.COUNTS[:5], "base_failed", "kept")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of each document's token ids, and the digest of what they decode to."""
    return byte_pairs.encode(table(spark, folder, "documents"), digests=True)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of each document and the smallest id of its group of near duplicates."""
    found = simhash.near_duplicates(table(spark, folder, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def held_out(parts: int, part: int):
    """Whether a document belongs to the part of the corpus that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part


def archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page into packaged web archives and describe the records read back from them."""
    pages = table(spark, folder, "pages")
    packages = web_archive.write_archives(pages, web_archive.archive_folder(pages))
    return web_archive.read_archives(packages, with_payload=False).drop("url")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of each document, learned from the labels of three quarters of them."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    labels = table(spark, folder, "labels").where("toxic is not null")
    known = labels.where(~held_out(4, 2)).select("doc_id", "toxic")
    ids = known.where("toxic = 1").select("doc_id").orderBy(F.xxhash64("doc_id")).limit(toxicity.POSITIVE_ROWS)
    toxic = docs.join(F.broadcast(ids), "doc_id", "left_semi")
    share = known.agg(F.avg("toxic")).first()[0] or 0.0
    classifier = toxicity.fit(toxic, docs.where(~held_out(4, 2)), share)
    return toxicity.score(docs, classifier).select(
        "doc_id", held_out(4, 2).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def repeat_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document once stretches of 100 bytes that stand earlier are removed."""
    found = repeated_text.remove_repeats(table(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def text_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of each document under models learned from four fifths of the corpus."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = context_tree.score(docs, docs.where(~held_out(5, 1)))
    return found.select("doc_id", held_out(5, 1).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                        "base_score", "score")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document, learned from two thirds of the labelled ones."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    network = language_id.fit(docs.where(~held_out(3, 1)))
    return language_id.predict(docs, network).select("doc_id", held_out(3, 1).alias("held_out"), "lang_pred", "score")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of each page."""
    found = page_templates.main_text(table(spark, folder, "pages"))
    return found.select("*", F.length("text").cast("bigint").alias("n_chars"))


def address_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is allowed, by site rules first and general patterns after them."""
    return url_rules.judge(table(spark, folder, "pages"), SITES).select("page_id", "host", "path", "rule", "verdict", "pattern")


def hard_negatives_of_anchors(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every hundredth vector. Every seventh one has its label moved on by one, as a wrong label."""
    vectors = table(spark, folder, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.mine(vectors.withColumn("label", label), anchors=F.col("vec_id") % 100 == 0)


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Weight of each document towards the texts of the benchmark, and the twentieth of them that is drawn."""
    found = resampling.draw(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_features", "weight", "score", "rank")
