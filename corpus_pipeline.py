"""Prepare a text corpus for training, stage by stage.

Each stage takes the documents that the one before it kept, is written as Parquet, and is read
again by the next: drop texts without a language, keep one document of each group of near-copies,
cut passages that an earlier document has, mix the sources by weight, and encode the texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm.bpe import encode
from cadence.llm.language import NO_LANGUAGE, identify, learn_languages
from cadence.llm.mixing import mix_sources, mixture
from cadence.llm.queries import WORD
from cadence.llm.repeats import cut_repeats
from cadence.llm.similar import similar_documents
from cadence.plans.store import new_run_dir, write_table

#: Rows in a shard of the mix, about.
SHARD_ROWS = 20_000


def with_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in no language; the others get the language that their text is in, whatever their label says."""
    langs, trees = learn_languages(docs, "doc_id", "text", "lang")
    if trees is None:       # nothing to learn from: nothing to judge by
        return docs
    return docs.withColumn("lang", identify(docs, "text", langs, trees)["lang"]).where(F.col("lang") != NO_LANGUAGE)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-copies, and all without an id.

    Different texts with one id are documents of their own.
    """
    keyed = docs.where("doc_id is not null").withColumn("_key", F.xxhash64("doc_id", "text"))
    parts = similar_documents(keyed.select("_key", "text"), "_key", "text").select("_key", "component_id").distinct()
    first = (keyed.select("_key", "doc_id").join(parts, "_key").groupBy("component_id")
             .agg(F.min(F.struct("doc_id", "_key")).alias("first")).select("first._key"))
    kept = keyed.join(first, "_key", "left_semi").dropDuplicates(["_key"])
    return kept.select(docs.columns).union(docs.where("doc_id is null"))


def without_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 50 words and more that an earlier document has; documents left without words go."""
    cut = cut_repeats(docs, "doc_id", "text", join_words=False).where("n_removed = 0 or n_removed < n_words")
    return cut.withColumns({"text": F.col("kept"), "n_chars": F.length("kept").cast("long")}).select(docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mix the sources 5 : 2 : 1 in turn to one and a half times all words; a document comes as often as it is taken."""
    keyed = docs.withColumn("_key", F.xxhash64("doc_id", "source", "text"))
    sized = keyed.select("_key", "source", F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long").alias("size"))
    drawn = mix_sources(sized, "_key", "source", "size", lambda i: (5, 2, 1)[i % 3], shards=16 + docs.count() // SHARD_ROWS)
    drawn = drawn.where(F.size("shards") > 0).select("_key", "shards").dropDuplicates(["_key"])
    return mixture(keyed.join(drawn, "_key")).select(docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each text, packed as little-endian unsigned 32-bit integers."""
    return docs.select("doc_id", "source", "lang", encode(spark, F.col("text")).alias("token_ids")).withColumn(
        "n_tokens", F.expr("cast(octet_length(token_ids) div 4 as long)"))


STAGES = [
    ("language", with_language),
    ("near copies", without_near_copies),
    ("repeats", without_repeats),
    ("mix", mixed),
    ("tokens", encoded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs, home = spark.read.parquet(f"{data_dir}/documents.parquet"), new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, data_dir), f"{home}/{name.replace(' ', '-')}")
    return docs
