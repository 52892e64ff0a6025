"""The corpus operators applied to whole tables: each returns compact rows for every document or query."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm.bpe import decode, encode
from cadence.llm.chat import perspectives
from cadence.llm.hamming import nearest_vectors
from cadence.llm.language import identify, learn_languages
from cadence.llm.mixing import mix_sources
from cadence.llm.phrases import collocations
from cadence.llm.quality import labelled_sample, learn_quality, quality
from cadence.llm.repeats import cut_repeats
from cadence.llm.sharding import shard_by_size
from cadence.llm.similar import similar_documents
from cadence.llm.simhash import similar_prints
from cadence.llm.vectors import usable
from cadence.llm.voronoi import largest_products


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document; token counts and checksums of ids and decoded text."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    coded = docs.select("doc_id", encode(spark, F.col("text")).alias("ids"))
    coded = coded.select("doc_id", "ids", decode(spark, F.col("ids")).alias("decoded"))
    return coded.select(
        "doc_id", F.expr("cast(octet_length(ids) div 4 as long)").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight shards of all documents with nearly equal bytes; equal texts stay together.

    Only copies that no shard has room for are divided.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    text = F.coalesce("text", F.lit(""))
    sized = docs.select("doc_id", (F.octet_length(text).cast("long") + 1).alias("size"),
                        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64("text").alias("text_key"))
    cut = shard_by_size(sized, "size", F.col("text_key"), F.xxhash64("doc_id"), 8)
    return cut.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                      F.lit(None).cast("int").alias("grown_shard"))


WORD = r"[^\x20\x09-\x0D]+"


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents to one and a half times their words, sources weighing 5, 2, 1 in turn."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    sized = docs.select("doc_id", "source", F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long").alias("size"))
    mix = mix_sources(sized, "doc_id", "source", "size", lambda i: (5, 2, 1)[i % 3])
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.size("shards")).alias("taken"),
                      "source", "shards")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language from trees learned on four fifths of the labelled documents."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    langs, trees = learn_languages(docs.where(~held_out), "doc_id", "text", "lang")
    found = docs.select("doc_id", held_out.alias("held_out"), identify(docs, "text", langs, trees).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality with a model learned on labelled documents, a third of them held out.

    Which labels to learn from is settled first, in a number with a bound, so that no text is shuffled.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "quality")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    chosen = F.broadcast(labelled_sample(labels.where(~held_out), "doc_id", "quality"))
    model = learn_quality(docs.join(chosen, "doc_id"), "doc_id", "text", "quality")
    scored = docs.select("doc_id", held_out.alias("held_out"), quality(docs, "text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut passages of 50 words and more that an earlier document has; counts and a checksum of what is kept."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return cut_repeats(docs, "doc_id", "text").select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The component of near-copies that each document belongs to: five-word shingles, similarity 0.8 or more."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return similar_documents(docs, "doc_id", "text")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings, about, of every hundredth one."""
    rows = spark.read.parquet(f"{data_dir}/embeddings.parquet").where(
        usable("embedding") & F.expr("exists(embedding, x -> x <> 0)"))
    return nearest_vectors(rows.select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector")), F.col("id") % 100 == 0, 10)


def largest_embedding_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five largest inner products of every fiftieth embedding, in steps of 1/256 per component."""
    rows = spark.read.parquet(f"{data_dir}/embeddings.parquet").where(usable("embedding"))
    steps = F.expr("transform(embedding, x -> floor(256 * double(x)))")
    return largest_products(rows.select(F.col("vec_id").alias("id"), steps.alias("vector")), F.col("id") % 50 == 0, 5)


def dialogue_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation as a training example for each of its participants."""
    turns = spark.read.parquet(f"{data_dir}/conversations.parquet")
    return perspectives(turns, "conv_id", "turn", "role", "text")


def word_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two thousand phrases of each language whose words stick together most."""
    return collocations(spark.read.parquet(f"{data_dir}/documents.parquet").select("lang", "text"), "text", "lang")


def near_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """The component of documents with nearly the same fingerprint that each document belongs to."""
    return similar_prints(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"), "doc_id", "text")
