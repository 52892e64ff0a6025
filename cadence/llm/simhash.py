"""Link documents whose fingerprints differ in few bits: deletion variants of fingerprint halves.

A fingerprint has the majority bit of all shingle hashes in each of its 64 places.  If two differ in
three places at most, one of their halves differs in one place at most.  Each half is indexed 32
times, every time with another bit as a wildcard; halves that differ in one place or none then have
an equal entry, which an equality join finds and a count of differing bits verifies.

Equal fingerprints count once.  Where very many different ones share an entry, they are not paired
up: fingerprints that can be turned into the same one by flipping one bit are tied to one of them,
which leaves a group of near copies almost whole, and only pairs not connected by then are compared.

Entries and links grow with the documents, and Spark takes them for smaller than they are (64 entries
for as small as the fingerprint they come from).  So all joins shuffle both sides instead of gathering
one on the driver.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm.components import connected
from cadence.plans.store import new_run_dir, write_table

#: Most fingerprints of one entry that are paired up directly.
CROWD = 1000
#: Bytes of a text that are split into words at once.
PART = 1 << 20
SPACE = re.compile(rb"[\x20\x09-\x0D]")


def shingle_hashes(text: bytes, words_each: int) -> Iterator[np.ndarray]:
    """XXH64 (seed 42) of every shingle of a text, part by part; a shorter text is one shingle."""
    digest, at, before, some = partial(xxhash.xxh64_intdigest, seed=42), 0, [], False
    while at < len(text):
        cut = SPACE.search(text, at + PART)
        end = cut.start() if cut else len(text)
        words = before + text[at:end].lower().split()
        shingles = map(b" ".join, zip(*(words[i:] for i in range(words_each))))
        hashes = np.fromiter(map(digest, shingles), np.uint64)
        some = some or len(hashes) > 0
        yield hashes
        before, at = words[max(0, len(words) - words_each + 1):], end
    if before and not some:
        yield np.array([digest(b" ".join(before))], np.uint64)


def fingerprint(text: bytes, words_each: int = 3) -> int:
    """The bits that are set in more than half of the shingle hashes; zero for a text without words."""
    ones, n = np.zeros(64, np.int64), 0
    for hashes in shingle_hashes(text, words_each):
        bits = np.unpackbits(hashes.astype(">u8").view(np.uint8)).reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.int64)
        n += len(hashes)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def fingerprints(documents: DataFrame, doc_id: str, text: str, words_each: int = 3) -> DataFrame:
    """(doc, print): every row's id and fingerprint, the latter as a signed number."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            found = np.array([fingerprint(x.as_py() or b"", words_each) for x in texts], np.uint64)
            yield pa.record_batch({"doc": batch.column("doc"), "print": found.view(np.int64)})

    return documents.select(F.col(doc_id).cast("long").alias("doc"), F.col(text).alias("text")).mapInArrow(
        describe, "doc long, print long")


def shared_entries(prints: DataFrame) -> DataFrame:
    """(entry, print, wild, n): the 64 entries of every fingerprint, as far as another fingerprint has them too."""
    wild = F.explode(F.expr("sequence(0, 63)")).alias("wild")
    half = "(shiftrightunsigned(print, 32 * (wild div 32)) & 4294967295L & ~shiftleft(1L, wild % 32))"
    entries = prints.select("print", wild).select("print", "wild", F.expr(f"shiftleft(cast(wild AS long), 32) | {half}").alias("entry"))
    shared = entries.groupBy("entry").agg(F.count("*").alias("n")).where("n > 1")
    return entries.join(shared.hint("merge"), "entry")


def near_prints(prints: DataFrame, home: str, crowd: int = CROWD) -> DataFrame:
    """Links (a, b) that tie together all different fingerprints with three or fewer differing bits."""
    met = write_table(shared_entries(prints), f"{home}/met")

    def compared(rows: DataFrame, also: str = "true") -> DataFrame:
        """Pairs with an equal entry, at the wildcard where their halves differ or the first one if they don't."""
        a, b = (rows.select("entry", "wild", *[F.col(c).alias(c + s) for c in rows.columns if c not in ("entry", "wild", "n")])
                for s in ("_a", "_b"))
        differ = "shiftrightunsigned(print_a ^ print_b, 32 * (wild div 32)) & 4294967295L"
        once = f"({differ}) = if(wild % 32 = 0, ({differ}) & 1L, shiftleft(1L, wild % 32))"
        return (a.join(b.drop("wild").hint("merge"), "entry").where("print_a < print_b AND bit_count(print_a ^ print_b) <= 3")
                .where(once).where(also).select(F.col("print_a").alias("a"), F.col("print_b").alias("b")))

    links = write_table(compared(met.where(F.col("n") <= crowd)), f"{home}/links")
    many = met.where(F.col("n") > crowd)
    if many.isEmpty():
        return links
    crowded = many.select("print").distinct()
    flips = crowded.select("print", F.explode(F.expr("concat(array(0L), transform(sequence(0, 63), i -> shiftleft(1L, i)))")).alias("flip"))
    flips = flips.select("print", F.expr("print ^ flip").alias("meeting"))      # 65 fingerprints at most meet in each
    least = flips.groupBy("meeting").agg(F.min("print").alias("least"), F.count("*").alias("n")).where("n > 1")
    tied = flips.join(least.hint("merge"), "meeting").where("print <> least").select(F.col("print").alias("a"), F.col("least").alias("b")).distinct()
    roots = connected(links.union(tied))
    parts = many.join(roots.withColumnsRenamed({"node": "print", "root": "part"}).hint("merge"), "print", "left").withColumn(
        "part", F.coalesce("part", "print"))
    mixed = parts.groupBy("entry").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high").select("entry")
    rest = compared(parts.join(mixed.hint("merge"), "entry"), "part_a <> part_b")
    return roots.toDF("a", "b").union(write_table(rest, f"{home}/rest"))


def similar_prints(documents: DataFrame, doc_id: str, text: str, words_each: int = 3, crowd: int = CROWD) -> DataFrame:
    """Each row's id, its ``fingerprint`` (16 hexadecimal digits) and its ``component_id``.

    Texts are lower-cased (A-Z); their shingles count as often as they occur.  Rows are linked if their
    fingerprints differ in three bits or fewer; a component's id is the smallest document id that links
    reach.  Null and empty texts have the fingerprint zero and are linked like all others.  Rows that
    share an id keep their own fingerprints; rows without an id belong to a component but never name it.
    """
    home = new_run_dir(documents.sparkSession, "simhash")
    docs = write_table(fingerprints(documents, doc_id, text, words_each), f"{home}/prints")
    prints = write_table(docs.groupBy("print").agg(F.min("doc").alias("doc")), f"{home}/different")
    roots = connected(near_prints(prints.select("print"), home, crowd)).withColumnRenamed("node", "print")
    parts = prints.join(roots.hint("merge"), "print", "left").select("print", "doc", F.coalesce("root", "print").alias("root"))
    named = parts.join(parts.groupBy("root").agg(F.min("doc").alias("component_id")).hint("merge"), "root").select("print", "component_id")
    return docs.join(named.hint("merge"), "print").select(
        F.col("doc").alias(doc_id), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
