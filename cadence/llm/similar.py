"""Link documents with nearly the same word shingles: a grouped prefix join.

Shingles have one order for all documents.  Two sets that overlap enough share a shingle
among the first fifth of both, their prefixes.  Documents with the same prefix and the same
number of shingles form one group; groups that share prefix shingles are paired, pairs that
cannot overlap enough are filtered out, and the rest is expanded to members, whose whole texts
are compared exactly.  Copies with equal sets count as one member.

The order puts frequent shingles last, so that passages common to many documents seldom lie in
a prefix.  Only documents made of little else still meet there in large numbers.  They are first
compared with a few hubs, mostly those with the fewest words of their own, which ties nearly all
of them together; then every pair that is not connected yet is looked at.  Each document has a
bitmap with the parity of its shingles in every bit, and two bitmaps differ in no more bits than
the sets differ in shingles; pairs whose bitmaps differ too much are not similar and end there.
So no link that matters for a component is lost and groups are not paired up in full.  The list of frequent shingles comes from a sample and is bounded; it has an
influence on cost, not on results.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm.components import connected
from cadence.llm.repeats import BUCKET_BYTES, PACKED, entries, pack, shared_keys, unpack
from cadence.llm.stretches import LOWER, give_back_memory, mixed, portions, running_sums, slices, stretch_keys, word_keys, words
from cadence.plans.store import new_run_dir, write_table

#: One text in so many is searched for frequent shingles; they occur so often there.
SAMPLED, OFTEN = 16, 4
MOST_FREQUENT = 1_000_000
#: Hubs of a frequent shingle: the documents with the fewest rare shingles, and some others.
CENTRAL, OTHERS = 3, 3
#: Numbers of 64 bits in a bitmap.
BITMAP = 8
MEMBER = np.dtype([("doc", "<i8"), ("early", "<i8")])
MAPPED = np.dtype([("doc", "<i8"), ("part", "<i8"), ("n", "<i8"), ("bits", "<u8", BITMAP)])


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The different shingles of each text, in order; a shorter text is one shingle."""
    for first, last, data, offsets in slices(texts):
        data = LOWER[data]
        starts, ends, firsts = words(data, offsets)
        sums = running_sums(word_keys(data, starts, ends))
        for a, b in zip(firsts[:-1], firsts[1:], strict=True):
            at = np.arange(a, max(b - size + 1, min(a + 1, b)))
            yield np.unique(mixed(stretch_keys(sums, at, np.minimum(at + size, b))) & ~np.uint64(1))


def needed(n: int, percent: int) -> int:
    """The least overlap that a set of n can have with a similar one."""
    return -(-percent * n // 100)


def pairs_within(docs: np.ndarray, keys: np.ndarray, starts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all pairs with one key; entries are sorted by key."""
    sizes = np.diff(np.r_[starts, len(keys)])
    left = np.repeat(starts + sizes, sizes) - np.arange(len(keys))
    for gap in range(1, int(sizes.max(initial=0))):
        at = np.flatnonzero(left > gap)
        yield at, at + gap


def pairs_apart(parts: np.ndarray, starts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all pairs with one key and different parts; entries are sorted by key and part."""
    new = np.zeros(len(parts), bool)
    new[starts] = True
    new[1:] |= parts[1:] != parts[:-1]
    runs = np.flatnonzero(new)
    ends = np.repeat(np.r_[runs[1:], len(parts)], np.diff(np.r_[runs, len(parts)]))     # of the entry's part
    left = np.repeat(np.r_[starts[1:], len(parts)], np.diff(np.r_[starts, len(parts)])) - ends
    at, gap = np.flatnonzero(left > 0), 0
    while len(at):
        yield at, ends[at] + gap
        gap += 1
        at = at[left[at] > gap]


def first_least(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each key the first position that holds its least value; values are sorted by key."""
    least = np.repeat(np.minimum.reduceat(values, starts), np.diff(np.r_[starts, len(values)]))
    at = np.flatnonzero(values == least)
    return at[np.unique(np.searchsorted(starts, at, side="right"), return_index=True)[1]]


def bitmap(keys: np.ndarray) -> bytes:
    """In each bit the parity of the number of keys that fall on it."""
    places = (keys >> np.uint64(20)) % np.uint64(64 * BITMAP)
    return np.packbits(np.bincount(places.astype(np.int64), minlength=64 * BITMAP) & 1).tobytes()


def counted_pairs(a: list[np.ndarray], b: list[np.ndarray]) -> pa.Table:
    """Each different pair once, the smaller first, with the number of times it came."""
    a, b = np.concatenate([np.zeros(0, np.int64), *a]), np.concatenate([np.zeros(0, np.int64), *b])
    a, b = np.minimum(a, b), np.maximum(a, b)
    order = np.lexsort((b, a))
    a, b = a[order], b[order]
    new = np.flatnonzero(np.r_[True, (a[1:] != a[:-1]) | (b[1:] != b[:-1])]) if len(a) else order
    return pa.table({"a": a[new], "b": b[new], "shared": np.diff(np.r_[new, len(a)]).astype(np.int64)})


def similar_documents(documents: DataFrame, doc_id: str, text: str, words_each: int = 5, percent: int = 80) -> DataFrame:
    """Each document's id, its number of shingles ``n_shingles`` and its ``component_id``.

    Documents are linked if 100 * intersection >= percent * union of their shingle sets; a component's
    id is the smallest document id that links reach.  Null and empty texts have no shingles and stay
    alone.  Rows that share an id share a component; rows without an id get none.
    """
    home = new_run_dir(documents.sparkSession, "similar")
    texts = documents.select(F.col(doc_id).cast("long").alias("doc"), F.col(text).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(8, size // BUCKET_BYTES)

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            sets = list(shingle_sets(batch.column("text"), words_each))
            keys = np.concatenate([np.zeros(0, np.uint64), *sets])
            yield pack(np.zeros(len(keys), np.int64), keys, buckets, "<u8")

    def often(table: pa.Table) -> pa.Table:
        keys, n = np.unique(unpack(table, "<u8")[1], return_counts=True)
        return pa.table({"key": keys[n >= OFTEN].astype(np.int64), "n": n[n >= OFTEN]})

    found = (texts.where(F.pmod(F.xxhash64("doc"), F.lit(SAMPLED)) == 0).mapInArrow(sample, PACKED)
             .groupBy("bucket").applyInArrow(often, "key long, n long").orderBy(F.desc("n"), "key").limit(MOST_FREQUENT))
    frequent = documents.sparkSession.sparkContext.broadcast(
        np.sort(found.select("key").toPandas()["key"].to_numpy(np.int64).view(np.uint64)))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        give_back_memory()
        common = frequent.value
        for batch in portions(batches):
            rows = []
            for own in shingle_sets(batch.column("text"), words_each):
                at = np.minimum(np.searchsorted(common, own), len(common) - 1)
                late = common[at] == own if len(common) else np.zeros(len(own), bool)
                n = len(own)
                prefix = np.r_[own[~late], own[late] | np.uint64(1)][:n - needed(n, percent) + 1 if n else 0]
                keys = mixed(np.array([own.sum(), prefix.sum()]) + np.uint64(n)).astype(np.int64) if n else (None, None)
                crowded = int((prefix & np.uint64(1)).sum())
                rows.append((n, crowded, *keys, prefix.tobytes(), bitmap(own) if crowded else None))
            n, late, same, alike, prefix, bits = zip(*rows, strict=True) if rows else [()] * 6
            yield pa.record_batch({"doc": batch.column("doc"), "n": pa.array(n, pa.int64()), "late": pa.array(late, pa.int64()),
                                   "same": pa.array(same, pa.int64()), "alike": pa.array(alike, pa.int64()),
                                   "prefix": pa.array(prefix, pa.binary()), "bits": pa.array(bits, pa.binary())})

    sets = write_table(texts.mapInArrow(
        describe, "doc long, n long, late long, same long, alike long, prefix binary, bits binary"), f"{home}/sets")
    full = sets.where("n > 0 and doc is not null")
    members = write_table(full.groupBy("same").agg(F.min("doc").alias("member"), F.first("alike").alias("alike"),
                                                   F.first("n").alias("n"), F.first("late").alias("late")), f"{home}/members")
    groups = members.groupBy("alike").agg(F.min("member").alias("hub"), F.first("n").alias("n"), F.first("late").alias("late"))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prefixes = [np.frombuffer(x.as_py(), "<u8") for x in batch.column("prefix")]
            ids = np.empty(batch.num_rows, MEMBER)
            ids["doc"], ids["early"] = batch.column("id").to_numpy(), batch.column("early").to_numpy()
            yield pack(np.repeat(ids, [len(x) for x in prefixes]), np.concatenate([np.zeros(0, "<u8"), *prefixes]),
                       buckets, "<u8")

    def meet(table: pa.Table) -> pa.Table:
        give_back_memory()
        ids, keys = unpack(table, "<u8", MEMBER)
        order = np.lexsort((ids["doc"], keys))
        docs, keys = ids["doc"][order], keys[order]
        new = np.r_[True, (docs[1:] != docs[:-1]) | (keys[1:] != keys[:-1])] if len(keys) else order
        early, docs, keys = ids["early"][order][new], docs[new], keys[new]
        rare = (keys & np.uint64(1)) == 0
        order, starts = shared_keys(docs[rare], keys[rare])
        own, a, b = docs[rare][order], [], []
        for i, j in pairs_within(own, order, starts):
            a.append(own[i])
            b.append(own[j])
        early, docs, keys = early[~rare], docs[~rare], keys[~rare]
        order, starts = shared_keys(docs, keys)
        early, docs = early[order].astype(np.uint64), docs[order]
        for hub in range(CENTRAL + OTHERS if len(docs) else 0):     # the member whose mixed id is least
            luck = mixed(docs.view(np.uint64) + np.uint64(hub)) >> np.uint64(1)
            if hub < CENTRAL:
                luck = (early << np.uint64(32)) | (luck >> np.uint64(31))
            a.append(np.repeat(docs[first_least(luck, starts)], np.diff(np.r_[starts, len(docs)])))
            b.append(docs)
        return counted_pairs(a, b)

    counts = "a long, b long, shared long"
    index = full.select(F.col("alike").alias("id"), F.expr("octet_length(prefix) div 8 - late").alias("early"), "prefix")
    met = index.mapInArrow(deal, PACKED).groupBy("bucket").applyInArrow(meet, counts)

    def possible(pairs: DataFrame, about: DataFrame, unseen: str) -> DataFrame:
        """Pairs that may overlap enough, given how many prefix shingles they share.

        Beyond the shared ones there may be ``unseen`` ones in the prefixes, and what follows the prefixes.
        """
        pairs = pairs.where("a <> b").groupBy("a", "b").agg(F.sum("shared").alias("shared"))
        for side in "ab":
            pairs = pairs.join(about.select(F.col("id").alias(side), F.col("n").alias(f"n{side}"),
                                            F.expr(unseen).alias(f"unseen{side}")), side)
        return pairs.where(f"""least(na, nb) * 100 >= greatest(na, nb) * {percent} and
            (shared + least(unseena, unseenb) + ceil(greatest(na, nb) * {percent} / 100) - 1) * {100 + percent}
            >= (na + nb) * {percent}""").select("a", "b")

    about = groups.withColumnRenamed("alike", "id")
    paired = possible(met, about, "late")
    sides = [members.select(F.col("alike").alias(s), F.col("member").alias(f"m{s}")) for s in "ab"]
    across = paired.join(sides[0], "a").join(sides[1], "b").select("ma", "mb")
    others = members.join(groups.select("alike", "hub"), "alike")
    inside = others.where("late > 0 and member <> hub").select("hub", "member").union(
        others.where("late = 0").select("alike", F.col("member").alias("x")).join(
            others.where("late = 0").select("alike", F.col("member").alias("y")), "alike").where("x < y").select("x", "y"))

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, "text_a"):
            both = zip(*(shingle_sets(batch.column(c), words_each) for c in ("text_a", "text_b")), strict=True)
            common = [(len(np.intersect1d(x, y, assume_unique=True)), len(x) + len(y)) for x, y in both]
            keep = pa.array([100 * n >= percent * (total - n) for n, total in common], pa.bool_())
            yield batch.select(["a", "b"]).filter(keep)

    def compared(pairs: DataFrame) -> DataFrame:
        pairs = pairs.toDF("a", "b").distinct()
        for side in "ab":
            pairs = pairs.join(texts.select(F.col("doc").alias(side), F.col("text").alias(f"text_{side}")), side)
        return pairs.mapInArrow(linked, "a long, b long")

    links = write_table(compared(across.union(inside)), f"{home}/links")
    roots = connected(links)

    # Documents whose prefixes hold frequent shingles (their last ones): every pair that is not connected yet.
    crowd = (full.where("late > 0").join(members.select(F.col("member").alias("doc"), "same"), ["doc", "same"])
             .join(roots.select(F.col("node").alias("doc"), "root"), "doc", "left")
             .select("doc", F.coalesce("root", "doc").alias("part"), "n", "bits",
                     F.expr("substring(prefix, cast(octet_length(prefix) - 8 * late + 1 as int))").alias("prefix")))

    def deal_apart(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prefixes = [np.frombuffer(x.as_py(), "<u8") for x in batch.column("prefix")]
            docs = np.empty(batch.num_rows, MAPPED)
            for name in ("doc", "part", "n"):
                docs[name] = batch.column(name).to_numpy()
            docs["bits"] = np.frombuffer(b"".join(batch.column("bits").to_pylist()), "<u8").reshape(-1, BITMAP)
            yield pack(np.repeat(docs, [len(x) for x in prefixes]), np.concatenate([np.zeros(0, "<u8"), *prefixes]),
                       buckets, "<u8")

    def meet_apart(table: pa.Table) -> pa.Table:
        give_back_memory()
        docs, keys, own = entries(table, "<u8", MAPPED)
        order = np.lexsort((docs["part"][own], keys))
        own, keys, a, b = own[order], keys[order], [], []
        starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        for i, j in pairs_apart(docs["part"][own], starts):
            x, y = docs[own[i]], docs[own[j]]
            differ = np.bitwise_count(x["bits"] ^ y["bits"]).sum(axis=1, dtype=np.int64)
            near = differ * (100 + percent) <= (x["n"] + y["n"]) * (100 - percent)
            a.append(x["doc"][near])
            b.append(y["doc"][near])
        return counted_pairs(a, b)

    apart = crowd.mapInArrow(deal_apart, PACKED).groupBy("bucket").applyInArrow(meet_apart, counts)
    early = F.expr(f"n - ceil(n * {percent} / 100) + 1 - late")
    rest = possible(apart, members.select(F.col("member").alias("id"), "n", early.alias("early")), "early")
    more = write_table(compared(rest), f"{home}/more")
    if not more.isEmpty():
        roots = connected(roots.select(F.col("node").alias("a"), F.col("root").alias("b")).union(more))

    named = members.join(roots, F.col("member") == F.col("node"), "left").select(
        "same", F.coalesce("root", "member").alias("root"))
    parts = sets.select("doc", "n", "same").join(named, "same", "left").select(
        "doc", "n", F.when(F.col("doc").isNotNull(), F.coalesce("root", "doc")).alias("component_id"))
    return parts.select(F.col("doc").alias(doc_id), F.col("n").alias("n_shingles"), "component_id")
