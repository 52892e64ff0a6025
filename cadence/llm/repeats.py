"""Find long word-for-word repeats between documents and drop their later copies.

Half a window is a block.  Each document is indexed by its blocks at fixed places,
one after another without overlap, and probes that index with the block that begins at
each of its words.  However two copies of a window are aligned, one of them contains an
indexed block in full, so no repeat escapes the probes.

Hits are then extended: around each hit, on both sides, every full window is compared by
its key with those of all other documents.  A window that also begins in a document with
a smaller id is a repeat; the words that such windows cover are a maximal exact repeat,
and they go.

Probes travel as packed arrays of keys, not as rows.  A passage that many documents share
costs one entry for each of them and is never paired up.  Windows are compared by 64-bit keys.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm.stretches import give_back_memory, mixed, portions, running_sums, slices, stretch_keys, word_keys, words

WINDOW = 50
#: Text that the probes of one bucket come from, in bytes.
BUCKET_BYTES = 24 << 20
PACKED = "bucket int, docs binary, counts binary, keys binary"


def documents_words(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each row: its number, the bytes around it, starts, ends and keys of its words."""
    for first, last, data, offsets in slices(texts):
        starts, ends, firsts = words(data, offsets)
        keys = word_keys(data, starts, ends)
        for row in range(last - first):
            own = slice(firsts[row], firsts[row + 1])
            yield first + row, data, starts[own], ends[own], keys[own]


def window_keys(keys: np.ndarray, size: int) -> np.ndarray:
    """The key of the ``size`` words that begin at each word."""
    at = np.arange(max(0, len(keys) - size + 1))
    return mixed(stretch_keys(running_sums(keys), at, at + size))


def pack(docs: np.ndarray, keys: np.ndarray, buckets: int, kind: str) -> pa.RecordBatch:
    """Deal keys out to buckets; each bucket gets its documents, their numbers of keys, and the keys."""
    bucket = ((keys >> np.uint64(33)) % np.uint64(buckets)).astype(np.min_scalar_type(buckets))    # small numbers sort fastest
    order = np.argsort(bucket, kind="stable")
    bucket, docs, keys = bucket[order], docs[order], keys[order].astype(kind)
    begins = np.flatnonzero(np.r_[True, (bucket[1:] != bucket[:-1]) | (docs[1:] != docs[:-1])]) if len(keys) else order
    counts = np.diff(np.r_[begins, len(keys)]).astype("<u4")
    some, firsts = np.unique(bucket[begins], return_index=True)
    lasts = np.r_[firsts[1:], len(begins)]
    edges = np.r_[begins, len(keys)]
    return pa.record_batch({
        "bucket": some.astype(np.int32),
        "docs": pa.array([docs[begins[a:b]].tobytes() for a, b in zip(firsts, lasts, strict=True)], pa.binary()),
        "counts": pa.array([counts[a:b].tobytes() for a, b in zip(firsts, lasts, strict=True)], pa.binary()),
        "keys": pa.array([keys[edges[a]:edges[b]].tobytes() for a, b in zip(firsts, lasts, strict=True)], pa.binary())})


def entries(table: pa.Table, kind: str, ids: str | np.dtype = "<i8") -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Documents of a bucket, its keys, and for each key the position of its document."""
    docs, counts, keys = (np.frombuffer(b"".join(table.column(c).to_pylist()), t)
                          for c, t in (("docs", ids), ("counts", "<u4"), ("keys", kind)))
    return docs, keys, np.repeat(np.arange(len(docs)), counts)


def unpack(table: pa.Table, kind: str, ids: str | np.dtype = "<i8") -> tuple[np.ndarray, np.ndarray]:
    docs, keys, at = entries(table, kind, ids)
    return docs[at], keys


def by_document(docs: np.ndarray, keys: np.ndarray) -> pa.Table:
    """One row for each document with its keys, packed."""
    order = np.argsort(docs, kind="stable")
    docs, keys = docs[order], keys[order]
    some, firsts = np.unique(docs, return_index=True)
    edges = np.r_[firsts, len(docs)]
    return pa.table({"doc": some, "keys": pa.array([keys[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:], strict=True)],
                                                   pa.binary())})


def shared_keys(docs: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Entries whose key occurs more than once, sorted by key, and where each key begins."""
    order = np.argsort(keys)
    ordered = keys[order]
    same = ordered[1:] == ordered[:-1]
    order = order[np.r_[False, same] | np.r_[same, False]] if len(order) else order
    return order, np.flatnonzero(np.r_[True, keys[order][1:] != keys[order][:-1]]) if len(order) else order


def cut_repeats(documents: DataFrame, doc_id: str, text: str, window: int = WINDOW, join_words: bool = True) -> DataFrame:
    """Drop every word covered by a window that also begins in a document with a smaller id.

    Returns the given columns with ``n_words``, ``n_removed`` and ``kept``: the kept words joined by
    single blanks; without ``join_words``, a text that loses nothing stays as it is.  Null and empty texts
    have no words.  Rows without an id are compared with
    nothing; rows that share an id are not compared with each other.
    """
    block = window // 2
    whole = documents.select(F.col(doc_id).cast("long").alias("doc"), F.col(text).alias("text"))
    size = whole.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(16, size // BUCKET_BYTES)

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            ids, docs, keys = batch.column("doc").to_pylist(), [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
            for row, _, _, _, own in documents_words(batch.column("text")):
                if ids[row] is None or len(own) < window:
                    continue
                probes = window_keys(own, block) & ~np.uint64(1)
                probes[::block] |= np.uint64(1)     # odd: an indexed block
                docs.append(np.full(len(probes), ids[row]))
                keys.append(probes)
            yield pack(np.concatenate(docs), np.concatenate(keys), buckets, "<u4")

    def match(table: pa.Table) -> pa.Table:
        give_back_memory()
        docs, keys = unpack(table, "<u4")
        order, begins = shared_keys(docs, keys >> 1)
        if not len(order):
            return by_document(docs[:0], keys[:0])
        docs, keys = docs[order], keys[order]
        hit = (np.bitwise_or.reduceat(keys & 1, begins) > 0) & (
            np.minimum.reduceat(docs, begins) != np.maximum.reduceat(docs, begins))
        hit = np.repeat(hit, np.diff(np.r_[begins, len(docs)]))
        return by_document(docs[hit], keys[hit] & ~np.uint32(1))

    def windows_at_hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            ids, hits = batch.column("doc").to_pylist(), batch.column("hits")
            docs, keys = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
            for row, _, _, _, own in documents_words(batch.column("text")):
                if not hits[row].is_valid or len(own) < window:
                    continue
                wanted = np.frombuffer(b"".join(hits[row].as_py()), "<u4")
                found = np.isin(window_keys(own, block).astype("<u4") & ~np.uint32(1), wanted)
                # A window holds the hits at its first word and up to half a window later.
                before = np.r_[0, np.cumsum(found)]
                full = np.arange(len(own) - window + 1)
                full = full[before[full + window - block + 1] > before[full]]
                docs.append(np.full(len(full), ids[row]))
                keys.append(window_keys(own, window)[full])
            yield pack(np.concatenate(docs), np.concatenate(keys), buckets, "<u8")

    def later_copies(table: pa.Table) -> pa.Table:
        give_back_memory()
        docs, keys = unpack(table, "<u8")
        order, begins = shared_keys(docs, keys)
        if not len(order):
            return by_document(docs[:0], keys[:0])
        docs, keys = docs[order], keys[order]
        later = docs > np.repeat(np.minimum.reduceat(docs, begins), np.diff(np.r_[begins, len(docs)]))
        return by_document(docs[later], keys[later])

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            repeats, counts, removed, kept = batch.column("repeats"), [], [], []
            for row, data, starts, ends, own in documents_words(batch.column("text")):
                stay = np.ones(len(own), bool)
                if repeats[row].is_valid and len(own) >= window:
                    wanted = np.frombuffer(b"".join(repeats[row].as_py()), "<u8")
                    edges = np.zeros(len(own) + 1, np.int64)
                    at = np.flatnonzero(np.isin(window_keys(own, window), wanted))
                    edges[at] += 1
                    edges[at + window] -= 1
                    stay = np.cumsum(edges[:-1]) == 0
                if stay.all() and not join_words:
                    kept.append((batch.column("text")[row].as_py() or "").encode())
                else:
                    text = data[starts[0]:ends[-1]].tobytes().split() if len(own) else []
                    kept.append(b" ".join([w for w, s in zip(text, stay.tolist(), strict=True) if s]))
                counts.append(len(own))
                removed.append(len(own) - int(stay.sum()))
            columns = {c: batch.column(c) for c in batch.schema.names if c.startswith("own_")}
            yield pa.record_batch(columns | {
                "n_words": pa.array(counts, pa.int64()), "n_removed": pa.array(removed, pa.int64()),
                "kept": pa.array(kept, pa.binary()).cast(pa.string())})

    def gathered(found: DataFrame, name: str) -> DataFrame:
        return found.groupBy("doc").agg(F.collect_list("keys").alias(name))

    hits = whole.mapInArrow(probe, PACKED).groupBy("bucket").applyInArrow(match, "doc long, keys binary")
    # Both joins take the same columns, so the texts are shuffled once.
    names = [c for c in documents.columns if c != text]
    rows = documents.select(F.col(doc_id).cast("long").alias("doc"), F.col(text).alias("text"),
                            *[F.col(c).alias(f"own_{i}") for i, c in enumerate(names)])
    repeats = (rows.join(gathered(hits, "hits"), "doc", "left").mapInArrow(windows_at_hits, PACKED)
               .groupBy("bucket").applyInArrow(later_copies, "doc long, keys binary"))
    fields = [f"own_{i} {documents.schema[c].dataType.simpleString()}" for i, c in enumerate(names)]
    met = rows.join(gathered(repeats, "repeats"), "doc", "left")
    cut = met.mapInArrow(keep, ", ".join([*fields, "n_words long", "n_removed long", "kept string"]))
    return cut.toDF(*names, "n_words", "n_removed", "kept")
