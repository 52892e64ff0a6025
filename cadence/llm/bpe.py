"""Byte-pair encoding and decoding of text columns.

``encode`` turns text into token ids, ``decode`` turns ids back into the token
strings joined by blanks, as a vocabulary without a decoder prints them.

Most words are never merged pair by pair.  A greedy longest match proposes the
tokens of a word; the proposal is what merging would give if every token is
its own encoding and no merge crosses the border of two neighbours.  Those
border checks run for all new words of a batch at once in numpy, and only the
words that fail one are merged exactly.

Null text counts as empty and gives no tokens.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from cadence.llm.stretches import BYTE_VALUES, give_back_memory, running_sums, stretch_keys

#: How the vocabulary splits normalised text into words.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")
WORD_END = "</w>"
#: Encoded words that a Python worker remembers before it starts anew.
REMEMBERED_WORDS = 30_000
#: Beyond so many bytes a word is merged with a queue.
LONG_WORD = 64
#: Texts are encoded together until they have so many words.
WORDS_TOGETHER = 20_000
NEVER = np.iinfo(np.int64).max
AT_END = np.uint64(0x5851F42D4C957F2D)


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in a byte-level vocabulary."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


class Vocabulary:
    """Token tables of one vocabulary file."""

    def __init__(self, described: str):
        spec = json.loads(described)
        vocab: dict[str, int] = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        size = max([*vocab.values(), *self.special.values()]) + 1
        letters = {c: b for b, c in enumerate(byte_letters())}
        spelled = {t: (bytes(letters[c] for c in t.removesuffix(WORD_END)), t.endswith(WORD_END)) for t in vocab}
        self.first_ids = np.zeros((2, 256), np.int64)   # of single bytes: inside a word, at its end
        for t, (text, final) in spelled.items():
            if len(text) == 1:
                self.first_ids[int(final), text[0]] = vocab[t]
        self.longest = max(len(text) for text, _ in spelled.values())
        data = np.frombuffer(b"".join(text for text, _ in spelled.values()), np.uint8)
        ends = np.cumsum([len(text) for text, _ in spelled.values()])
        keys = stretch_keys(running_sums(BYTE_VALUES[data]), np.r_[0, ends[:-1]], ends)
        keys ^= np.array([final for _, final in spelled.values()]) * AT_END
        order = np.argsort(keys)
        self.token_keys, self.token_ids = keys[order], np.array([vocab[t] for t in spelled])[order]

        self.rank = np.full(size, -1, np.int64)     # the merge that makes a token; -1: a single byte
        self.left, self.right = np.arange(size), np.arange(size)
        self.merge: dict[tuple[int, int], tuple[int, int]] = {}
        for r, pair in enumerate(spec["model"]["merges"]):
            a, b = pair.split(" ") if isinstance(pair, str) else pair
            x, y, made = vocab[a], vocab[b], vocab[a + b]
            self.merge[x, y] = (r, made)
            self.rank[made], self.left[made], self.right[made] = r, x, y
        keys = np.array([x * size + y for x, y in self.merge], np.int64)
        order = np.argsort(keys)
        self.pair_keys, self.pair_ranks, self.size = keys[order], order, size
        self.made = np.array([made for _, made in self.merge.values()])
        self.whole = self._whole_tokens()

    @classmethod
    def of(cls, tables: dict) -> Vocabulary:
        """A vocabulary with the tables of another one, which both share."""
        vocab = cls.__new__(cls)
        vars(vocab).update(tables)
        return vocab

    def _whole_tokens(self) -> np.ndarray:
        """Which tokens are the encoding of their own string."""
        made = np.flatnonzero(self.rank >= 0)
        made = made[np.argsort(self.rank[made])]
        whole = np.ones(self.size, bool)
        fits = self.borders_hold(self.left[made], self.right[made], self.rank[made])
        for t, ok in zip(made.tolist(), fits.tolist(), strict=True):
            whole[t] = ok and whole[self.left[t]] and whole[self.right[t]]
        return whole

    def borders_hold(self, a: np.ndarray, b: np.ndarray, until: np.ndarray | int = NEVER) -> np.ndarray:
        """For each pair of neighbours: no merge of a rank below ``until`` crosses their border.

        Undoes the merges inside both tokens from the last to the first.  At each step the
        two symbols at the border would have merged if their own merge came before the
        ones that took either of them up; of equal merges the left one comes first.
        """
        holds = np.ones(len(a), bool)
        at = np.arange(len(a))
        x, y = a.astype(np.int64), b.astype(np.int64)
        x_taken = np.broadcast_to(np.asarray(until, np.int64), x.shape).copy()
        y_taken = x_taken.copy()
        while len(at):
            merge = self.pair_merges(x, y)
            crossed = (merge < x_taken) & (merge <= y_taken) & (merge < NEVER)
            holds[at[crossed]] = False
            rx, ry = self.rank[x], self.rank[y]
            go = ~crossed & ((rx >= 0) | (ry >= 0))
            undo_x = rx > ry
            x_taken, y_taken = np.where(undo_x, rx, x_taken)[go], np.where(undo_x, y_taken, ry)[go]
            x, y = np.where(undo_x, self.right[x], x)[go], np.where(undo_x, y, self.left[y])[go]
            at = at[go]
        return holds

    def propose(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of all words by greedy longest match, and the word each belongs to."""
        sums = running_sums(BYTE_VALUES[data])
        word, at, steps = np.arange(len(starts)), starts, []
        while len(word):
            left = ends[word] - at
            token, size = np.full(len(word), -1), np.zeros(len(word), np.int64)
            open_ = np.arange(len(word))
            for n in range(int(min(self.longest, left.max())), 0, -1):
                tried = open_[left[open_] >= n]
                keys = stretch_keys(sums, at[tried], at[tried] + n) ^ (left[tried] == n) * AT_END
                k = np.minimum(np.searchsorted(self.token_keys, keys), len(self.token_keys) - 1)
                hit = self.token_keys[k] == keys
                token[tried[hit]], size[tried[hit]] = self.token_ids[k[hit]], n
                open_ = open_[token[open_] < 0]
            steps.append((word, token))
            go = left > size
            word, at = word[go], (at + size)[go]
        words, tokens = (np.concatenate(x) for x in zip(*steps, strict=True))
        order = np.argsort(words, kind="stable")
        return tokens[order], words[order]

    def pair_merges(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Rank of the merge of each pair; NEVER where there is none."""
        keys = x * self.size + y
        found = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[found] == keys, self.pair_ranks[found], NEVER)

    def merge_together(self, ids: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge many short words exactly: in each round the first of the best pairs of every word."""
        done = []
        while len(ids):
            ranks = np.full(len(ids), NEVER)
            ranks[:-1] = np.where(word[1:] == word[:-1], self.pair_merges(ids[:-1], ids[1:]), NEVER)
            firsts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            sizes = np.diff(np.r_[firsts, len(ids)])
            best = np.repeat(np.minimum.reduceat(ranks, firsts), sizes)
            over = best == NEVER
            done.append((ids[over], word[over]))
            at = np.flatnonzero((ranks == best) & ~over)
            at = at[np.r_[True, word[at[1:]] != word[at[:-1]]]] if len(at) else at
            ids[at] = self.made[ranks[at]]
            keep = ~over
            keep[at + 1] = False
            ids, word = ids[keep], word[keep]
        ids, word = (np.concatenate(x) for x in zip(*done, strict=True))
        order = np.argsort(word, kind="stable")
        return ids[order], word[order]

    def merge_long(self, ids: list[int]) -> list[int]:
        """Merge one long word exactly, its pairs waiting in a queue."""
        n = len(ids)
        before, after = list(range(-1, n - 1)), [*range(1, n), -1]
        queue = [(m[0], i, m[1]) for i in range(n - 1) if (m := self.merge.get((ids[i], ids[i + 1])))]
        heapq.heapify(queue)
        while queue:
            rank, i, made = heapq.heappop(queue)
            j = after[i]
            if ids[i] < 0 or j < 0 or self.merge.get((ids[i], ids[j])) != (rank, made):
                continue
            ids[i], ids[j] = made, -1
            after[i] = after[j]
            if after[j] >= 0:
                before[after[j]] = i
            for p, q in ((before[i], i), (i, after[i])):
                if p >= 0 and q >= 0 and (m := self.merge.get((ids[p], ids[q]))):
                    heapq.heappush(queue, (m[0], p, m[1]))
        return [t for t in ids if t >= 0]

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Token ids of each word, packed as little-endian unsigned 32-bit integers."""
        if not words:
            return []
        spelled = [w.encode() for w in words]
        data = np.frombuffer(b"".join(spelled), np.uint8)
        sizes = np.fromiter(map(len, spelled), np.int64, len(spelled))
        ends = np.cumsum(sizes)
        tokens, word = self.propose(data, ends - sizes, ends)
        failed = np.zeros(len(words), bool)
        failed[word[~self.whole[tokens]]] = True
        inside = np.flatnonzero(word[1:] == word[:-1])
        failed[word[inside[~self.borders_hold(tokens[inside], tokens[inside + 1])]]] = True
        out = packed(tokens, word, len(words))
        bytes_of = np.repeat(np.arange(len(words)), sizes)
        single = self.first_ids[0, data]
        single[ends - 1] = self.first_ids[1, data[ends - 1]]
        for i in np.flatnonzero(failed & (sizes > LONG_WORD)).tolist():
            out[i] = np.array(self.merge_long(single[ends[i] - sizes[i]:ends[i]].tolist()), "<u4").tobytes()
        if len(short := np.flatnonzero(failed & (sizes <= LONG_WORD))):
            chosen = np.isin(bytes_of, short)
            exact = packed(*self.merge_together(single[chosen], bytes_of[chosen]), len(words))
            for i in short.tolist():
                out[i] = exact[i]
        return out

    def words(self, text: str) -> list[str]:
        """The words of a text after composition and lower-casing; special tokens stay whole."""
        if not self.special_split or "<|" not in text and not any(s in text for s in self.special):
            return WORD.findall(normalised(text))
        out: list[str] = []
        for k, part in enumerate(self.special_split.split(text)):
            out += [part] if k % 2 else WORD.findall(normalised(part))
        return out


def packed(tokens: np.ndarray, word: np.ndarray, n: int) -> list[bytes]:
    """The tokens of each of n words as bytes; tokens lie in the order of their words."""
    data, cuts = tokens.astype("<u4").tobytes(), (np.searchsorted(word, np.arange(n + 1)) * 4).tolist()
    return [data[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


def normalised(text: str) -> str:
    if text.isascii():
        return text.lower()
    # Letter by letter, so that a capital sigma at a word's end becomes a plain small one.
    return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


def read_vocabulary(path: str | None = None) -> str:
    """The vocabulary file's JSON; by default word_bpe_49k.json in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def encode(spark: SparkSession, text: Column, vocabulary: str | None = None) -> Column:
    """Token ids of a text column as binary: little-endian unsigned 32-bit integers."""
    shared = spark.sparkContext.broadcast(vars(Vocabulary(read_vocabulary(vocabulary))))    # of one fixed file

    @arrow_udf("binary")
    def token_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        give_back_memory()
        vocab = Vocabulary.of(shared.value)     # a worker reads the tables once for all its tasks
        special = {s: np.array([i], "<u4").tobytes() for s, i in vocab.special.items()}
        known: dict[str, bytes] = dict(special)
        for batch in batches:
            waiting, n = [], 0
            for k, text in enumerate(batch, 1):
                waiting.append(vocab.words(text.as_py() or ""))
                n += len(waiting[-1])
                if n < WORDS_TOGETHER and k < len(batch):
                    continue
                if len(known) > REMEMBERED_WORDS:
                    known = dict(special)
                new = list({w for words in waiting for w in words if w not in known})
                known.update(zip(new, vocab.encode_words(new), strict=True))
                yield pa.array([b"".join([known[w] for w in words]) for words in waiting], pa.binary())
                waiting, n = [], 0
        give_back_memory()

    return token_ids(text)


def decode(spark: SparkSession, ids: Column, vocabulary: str | None = None) -> Column:
    """The text that packed token ids stand for; null ids give an empty text."""
    spec = json.loads(read_vocabulary(vocabulary))
    ids_of = spec["model"]["vocab"] | {t["content"]: t["id"] for t in spec["added_tokens"]}
    strings_of = {i: token for token, i in ids_of.items()}
    shared = spark.sparkContext.broadcast([strings_of.get(i, "") for i in range(max(strings_of) + 1)])

    @arrow_udf("string")
    def token_text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        strings = shared.value
        for batch in batches:
            yield pa.array([" ".join([strings[t] for t in np.frombuffer(x.as_py() or b"", "<u4").tolist()])
                            for x in batch], pa.string())

    return token_text(ids)
