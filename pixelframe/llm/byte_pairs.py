"""Byte-level BPE encoding and decoding by merge replay over the corpus.

Instead of merging word by word, each task collects the distinct words of its
share of the corpus, builds an inverted index from token pair to the places
where the pair stands, and applies the merges in rank order.  A merge touches
only the places in its own list and their neighbours.  Words already encoded in
this worker are looked up.
"""

from __future__ import annotations

import base64
import gc
import heapq
import os
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelframe.llm import text as texts
from pixelframe.sources.tables import read_table

#: How text is split before merging; merges never cross these pieces.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
#: Parts of texts, words, and characters in either that a worker remembers; beyond that it starts anew.
KNOWN_PARTS, KNOWN_CHARS = 250_000, 16_000_000
#: Bytes of text whose distinct words are merged together.
LEARN_BYTES = 4 << 20

NO_PAIR = 1 << 40  # above any rank


class MergeReplay:
    """Encoder for one rank file (``token rank`` lines, tokens in base 64)."""

    current: tuple[bytes, "MergeReplay"] | None = None

    def __init__(self, rank_file: bytes):
        self.ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, rank_file.splitlines())}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.single = np.array([self.ranks[bytes([b])] for b in range(256)], np.int64)
        # Every way to put a token together from two others, as left id, right id -> rank.
        pairs = {(self.ranks[t[:k]] << 32) + self.ranks[t[k:]]: rank for t, rank in self.ranks.items()
                 for k in range(1, len(t)) if t[:k] in self.ranks and t[k:] in self.ranks}
        self.pair_keys = np.array(sorted(pairs), np.int64)
        self.pair_ranks = np.array([pairs[k] for k in self.pair_keys.tolist()], np.int64)
        self.known: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}
        self.known_chars = self.word_chars = 0
        self.split = regex.compile(SPLIT_PATTERN)
        self.loose_space = regex.compile(r" (?!\S)")

    @classmethod
    def shared(cls, rank_file: bytes) -> "MergeReplay":
        """One encoder per worker process and rank file."""
        if cls.current is None or cls.current[0] != rank_file:
            cls.current = rank_file, cls(rank_file)
        return cls.current[1]

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = (left << 32) + right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], NO_PAIR)

    def merge(self, words: list[bytes]) -> list[bytes]:
        """Token ids of each word; a merge is applied to all words at once."""
        if not any(words):
            return [b""] * len(words)
        sizes = np.array([len(w) for w in words])
        ids = self.single[np.frombuffer(b"".join(words), np.uint8)]
        owner = np.repeat(np.arange(len(words)), sizes)
        n = len(ids)
        after, before = np.arange(1, n + 1), np.arange(-1, n - 1)
        ends = np.cumsum(sizes)[sizes > 0]
        after[ends - 1] = -1
        before[np.r_[0, ends[:-1]]] = -1
        pair = np.full(n, NO_PAIR)  # rank of the pair that starts at each place
        places: dict[int, list[np.ndarray]] = defaultdict(list)
        waiting: list[int] = []
        odd = np.zeros(len(words), bool)

        def index(at: np.ndarray) -> np.ndarray:
            """Enter the pairs that start at these places; returns their ranks."""
            pair[at] = found = self._pair_ranks(ids[at], ids[after[at]])
            order = np.argsort(found, kind="stable")
            order = order[:np.searchsorted(found[order], NO_PAIR)]
            if len(order):
                at, own = at[order], found[order]
                cuts = np.flatnonzero(own[1:] != own[:-1]) + 1
                for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(own)]):
                    rank = int(own[start])
                    if rank not in places:
                        heapq.heappush(waiting, rank)
                    places[rank].append(at[start:end])
            return found

        index(np.flatnonzero(after >= 0))
        while waiting:
            rank = heapq.heappop(waiting)
            lists = places.pop(rank)
            at = lists[0] if len(lists) == 1 else np.unique(np.concatenate(lists))
            at = at[pair[at] == rank]  # an earlier merge may have taken one side
            if len(at) > 1:
                chained = np.r_[False, after[at[:-1]] == at[1:]]
                if chained.any():  # in a run like "aaa" every other pair is taken, from the left
                    heads = np.flatnonzero(~chained)
                    at = at[(np.arange(len(at)) - np.repeat(heads, np.diff(np.r_[heads, len(at)]))) % 2 == 0]
            if not len(at):
                continue
            right = after[at]
            far = after[right]
            ids[at], ids[right] = rank, -1
            pair[at] = pair[right] = NO_PAIR
            after[at] = far
            open_end = far >= 0
            before[far[open_end]] = at[open_end]
            left = before[at]
            touched = np.concatenate([at[open_end], left[left >= 0]])
            if len(touched):
                lower = index(touched) < rank
                if lower.any():
                    odd[owner[touched[lower]]] = True
        left = ids >= 0
        bounds = np.searchsorted(np.flatnonzero(left), np.r_[0, np.cumsum(sizes)]) * 4
        packed = ids[left].astype("<u4").tobytes()
        out = [packed[a:b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
        for k in np.flatnonzero(odd):
            out[k] = self._merge_one(words[k])
        return out

    def _merge_one(self, word: bytes) -> bytes:
        """One word, one merge at a time.

        For the rare word in which a merge makes a pair of lower rank: that pair
        must go before further merges of the same rank.
        """
        n = len(word)
        parts = [word[k:k + 1] for k in range(n)]
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        waiting: list[tuple[int, int]] = []

        def enter(k: int) -> None:
            if k >= 0 and after[k] < n:
                rank = self.ranks.get(parts[k] + parts[after[k]])
                if rank is not None:
                    heapq.heappush(waiting, (rank, k))

        for k in range(n):
            enter(k)
        while waiting:
            rank, k = heapq.heappop(waiting)
            right = after[k]
            if not parts[k] or right == n or self.ranks.get(parts[k] + parts[right]) != rank:
                continue  # an earlier merge took one side
            parts[k], parts[right] = parts[k] + parts[right], b""
            after[k] = after[right]
            if after[k] < n:
                before[after[k]] = k
            enter(before[k])
            enter(k)
        return np.array([self.ranks[p] for p in parts if p], "<u4").tobytes()

    def parts(self, text: str) -> tuple[str, list[str]]:
        """A first part, and further parts that each follow a space.

        The pattern always splits before a space that stands between other
        characters, so such parts can be encoded on their own.  A text with runs
        of white space around a space is one part.
        """
        if self.loose_space.search(text):
            return text, []
        first, *rest = text.split(" ")
        return first, rest

    def learn(self, batch: list[str]) -> None:
        """Encode the parts of these texts that this worker doesn't know yet."""
        every: set[str] = set()
        for text in batch:
            every.update(self.parts(text)[1])
        new = every.difference(self.known)
        if len(self.known) + len(new) > KNOWN_PARTS or self.known_chars > KNOWN_CHARS:
            self.known, self.known_chars, new = {}, 0, every
        self.known_chars += sum(map(len, new))
        single = [part for part in new if part.isalpha()]
        mixed = {part: self.split.findall(" " + part) for part in new if not part.isalpha()}
        words = {" " + part for part in single}.union(*mixed.values())
        self._learn_words(words)
        ids = self.words
        self.known.update([(part, ids[" " + part]) for part in single])
        self.known.update([(part, b"".join([ids[word] for word in found])) for part, found in mixed.items()])

    def _learn_words(self, words: set[str]) -> None:
        """Encode those of these words that aren't remembered; after that all of them are."""
        if len(self.words) > KNOWN_PARTS or self.word_chars > KNOWN_CHARS:
            self.words, self.word_chars = {}, 0
        listed = list(words.difference(self.words))
        self.word_chars += sum(map(len, listed))
        self.words.update(zip(listed, self.merge([word.encode() for word in listed])))

    def encode(self, batch: list[str]) -> list[bytes]:
        """Ids of texts that ``learn`` has seen, as little-endian unsigned 32-bit integers."""
        split = [self.parts(text) for text in batch]
        heads = [self.split.findall(first) for first, _ in split]
        self._learn_words(set().union(*heads))
        return [b"".join([*map(self.words.__getitem__, head), *map(self.known.__getitem__, rest)])
                for head, (_, rest) in zip(heads, split)]

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def _rank_bytes(rank_path: str | None) -> bytes:
    with open(rank_path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as f:
        return f.read()


def encode(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
           rank_path: str | None = None, decoded: bool = False) -> DataFrame:
    """Encode whole texts; special tokens' strings are ordinary text.

    Returns per row: the id, ``n_tokens`` and ``ids`` (binary: little-endian
    unsigned 32-bit integers); with ``decoded`` also what the ids decode to, from
    the same worker, which saves a second one and its vocabulary.  A null text has no tokens.  ``rank_path`` defaults
    to the multilingual vocabulary in the folder that TOKENIZER_DIR names.
    """
    # The vocabulary has a fixed size, well under a megabyte.
    ranks = docs.sparkSession.sparkContext.broadcast(_rank_bytes(rank_path))
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = MergeReplay.shared(ranks.value)
        for batch in batches:
            for share in texts.chunks(batch, "text", LEARN_BYTES):
                gc.disable()  # it would walk hundreds of thousands of strings again and again
                encoder.learn([t or "" for t in share.column("text").to_pylist()])
                gc.enable()
                for chunk in texts.chunks(share, "text"):
                    ids = encoder.encode([t or "" for t in chunk.column("text").to_pylist()])
                    columns = {"id": chunk.column("id"), "n_tokens": pa.array([len(i) // 4 for i in ids], pa.int64()),
                               "ids": pa.array(ids, pa.binary())}
                    if decoded:
                        columns["decoded"] = pa.array(map(encoder.decode, ids), pa.binary())
                    yield pa.RecordBatch.from_pydict(columns)

    schema = f"id {dict(docs.dtypes)['id']}, n_tokens bigint, ids binary" + ", decoded binary" * decoded
    return docs.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def decode(encoded: DataFrame, ids_col: str = "ids", rank_path: str | None = None) -> DataFrame:
    """Add ``decoded`` (binary), the bytes that the ids in ``ids_col`` stand for."""
    ranks = encoded.sparkSession.sparkContext.broadcast(_rank_bytes(rank_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = MergeReplay.shared(ranks.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                out = [None if i is None else encoder.decode(i) for i in part.column(ids_col).to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(out, pa.binary())],
                                                 names=[*part.schema.names, "decoded"])

    return encoded.mapInArrow(run, encoded.drop("decoded").schema.add("decoded", "binary"))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of the token ids of every document, and of what they decode to."""
    return digests(read_table(spark, tables_dir, "documents"))


def digests(docs: DataFrame) -> DataFrame:
    """Encode and decode ``docs``; return doc_id, n_tokens and the SHA-256 of ids and decoded bytes."""
    return encode(docs, decoded=True).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
