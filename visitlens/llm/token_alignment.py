"""Where the tokens of two tokenizers meet, and how usual each meeting is in the whole corpus.

Such counts map one vocabulary to another, for moving embeddings to a new tokenizer.

1. Each text is tokenized twice. Byte offsets where tokens of both end cut it into groups;
   the two tokens that end there are linked. Tasks count the links of their texts.
2. A minimal perfect hash gives each distinct pair a slot. Counts become dense vectors,
   one for each bucket of pairs, and are summed up a tree of tasks.
3. A second pass aligns the texts again and looks their links up. Each slot keeps its pair,
   which is verified.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache, reduce
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlens.llm import pair_index
from visitlens.llm.common import in_slices
from visitlens.llm.packing import WORD_START, TextEncoder, default_tokenizer
from visitlens.session import checkpoint

# Pairs in a bucket, the unit that one task hashes and sums.
BUCKET_PAIRS = 200_000
# Pairs that are broadcast at a time: about 17 bytes each. More pairs take more passes.
TABLE_PAIRS = 8_000_000
# Tasks whose counts one vector takes in at each level of the tree.
FAN_IN = 8
CACHED_WORDS = 300_000
CACHED_LENGTH = 64
PENDING_LINKS = 2_000_000
COUNTS = ["n_a", "n_b", "n_groups", "n_links"]


class Segment(NamedTuple):
    """Tokens of a part of a text: counts, groups as text, and one link for each group as the number a * size of B + b."""

    n_a: int
    n_b: int
    groups: str
    links: bytes


class Aligner:
    """Aligns a byte-level BPE (A) and a SentencePiece model (B), neither of which has empty tokens.

    No token of either reaches over a space between two visible characters, so words are aligned
    apart from each other, many at a time, and frequent ones are remembered.
    """

    def __init__(self, first: str, second: str):
        from sentencepiece import SentencePieceProcessor

        self.a = TextEncoder(first).merges
        self.b = SentencePieceProcessor(model_file=second)
        self.size = len(self.b)
        self.b_bytes = [bytes([int(p[3:-1], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(self.b.id_to_piece(list(range(self.size))))]
        self.a_sizes = np.array([len(self.a.decode_single_token_bytes(i)) for i in range(self.a.max_token_value + 1)])
        self.b_sizes = np.array([len(t) for t in self.b_bytes])
        # Each id with what follows it: another id of its side, or the end of its side of a group.
        self.written = [f"{i}{after}" for n, ends in ((len(self.a_sizes), ",|"), (self.size, ",;")) for i in range(n) for after in ends]
        self.written_sizes = np.array([len(w) for w in self.written])
        self.words: dict[str, Segment | None] = {}

    def first_ids(self, words: list[str]) -> np.ndarray:
        """A's ids of a space and each word, one after the other."""
        if any(word[:1].isspace() or word[-1:].isspace() for word in words):  # white space at the ends could meet that of others
            return np.concatenate([self.a.encode_to_numpy(" " + word) for word in words])
        return self.a.encode_to_numpy(" " + " ".join(words))

    def align(self, words: list[str]) -> dict[str, Segment | None]:
        """The segment of a space and each of the distinct words, or None where B does not spell it."""
        tokens = self.b.encode(words, num_threads=1)
        raw = [(" " + word).encode() for word in words]
        if b"".join(map(self.b_bytes.__getitem__, chain.from_iterable(tokens))) != b"".join(raw):
            spelled = [b"".join(map(self.b_bytes.__getitem__, own)) == text for own, text in zip(tokens, raw)]
            if not all(spelled):
                good = [word for word, ok in zip(words, spelled) if ok]
                return dict.fromkeys(words) | (self.align(good) if good else {})
        a, b = self.first_ids(words).astype(np.int64), np.fromiter(chain.from_iterable(tokens), dtype=np.int64)
        a_ends, b_ends, ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b]), np.cumsum([len(text) for text in raw])
        cut = np.zeros((2, ends[-1] + 1), dtype=bool)
        cut[0, a_ends] = cut[1, b_ends] = True
        a_last, b_last = cut[1, a_ends], cut[0, b_ends]
        links = a[a_last] * self.size + b[b_last]
        # Groups in order, each with its A ids before its B ids.
        a_until, b_until = np.flatnonzero(a_last) + 1, np.flatnonzero(b_last) + 1
        order = np.empty(len(a) + len(b), dtype=np.int64)
        order[np.arange(len(a)) + np.concatenate([[0], b_until])[np.cumsum(a_last) - a_last]] = 2 * a + a_last
        order[np.arange(len(b)) + a_until[np.cumsum(b_last) - b_last]] = 2 * (len(self.a_sizes) + b) + b_last
        text = "".join(map(self.written.__getitem__, order.tolist()))
        a_to, b_to = np.searchsorted(a_ends, ends) + 1, np.searchsorted(b_ends, ends) + 1
        link_to = np.cumsum(a_last)[a_to - 1] * 8
        text_to = np.cumsum(self.written_sizes[order])[a_to + b_to - 1]
        counts = (np.diff(to, prepend=0).tolist() for to in (a_to, b_to))
        places = ([0, *to.tolist()] for to in (text_to, link_to))
        packed = links.tobytes()
        text_at, link_at = places
        return {word: Segment(n_a, n_b, text[t:u], packed[i:j]) for word, n_a, n_b, t, u, i, j in
                zip(words, *counts, text_at, text_at[1:], link_at, link_at[1:])}

    def segments(self, texts: list[str | None]) -> list[list[Segment]]:
        """All segments of each text; none where it is NULL, empty, or not spelled by its tokens."""
        parts = [WORD_START.split(text) if text else [] for text in texts]
        found = [[self.words.get(part, 0) for part in own] for own in parts]
        missing = list(dict.fromkeys(part for own, known in zip(parts, found) if 0 in known for part, segment in zip(own, known) if segment == 0))
        if missing:
            new = self.align(missing)
            found = [[new[part] if segment == 0 else segment for part, segment in zip(own, known)] if 0 in known else known
                     for own, known in zip(parts, found)]
            if len(self.words) < CACHED_WORDS:
                self.words.update((word, segment) for word, segment in new.items() if len(word) <= CACHED_LENGTH)
        return [[] if None in known else known for known in found]


@lru_cache(maxsize=2)
def aligner(first: str | None, second: str | None) -> Aligner:
    folder = os.environ.get("TOKENIZER_DIR", "")
    return Aligner(first or default_tokenizer(), second or os.path.join(folder, "piece_bpe_32k.model"))


def count_links(docs: DataFrame, first: str | None, second: str | None) -> DataFrame:
    """pair and n: links of each task's texts, added up whenever many have gathered."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, pending, size = aligner(first, second), [], 0

        def added() -> pa.RecordBatch:
            pairs, n = np.unique(np.frombuffer(b"".join(pending), dtype=np.int64), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(n)], ["pair", "n"])

        for batch in in_slices(batches):
            for segments in own.segments(batch.column("text").to_pylist()):
                links = b"".join([s.links for s in segments])
                pending.append(links)
                size += len(links) // 8
                if size >= PENDING_LINKS:
                    yield added()
                    pending, size = [], 0
        yield added()

    return docs.select("text").mapInArrow(count, "pair long, n long")


def _hashed(group: pd.DataFrame) -> pd.DataFrame:
    sizes, words, keys = pair_index.build(group["pair"].to_numpy())
    return pd.DataFrame({"bucket": group["bucket"].iloc[:1], "sizes": [sizes], "words": [words.tobytes()], "pairs": [keys.tobytes()]})


def _built(row) -> tuple[list[int], np.ndarray, np.ndarray]:
    return list(row.sizes), np.frombuffer(row.words, np.uint64), np.frombuffer(row.pairs, np.int64)


def _vector(key: tuple, counts: pd.DataFrame, hashes: pd.DataFrame) -> pd.DataFrame:
    """Counts of a few tasks in one bucket as a dense vector in slot order."""
    if counts.empty:
        return pd.DataFrame({"bucket": [], "branch": [], "counts": []})
    index = pair_index.PairIndex([_built(next(hashes.itertuples()))], key[0], hashes["total"].iloc[0])
    total = np.zeros(len(index.keys), dtype=np.int64)
    np.add.at(total, index.slots(counts["pair"].to_numpy()), counts["n"].to_numpy())
    return pd.DataFrame({"bucket": [key[0]], "branch": [key[1]], "counts": [total.tobytes()]})


def _summed(key: tuple, vectors: pd.DataFrame) -> pd.DataFrame:
    total = reduce(np.add, (np.frombuffer(v, np.int64) for v in vectors["counts"]))
    return pd.DataFrame({"bucket": [key[0]], "branch": [key[1]], "counts": [total.tobytes()]})


def pair_counts(links: DataFrame) -> DataFrame:
    """bucket, total (number of buckets), the bucket's hash (sizes, words, pairs) and its counts in slot order.

    `links` (pair, n) may name a pair many times and must be a checkpoint.
    """
    pairs = checkpoint(links.select("pair").distinct())
    total = max(1, -(-pairs.count() // BUCKET_PAIRS))
    place = F.pandas_udf(lambda pair: pd.Series(pair_index.buckets(pair.to_numpy(), total)), "long")
    hashes = checkpoint(pairs.withColumn("bucket", place("pair")).groupBy("bucket")
                        .applyInPandas(_hashed, "bucket long, sizes array<int>, words binary, pairs binary")
                        .withColumn("total", F.lit(total).cast("long")))
    branches = -(-links.rdd.getNumPartitions() // FAN_IN)
    leaves = links.withColumns({"bucket": place("pair"), "branch": (F.spark_partition_id() / FAN_IN).cast("long")})
    spread = hashes.withColumn("branch", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(branches - 1).cast("long"))))
    shape = "bucket long, branch long, counts binary"
    vectors = leaves.groupBy("bucket", "branch").cogroup(spread.groupBy("bucket", "branch")).applyInPandas(_vector, shape)
    while branches > 1:
        branches = -(-branches // FAN_IN)
        vectors = (vectors.withColumn("branch", (F.col("branch") / FAN_IN).cast("long"))
                   .groupBy("bucket", "branch").applyInPandas(_summed, shape))
    return checkpoint(hashes.join(vectors.drop("branch"), "bucket"))


def highest_counts(counted: DataFrame, size: int) -> np.ndarray:
    """The highest count of any pair with each B id: one number for each entry of that vocabulary."""

    def highest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = np.zeros(size, dtype=np.int64)
        for batch in batches:
            for row in batch.itertuples():
                np.maximum.at(best, np.frombuffer(row.pairs, np.int64) % size, np.frombuffer(row.counts, np.int64))
        yield pd.DataFrame({"b": np.flatnonzero(best), "n": best[best > 0]})

    best = np.zeros(size, dtype=np.int64)
    for b, n in counted.select("pairs", "counts").mapInPandas(highest, "b long, n long").groupBy("b").agg(F.max("n")).collect():
        best[b] = n
    return best


def align_documents(docs: DataFrame, first: str | None = None, second: str | None = None) -> DataFrame:
    """Align the tokens of every text (`doc_id`, `text`) under tokenizer files `first` (A) and `second` (B).

    Returned for each row: doc_id, n_a, n_b (tokens), n_groups, n_links, n_best (links whose count is the
    highest of their B token, ties included), count_sum (over links) and groups_sha256 (digest of the groups'
    ids). A is a byte-level BPE file, B a SentencePiece model; without arguments both are taken from the
    folder TOKENIZER_DIR. A text begins with a space for both. Special tokens' strings are plain text.
    NULL and empty texts, and texts that B does not spell exactly, have no tokens: zeros and an empty
    digest. Repeated rows count as often as they come. Only doc_id is kept of other columns.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    docs = docs.select("doc_id", "text")
    size = aligner(first, second).size
    links = checkpoint(count_links(docs, first, second))
    counted = pair_counts(links)
    best = highest_counts(counted, size)
    total = counted.count()
    step = max(1, TABLE_PAIRS // BUCKET_PAIRS)
    docs = docs.withColumn("row", F.monotonically_increasing_id())
    if total > step:
        docs = checkpoint(docs)  # rows keep their numbers over all passes
    parts = [_looked_up(docs, counted.where(F.col("bucket").between(at, at + step - 1)), best, kind, first, second)
             for at in range(0, max(total, 1), step)]
    if len(parts) > 1:
        whole = reduce(DataFrame.union, parts).groupBy("row")
        parts = [whole.agg(*[F.first(c).alias(c) for c in ("doc_id", *COUNTS)], F.sum("n_best").alias("n_best"),
                           F.sum("count_sum").alias("count_sum"), F.first("groups_sha256").alias("groups_sha256"))]
    return parts[0].select("doc_id", *COUNTS, "n_best", "count_sum", "groups_sha256")


def _looked_up(docs: DataFrame, counted: DataFrame, best: np.ndarray, kind: str, first: str | None, second: str | None) -> DataFrame:
    """Align again; n_best and count_sum cover the links whose pairs lie in the given buckets."""
    rows = counted.orderBy("bucket").collect()
    known = docs.sparkSession.sparkContext.broadcast(
        (pair_index.PairIndex([_built(r) for r in rows], rows[0].bucket, rows[0].total),
         np.concatenate([np.frombuffer(r.counts, np.int64) for r in rows]), best) if rows else None)
    names = ["doc_id", "row", *COUNTS, "n_best", "count_sum", "groups_sha256"]

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = aligner(first, second)
        for batch in in_slices(batches):
            table, links = [], []
            for segments in own.segments(batch.column("text").to_pylist()):
                n_a, n_b, groups, codes = zip(*segments) if segments else ((), (), (), ())
                links.append(b"".join(codes))
                n = len(links[-1]) // 8
                table.append((sum(n_a), sum(n_b), n, n, hashlib.sha256("".join(groups)[:-1].encode()).hexdigest() if segments else ""))
            pairs = np.frombuffer(b"".join(links), dtype=np.int64)
            total = best_total = np.zeros(len(table), dtype=np.int64)
            if len(pairs):
                index, counts, highest = known.value
                slot = index.slots(pairs)
                count = np.where(slot >= 0, counts[slot], 0)
                ends = np.cumsum([len(c) // 8 for c in links])
                total, best_total = (np.diff(np.concatenate([[0], np.cumsum(v)])[ends], prepend=0)
                                     for v in (count, (slot >= 0) & (count == highest[pairs % own.size])))
            *sizes, digests = zip(*table)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("row"), *[pa.array(s, pa.int64()) for s in sizes],
                 pa.array(best_total, pa.int64()), pa.array(total, pa.int64()), pa.array(digests, pa.string())], names)

    return docs.mapInArrow(look_up, f"doc_id {kind}, row long, " + ", ".join(f"{c} long" for c in names[2:-1]) + ", groups_sha256 string")
