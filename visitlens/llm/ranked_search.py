"""Exact top-k search by BM25 over sharded inverted indexes with block-max pruning.

A shard keeps, for each term, its documents and their share of the score, and for each block of
documents the largest share of each common term. Queries are answered many at a time. Postings of
rare terms are added up first; with the block maxima they bound what a block can give to each query.
Each query's most promising blocks are scored first, then all others whose bound reaches its k-th
best score so far, which is carried on from shard to shard. Blocks are scored in single precision,
with room for rounding; the documents that come through are scored again in full precision.
Document frequencies and lengths are those of the whole corpus, so the shards' best lists can be
merged and the result is that of one large index.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visitlens.llm.near_duplicates import word_hashes
from visitlens.session import checkpoint

K1, B = 1.2, 0.75
# Shards and blocks of queries are sized by postings (document and term), whatever the length of texts.
SHARD_POSTINGS, QUERY_POSTINGS = 1_000_000, 250_000
BLOCK = 64
# Each query gets so many lists of its best documents at most, however many shards there are.
SHARD_GROUPS = 8
# So many queries are answered together.
TOGETHER = 128
# A term is common in a shard if at least one in so many documents holds it.
COMMON = 16
# Room for rounding in single precision, as a share of the score.
SLACK = 1e-3

Best = dict[int, tuple[np.ndarray, np.ndarray]]


def count_terms(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct lower-case words of a text as sorted hashes, and how often each occurs."""
    return np.unique(word_hashes(text).view(np.int64), return_counts=True)


def pack_shard(doc_ids: list[int], terms: list[np.ndarray], counts: list[np.ndarray]) -> bytes:
    """A shard as small as it gets: each posting is a place in the shard's own vocabulary and a count."""
    order = np.argsort(doc_ids, kind="stable")
    vocabulary, place = np.unique(np.concatenate([terms[i] for i in order]), return_inverse=True)
    count = np.concatenate([counts[i] for i in order])
    slim = [a.astype(np.min_scalar_type(int(a.max()))) for a in (place, count)]
    sizes = np.array([len(terms[i]) for i in order])
    return pickle.dumps((np.asarray(doc_ids, dtype=np.int64)[order], sizes, *slim, vocabulary), protocol=5)


class ShardIndex:
    """Shares of the score by document; those of rare terms also by term, those of common terms as a table."""

    def __init__(self, packed: bytes, mean_length: float):
        self.doc_ids, sizes, self.term, count, self.terms = pickle.loads(packed)
        n, tf = len(self.doc_ids), count.astype(np.float64)
        self.first = np.concatenate([[0], np.cumsum(sizes)])
        doc, length = np.repeat(np.arange(n), sizes), np.add.reduceat(tf, self.first[:-1])
        self.share = tf * (K1 + 1) / (tf + K1 * (1 - B + B * length[doc] / mean_length))
        held = np.bincount(self.term, minlength=len(self.terms))
        common = held * COMMON >= n
        self.column = np.where(common, np.cumsum(common) - 1, -1)
        in_table = common[self.term]
        self.blocks = -(-n // BLOCK)
        self.table = np.zeros((self.blocks * BLOCK, int(common.sum())), dtype=np.float32)
        self.table[doc[in_table], self.column[self.term[in_table]]] = self.share[in_table]
        self.most = self.table.reshape(self.blocks, BLOCK, -1).max(axis=1)
        rare = np.flatnonzero(~in_table)
        rare = rare[np.argsort(self.term[rare], kind="stable")]
        self.rare_doc, self.rare_share = doc[rare], self.share[rare]
        self.rare_first = np.concatenate([[0], np.cumsum(np.where(common, 0, held))])
        self.weight = np.zeros(len(self.terms))

    def search(self, queries: list[tuple[int, np.ndarray, np.ndarray]], k: int, best: Best) -> None:
        """Bring `best` up to date: for each query the k best documents but its own, equal scores by doc_id."""
        asked = np.array([q for q, _, _ in queries], dtype=np.int64)
        of = np.repeat(np.arange(len(queries)), [len(terms) for _, terms, _ in queries])
        terms, weights = np.concatenate([t for _, t, _ in queries]), np.concatenate([w for _, _, w in queries])
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        known = self.terms[at] == terms
        of, at, weights = of[known], at[known], weights[known]
        column = self.column[at]
        common, rare = column >= 0, column < 0
        wanted = np.zeros((len(queries), self.table.shape[1]), dtype=np.float32)
        wanted[of[common], column[common]] = weights[common]

        width = self.blocks * BLOCK
        postings, by = _spans(self.rare_first[at[rare]], self.rare_first[at[rare] + 1])
        score = np.bincount(of[rare][by] * width + self.rare_doc[postings], self.rare_share[postings] * weights[rare][by],
                            minlength=len(queries) * width).astype(np.float32).reshape(len(queries), width)
        score[:, len(self.doc_ids):] = -np.inf
        own = np.searchsorted(self.doc_ids, asked), np.searchsorted(self.doc_ids, asked, side="right")
        for i in np.flatnonzero(own[0] < own[1]):
            score[i, own[0][i]:own[1][i]] = -np.inf
        by_block = score.reshape(len(queries), self.blocks, BLOCK)
        bound = by_block.max(axis=2) + wanted @ self.most.T

        def read(chosen: np.ndarray) -> None:
            """Score whole blocks, each for those queries alone that have chosen it."""
            for block in np.flatnonzero(chosen.any(axis=0)):
                rows = np.flatnonzero(chosen[:, block])
                by_block[rows, block] += wanted[rows] @ self.table[block * BLOCK:(block + 1) * BLOCK].T

        least = np.array([best[q][0][-1] if q in best and len(best[q][0]) == k else 0.0 for q in asked.tolist()])
        first = np.argsort(-bound, axis=1)[:, :-(-k // BLOCK)]
        chosen = np.zeros(bound.shape, dtype=bool)
        np.put_along_axis(chosen, first, True, axis=1)
        chosen &= bound >= least[:, None] * (1 - SLACK)
        read(chosen)
        seen = np.where(np.take_along_axis(chosen, first, axis=1)[:, :, None],
                        np.take_along_axis(by_block, first[:, :, None], axis=1), -np.inf).reshape(len(queries), -1)
        if seen.shape[1] >= k:
            least = np.maximum(least, np.partition(seen, -k, axis=1)[:, -k])
        least = np.maximum(least * (1 - SLACK), np.finfo(np.float32).tiny).astype(np.float32)[:, None]
        read((bound >= least) & ~chosen)

        row, doc = np.nonzero(score >= least)
        starts, ends = (np.searchsorted(of, np.arange(len(queries)), side=side) for side in ("left", "right"))
        edges = np.searchsorted(row, np.arange(len(queries) + 1))
        for i in np.unique(row):
            found, rough = doc[edges[i]:edges[i + 1]], score[i, doc[edges[i]:edges[i + 1]]]
            if len(found) > k:
                found = found[rough >= np.partition(rough, -k)[-k] * (1 - SLACK)]
            mine = slice(starts[i], ends[i])
            self._keep_best(int(asked[i]), found, at[mine], weights[mine], k, best)

    def _keep_best(self, query: int, docs: np.ndarray, at: np.ndarray, weights: np.ndarray, k: int, best: Best) -> None:
        """Score `docs` in full precision, in the order of terms, so that equal texts score the same in all shards."""
        self.weight[at] = weights
        postings, _ = _spans(self.first[docs], self.first[docs + 1])
        sizes = self.first[docs + 1] - self.first[docs]
        score = np.add.reduceat(self.share[postings] * self.weight[self.term[postings]], np.cumsum(sizes) - sizes)
        self.weight[at] = 0
        before = best.get(query, (np.zeros(0), np.zeros(0, dtype=np.int64)))
        score, ids = np.concatenate([before[0], score]), np.concatenate([before[1], self.doc_ids[docs]])
        order = np.lexsort((ids, -score))[:k]
        best[query] = score[order], ids[order]


def _spans(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All positions of the spans first..last, and the span that each is from."""
    size = last - first
    of = np.repeat(np.arange(len(first)), size)
    return np.arange(int(size.sum())) + np.repeat(first - (np.cumsum(size) - size), size), of


def index_shards(docs: DataFrame) -> DataFrame:
    """Packed shards of each partition's documents that have words, with their numbers of documents and words."""

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0

        def shard() -> pd.DataFrame:
            ids, terms, counts = zip(*held)
            return pd.DataFrame({"shard": [pack_shard(ids, terms, counts)], "docs": len(held),
                                 "words": int(sum(c.sum() for c in counts))})

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                terms, counts = count_terms(text)
                if held and size + len(terms) > SHARD_POSTINGS:
                    yield shard()
                    held, size = [], 0
                if len(terms):
                    held.append((doc_id, terms, counts))
                    size += len(terms)
        if held:
            yield shard()

    return docs.select("doc_id", "text").mapInPandas(build, "shard binary, docs long, words long")


def document_frequencies(shards: DataFrame) -> DataFrame:
    """term and df, the number of documents that hold it, for terms of more than one document."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for packed in batch["shard"]:
                _, _, term, _, terms = pickle.loads(packed)
                yield pd.DataFrame({"term": terms, "df": np.bincount(term, minlength=len(terms))})

    return (shards.select("shard").mapInPandas(count, "term long, df long")
            .groupBy("term").agg(F.sum("df").alias("df")).where("df > 1"))


def query_terms(docs: DataFrame) -> DataFrame:
    """doc_id, term and count; rows that repeat an id are one query with the highest count of each word."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [count_terms(t) for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"].to_numpy(), "terms": [f[0] for f in found],
                                "counts": [f[1] for f in found]})

    counted = docs.select("doc_id", "text").mapInPandas(count, "doc_id long, terms array<long>, counts array<long>")
    return (counted.select("doc_id", F.inline(F.arrays_zip(F.col("terms").alias("term"), F.col("counts").alias("count"))))
            .groupBy("doc_id", "term").agg(F.max("count").alias("count")))


def query_blocks(weighted: DataFrame) -> DataFrame:
    """Pack rows of doc_id, terms and weights into pickled blocks of about `QUERY_POSTINGS`; a row is never split."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for batch in batches:
            for doc_id, terms, weights in zip(batch["doc_id"], batch["terms"], batch["weights"]):
                if held and size + len(terms) > QUERY_POSTINGS:
                    yield pd.DataFrame({"queries": [pickle.dumps(held, protocol=5)]})
                    held, size = [], 0
                order = np.argsort(terms)
                held.append((doc_id, np.asarray(terms)[order], np.asarray(weights)[order]))
                size += len(terms)
        if held:
            yield pd.DataFrame({"queries": [pickle.dumps(held, protocol=5)]})

    return weighted.select("doc_id", "terms", "weights").mapInPandas(pack, "queries binary")


def search(docs: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The `k` best other documents for the whole text of each document that `is_query` marks.

    Returns query_id, rank, doc_id and score. Rows without an id or without words neither ask nor
    answer. Rows that repeat an id ask as one document, with the highest count of each word, and never find
    each other; each is an answer of its own. Queries meet the index in blocks: each shard of documents with each block of queries.
    """
    docs = docs.where("doc_id is not null and text is not null")
    shards = checkpoint(index_shards(docs))
    n, words = shards.agg(F.sum("docs"), F.sum("words")).first()
    if not n:
        return docs.sparkSession.createDataFrame([], "query_id long, rank int, doc_id long, score double")
    mean_length = words / n
    idf = F.log1p((n - F.col("df") + 0.5) / (F.col("df") + 0.5))
    # A term of one document finds nothing but that document, so it is left out of the queries.
    weighted = (query_terms(docs.where(is_query)).join(document_frequencies(shards), "term").groupBy("doc_id")
                .agg(F.collect_list("term").alias("terms"), F.collect_list(F.col("count") * idf).alias("weights")))

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, index, best = None, None, {}
        for batch in batches:
            for packed, block in zip(batch["shard"], batch["queries"]):
                if packed != last:
                    last, index = packed, ShardIndex(packed, mean_length)
                queries = pickle.loads(block)
                for at in range(0, len(queries), TOGETHER):
                    index.search(queries[at:at + TOGETHER], k, best)
        for query_id, (scores, ids) in best.items():
            yield pd.DataFrame({"query_id": query_id, "doc_id": ids, "score": scores})

    # Each task takes its shards one after the other, so an index is built once for all its queries.
    pairs = shards.select("shard").coalesce(SHARD_GROUPS).hint("shuffle_replicate_nl").crossJoin(checkpoint(query_blocks(weighted)))
    hits = pairs.mapInPandas(ask, "query_id long, doc_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
    return (hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "doc_id", "score"))
