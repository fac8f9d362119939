"""Remove long byte strings that occur more than once, with suffix arrays of shards.

1. Every window of the wanted length picks the least hash among its short strings, its
   anchor. Equal windows pick equal anchors, so windows with an anchor that occurs once
   are unique, and only the others go on.
2. Runs of windows with one anchor are cut out as stretches of text and dealt to shards by
   anchor: all places of a repeated string meet in one shard.
3. Each shard's suffix array is made by induced sorting. Windows that share their whole
   length with a neighbour in it occur elsewhere.
4. An anchor too common for one shard is settled by exact counts of window digests instead,
   which are spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlens.llm.near_duplicates import BASE, mix
from visitlens.llm.suffix_array import common_prefixes, suffix_array
from visitlens.session import checkpoint

ANCHOR = 160
BLOCK = 1 << 18
SHARD_BYTES = 1_000_000
# Inverse of BASE modulo 2**64.
INVERSE = np.uint64(pow(int(BASE), -1, 2**64))


def string_hashes(raw: np.ndarray, length: int, seed: int = 0) -> np.ndarray:
    """A 64-bit hash of each string of `length` bytes in `raw`."""
    n = len(raw)
    table = mix(np.arange(256, dtype=np.uint64) + np.uint64(1 + 256 * seed))
    up = np.cumprod(np.concatenate([[np.uint64(1)], np.full(n - 1, BASE)]), dtype=np.uint64)
    down = np.cumprod(np.concatenate([[np.uint64(1)], np.full(n - length, INVERSE)]), dtype=np.uint64)
    total = np.concatenate([[np.uint64(0)], np.cumsum(table[raw] * up, dtype=np.uint64)])
    return mix((total[length:] - total[:-length]) * down)


def stretches(raw: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash, first window and number of windows of each run of windows with one anchor."""
    found = []
    span = length - ANCHOR + 1
    for at in range(0, len(raw) - length + 1, BLOCK):
        hashes = string_hashes(raw[at:at + BLOCK + length - 1], ANCHOR)
        n, bits = len(hashes), np.uint64(2**20 - 1)
        keyed = (hashes & ~bits) | np.arange(n, dtype=np.uint64)
        padded = np.full(-(-n // span) * span, np.iinfo(np.uint64).max)
        padded[:n] = keyed
        rows = padded.reshape(-1, span)
        left = np.minimum.accumulate(rows, axis=1).reshape(-1)
        right = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].reshape(-1)
        windows = n - span + 1
        place = (np.minimum(right[:windows], left[span - 1:span - 1 + windows]) & bits).astype(np.int64)
        first = np.concatenate([[0], np.flatnonzero(np.diff(place)) + 1])
        found.append((hashes[place[first]], first + at, np.diff(np.append(first, windows))))
    anchor, first, count = (np.concatenate(parts) for parts in zip(*found))
    return anchor.view(np.int64), first, count


def repeated_windows(pieces: list[bytes], length: int) -> list[np.ndarray]:
    """For each piece, which of its windows occur at another place in the pieces, by suffix array."""
    same: dict[bytes, list[int]] = {}
    for i, piece in enumerate(pieces):
        same.setdefault(piece, []).append(i)
    flags: list[np.ndarray] = [np.ones(len(p) - length + 1, dtype=bool) for p in pieces]
    if len(same) == len(pieces) == 1:
        return [~flags[0]]
    text = np.frombuffer(b"\0".join(same), dtype=np.uint8).astype(np.int64) + 2
    ends = np.cumsum([len(p) + 1 for p in same])
    text[ends[:-1] - 1] = 1
    text = np.append(text, 0)
    order = suffix_array(text, 258)
    shared = common_prefixes(text, order) >= length
    again = shared.copy()
    again[order[:-1]] |= shared[order[1:]]
    for start, (piece, at) in zip(ends - [len(p) + 1 for p in same], same.items()):
        if len(at) == 1:
            flags[at[0]] = again[start:start + len(piece) - length + 1]
    return flags


def runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    turns = np.flatnonzero(np.diff(flags, prepend=False, append=False))
    return turns[::2], turns[1::2]


def _anchors(docs: DataFrame, length: int) -> DataFrame:
    """text_key and the stretches of every text that is long enough."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            made = [stretches(np.frombuffer(t.encode("utf-8", "replace"), dtype=np.uint8), length) for t in batch["text"]]
            yield pd.DataFrame({"text_key": batch["text_key"].to_numpy(), "anchor": [m[0] for m in made],
                                "first": [m[1].astype(np.int32) for m in made], "windows": [m[2].astype(np.int32) for m in made]})

    arrays = docs.where(F.octet_length("text") >= length).select("text_key", "text").mapInPandas(
        find, "text_key long, anchor array<long>, first array<int>, windows array<int>")
    return arrays.select("text_key", F.inline(F.arrays_zip("anchor", "first", "windows")))


def _stretches_of(docs: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """The bytes of all wanted stretches: anchor, text_key, first, piece."""
    by_text = wanted.groupBy("text_key").agg(F.collect_set(F.struct("anchor", "first", "windows")).alias("wanted"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key, text, spans in zip(batch["text_key"], batch["text"], batch["wanted"]):
                raw = text.encode("utf-8", "replace")
                rows += [(s["anchor"], key, s["first"], raw[s["first"]:s["first"] + s["windows"] + length - 1]) for s in spans]
            yield pd.DataFrame(rows, columns=["anchor", "text_key", "first", "piece"])

    return docs.join(by_text, "text_key").mapInPandas(cut, "anchor long, text_key long, first int, piece binary")


def _judge(pieces: DataFrame, length: int, shards: int, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Repeated spans (text_key, start, end), and digests of windows that are still open."""

    kind = {"text_key": "int64", "start": "int64", "end": "int64", "digest": "Int64", "check": "Int64"}

    def spans(rows: list[tuple], repeated: list[np.ndarray]) -> pd.DataFrame:
        made = []
        for (_, key, first, _), flags in zip(rows, repeated):
            for start, end in zip(*runs(flags)):
                made.append((key, first + start, first + end - 1 + length, None, None))
        return pd.DataFrame(made, columns=list(kind)).astype(kind)

    def settle(rows: list[tuple]) -> pd.DataFrame:
        return spans(rows, repeated_windows([r[3] for r in rows], length))

    def postpone(rows: list[tuple]) -> Iterator[pd.DataFrame]:
        """Settle windows that repeat within `rows`. One of each kind stays open, to be met by rows elsewhere."""
        raws = [np.frombuffer(r[3], dtype=np.uint8) for r in rows]
        digest, check = (np.concatenate([string_hashes(raw, length, seed) for raw in raws]) for seed in (1, 2))
        order = np.lexsort((check, digest))
        new = np.append(True, (np.diff(digest[order]) != 0) | (np.diff(check[order]) != 0))
        group = np.cumsum(new) - 1
        repeated = np.empty(len(order), dtype=bool)
        repeated[order] = np.bincount(group)[group] > 1
        sizes = np.array([len(raw) - length + 1 for raw in raws])
        ends = np.cumsum(sizes)
        yield spans(rows, np.split(repeated, ends[:-1]))
        one = order[new]
        row = np.searchsorted(ends, one, side="right")
        start = one + (np.array([r[2] for r in rows]) - ends + sizes)[row]
        yield pd.DataFrame({"text_key": np.array([r[1] for r in rows])[row], "start": start, "end": start + length,
                            "digest": digest[one].view(np.int64), "check": check[one].view(np.int64)}).astype(kind)

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard, group, anchor, size, own, large = [], [], None, 0, 0, False
        for batch in batches:
            for row in batch.itertuples(index=False, name=None):
                if row[0] != anchor:
                    if large and group:
                        yield from postpone(group)
                    elif not large:
                        shard, size = shard + group, size + own
                    if size >= shard_bytes:
                        yield settle(shard)
                        shard, size = [], 0
                    anchor, group, own, large = row[0], [], 0, False
                group.append(row)
                own += len(row[3])
                if own >= shard_bytes:
                    yield from postpone(group)
                    group, own, large = [], 0, True
        if large and group:
            yield from postpone(group)
            group = []
        if shard or group:
            yield settle(shard + group)

    return (pieces.repartition(shards, "anchor").sortWithinPartitions("anchor")
            .mapInPandas(judge, "text_key long, start long, end long, digest long, check long"))


def repeated_spans(docs: DataFrame, length: int) -> DataFrame:
    """text_key and its repeated spans (start, end), for docs with text_key and text."""
    anchors = checkpoint(_anchors(docs, length))
    # Two numbers for each anchor tell whether it has more than one place.
    place = F.xxhash64("text_key", "first")
    common = (anchors.groupBy("anchor").agg(F.min(place).alias("a"), F.max(place).alias("b"))
              .where("a != b").select("anchor"))
    # Whole texts that occur again are settled without looking inside.
    wanted = anchors.join(common, "anchor", "left_semi")
    long_texts = docs.where(F.octet_length("text") >= length)
    one_each = long_texts.groupBy("text_key").agg(F.count("*").alias("copies"))
    single = long_texts.select("text_key", "text").dropDuplicates(["text_key"])
    shards = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    judged = checkpoint(_judge(_stretches_of(single, wanted, length), length, shards))
    open_windows = judged.where("digest is not null")
    again = open_windows.groupBy("digest", "check").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    late = open_windows.join(again, ["digest", "check"], "left_semi")
    whole = (one_each.where("copies > 1").select("text_key", F.lit(0).cast("long").alias("start"),
                                                 F.lit(2**62).alias("end")))
    return (judged.where("digest is null").select("text_key", "start", "end")
            .union(late.select("text_key", "start", "end")).union(whole)
            .groupBy("text_key").agg(F.collect_list(F.struct("start", "end")).alias("spans")))


def remove_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and `kept`, the bytes of each text that stay.

    Removed is every byte covered by a string of `length` bytes that also starts at another
    place, in the same or another document, overlaps included. Texts are UTF-8; a cut may fall
    inside a character, so `kept` is binary. NULL counts as empty; shorter texts stay whole.
    """
    keyed = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("text_key", F.xxhash64("text"))

    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch["text"], batch["spans"]):
                raw = text.encode("utf-8", "replace")
                kept, removed, count, end = [], 0, 0, -1
                at = 0
                for start, stop in sorted((s["start"], min(s["end"], len(raw))) for s in (spans if spans is not None else ())):
                    if start > end:
                        kept.append(raw[at:start])
                        count += 1
                    removed += max(0, stop - max(start, end, 0))
                    end = at = max(end, stop)
                kept.append(raw[at:])
                rows.append((len(raw), removed, count, b"".join(kept)))
            made = pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])
            made.insert(0, "doc_id", batch["doc_id"].to_numpy())
            yield made

    kind = docs.schema["doc_id"].dataType.simpleString()
    return keyed.join(repeated_spans(keyed, length), "text_key", "left").select("doc_id", "text", "spans").mapInPandas(
        remove, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")
