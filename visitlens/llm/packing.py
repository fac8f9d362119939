"""Pack token pieces into fixed-length sequences by bin completion.

Documents are tokenized and cut to pieces that fit a sequence. Packing needs
only the pieces' lengths. Each shard of pieces is a histogram of lengths, packed
by branch and bound: take the longest piece left, enumerate the fillings of its
remaining room that no other filling dominates, follow the one that wastes
least, and go back to the others while they can still beat the best packing
found. Best-fit decreasing gives the first packing to beat.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlens.session import checkpoint

END_OF_DOCUMENT = 0
SHARD_PIECES = 250_000
SEARCH_NODES = 20_000
# A space between two visible characters always starts a new token.
WORD_START = re.compile(r" (?=\S)(?<=\S )")
CACHED_WORDS = 300_000
# How byte-level BPE splits a text before merging: contractions, letters, numbers, signs, white space.
TOKEN_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves, all other bytes for the characters from U+0100 on.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(visible)]
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


class TextEncoder:
    """Byte-level BPE ids of texts as little-endian 32-bit integers, with a bounded cache of words.

    tiktoken runs the merges, which are in the order of their ids; texts that hold
    the string of a special token go to the tokenizer file's own library.
    """

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        byte = byte_alphabet()
        with open(path, encoding="utf-8") as file:
            vocabulary = json.load(file)["model"]["vocab"]
        ranks = {bytes(byte[c] for c in token): rank for token, rank in vocabulary.items() if token not in self.special}
        self.merges = tiktoken.Encoding("words", pat_str=TOKEN_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.words: dict[str, bytes] = {}

    def plain(self, text: str) -> bytes:
        return np.asarray(self.merges.encode_ordinary(text), dtype="<u4").tobytes()

    def encode(self, text: str) -> bytes:
        if any(s in text for s in self.special):
            return np.asarray(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()
        first, *rest = WORD_START.split(text)
        found = list(map(self.words.get, rest))
        if None in found:
            for i, ids in enumerate(found):
                if ids is None:
                    found[i] = ids = self.plain(" " + rest[i])
                    if len(self.words) < CACHED_WORDS:
                        self.words[rest[i]] = ids
        return self.plain(first) + b"".join(found)


@lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    return TextEncoder(path)


def token_pieces(docs: DataFrame, capacity: int = 2048, tokenizer: str | None = None) -> DataFrame:
    """Tokenize `doc_id`, `text` and cut documents longer than `capacity`.

    Returns doc_id, piece, start, length and ids (binary, unsigned 32-bit little
    endian), one row for each piece. An end-of-document id follows every text;
    NULL and empty texts are that id alone. The first piece of a cut document
    takes the remainder, the others are full.
    """
    end = np.asarray([END_OF_DOCUMENT], dtype="<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(tokenizer or default_tokenizer()).encode
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = (encode(text) if text else b"") + end
                n = len(ids) // 4
                starts = [0, *range(n % capacity or capacity, n, capacity)]
                for piece, (a, b) in enumerate(zip(starts, [*starts[1:], n])):
                    rows.append((doc_id, piece, a, b - a, ids[4 * a:4 * b]))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids"]).astype({"doc_id": object})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(
        cut, f"doc_id {kind}, piece int, start long, length long, ids binary")


def best_fit(counts: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Best-fit decreasing on a histogram of lengths: (lengths in a sequence, number of such sequences)."""
    left, filled = counts.copy(), []
    room: dict[int, list[tuple[int, ...]]] = {}
    free = np.zeros(capacity + 1, dtype=bool)
    for size in range(capacity, 0, -1):
        for _ in range(int(left[size])):
            old = size + int(free[size:].argmax())
            fits = bool(free[old])
            bin_ = room[old].pop() if fits else ()
            if not fits:
                old = capacity
            elif not room[old]:
                free[old] = False
            new = old - size
            if new:
                room.setdefault(new, []).append((*bin_, size))
                free[new] = True
            else:
                filled.append((*bin_, size))
    return [(b, 1) for b in filled] + [(b, 1) for bins in room.values() for b in bins]


def promising(counts: np.ndarray, room: int, most: int = 3) -> list[tuple[int, ...]]:
    """A few good ways to fill `room` from the lengths left, least waste first: a piece and the largest that still fit."""
    have = counts[:room + 1] > 0
    sizes = np.flatnonzero(have)
    below = np.maximum.accumulate(np.where(have, np.arange(room + 1), 0))
    second = below[room - sizes]
    second = np.where((second == sizes) & (counts[sizes] < 2), below[np.maximum(second - 1, 0)], second)
    waste = room - sizes - second
    ways, seen = [], set()
    for i in np.lexsort((-sizes, waste)):
        if len(ways) == most:
            break
        if int(waste[i]) in seen:
            continue
        seen.add(int(waste[i]))
        way = [int(sizes[i])] + ([int(second[i])] if second[i] else [])
        rest = int(waste[i])
        while rest:
            more = next((int(s) for s in np.flatnonzero(have[:rest + 1])[::-1] if counts[s] > way.count(int(s))), 0)
            if not more:
                break
            way.append(more)
            rest -= more
        ways.append(tuple(sorted(way, reverse=True)))
    return sorted(ways, key=lambda w: room - sum(w))


def fillings(counts: np.ndarray, room: int) -> Iterator[tuple[int, ...]]:
    """All undominated ways to fill `room` from the lengths left, the promising ones first.

    A way is dominated if a piece that is left over still fits, or if one such piece could stand for
    two of its pieces of the same total: that way uses up what is easier to place elsewhere.
    """
    counts = counts[:room + 1].copy()
    if not counts.any():
        yield ()
        return
    if counts[room]:
        yield (room,)
        return
    first = promising(counts, room)
    yield from first
    # Depth first, larger pieces first. Each level holds its way, the room left, the smallest length passed over, and what may follow.
    sizes, held = np.flatnonzero(counts)[::-1].tolist(), counts.tolist()
    levels = [((), room, room + 1, iter(sizes))]
    while levels:
        way, rest, passed, following = levels[-1]
        size = next(following, None)
        if size is None:
            levels.pop()
            # All lengths that fit were tried as the next piece; the way itself is whole only if none did.
            continue
        # Later pieces are no longer than this one, so no way that begins like this can lose such a pair.
        if any(a + size <= room and held[a + size] and held[a + size] > way.count(a + size) for a in set(way)):
            continue
        longer = [s for s in sizes if size < s <= min(rest, way[-1] if way else rest) and held[s] > way.count(s)]
        now, left = (*way, size), rest - size
        low = min([passed, *longer])
        after = [s for s in sizes if s <= min(left, size) and held[s] > now.count(s)]
        if after:
            levels.append((now, left, low, iter(after)))
        elif left < low and now not in first:
            yield now


def complete_bins(counts: np.ndarray, capacity: int, nodes: int = SEARCH_NODES) -> list[tuple[tuple[int, ...], int]]:
    """Branch and bound over fillings around the longest piece left; see the module's text.

    The search ends at a proven optimum or after `nodes` steps. In the latter case the packing is the best
    one found, which may not be the best there is; it is never worse than best-fit decreasing.
    """
    counts = counts.copy()
    full = int(counts[capacity])
    counts[capacity] = 0
    total = int((counts * np.arange(capacity + 1)).sum())
    least = max(-(-total // capacity), int(counts[capacity // 2 + 1:].sum()))
    best = best_fit(counts, capacity)
    bins = len(best)
    path: list[tuple[tuple[int, ...], int]] = []
    open_ways: list[Iterator[tuple[tuple[int, ...], int]]] = []

    def ways(top: int) -> Iterator[tuple[tuple[int, ...], int]]:
        """Fillings around a piece, each for as many sequences as its pieces allow, later for one alone."""
        left = counts.copy()
        left[top] -= 1
        several = []
        for rest in fillings(left, capacity - top):
            way = (top, *rest)
            most = min((int(left[s]) + (s == top)) // way.count(s) for s in set(way))
            yield way, most
            if most > 1:
                several.append(way)
        yield from ((way, 1) for way in several)

    wasted, used = 0, 0
    while nodes and bins > least:
        nodes -= 1
        spare = (bins - 1) * capacity - total
        longest = np.flatnonzero(counts)
        if len(longest) and wasted <= spare:
            top = int(longest[-1])
            open_ways.append(ways(top))
        else:
            if not len(longest) and used < bins:
                best, bins = list(path), used
            open_ways.append(iter(()))
        while open_ways and (chosen := next(open_ways[-1], None)) is None:
            open_ways.pop()
            if path:
                way, times = path.pop()
                np.add.at(counts, list(way), times)
                wasted -= times * (capacity - sum(way))
                used -= times
        if not open_ways:
            break
        way, times = chosen
        np.subtract.at(counts, list(way), times)
        path.append((way, times))
        wasted += times * (capacity - sum(way))
        used += times
    return [((capacity,), full)] * bool(full) + best


def place(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece."""
    order = np.argsort(lengths, kind="stable")
    counts = np.bincount(lengths, minlength=capacity + 1)
    next_of = np.concatenate([[0], np.cumsum(counts)])[:-1]
    sequence, offset = np.zeros(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64)
    at = 0
    for way, times in complete_bins(counts, capacity):
        start = 0
        for size in way:
            items = order[next_of[size]:next_of[size] + times]
            next_of[size] += times
            sequence[items] = np.arange(at, at + times)
            offset[items] = start
            start += size
        at += times
    return sequence, offset


def pack_pieces(pieces: DataFrame, capacity: int = 2048, shard_pieces: int = SHARD_PIECES) -> DataFrame:
    """Add `sequence_id` and `offset` to rows with a `length` of 1 to `capacity`.

    Rows are dealt evenly to shards of about `shard_pieces`, whatever their
    documents or lengths, and each shard is packed on its own; a shard costs at most
    one partly filled sequence. Rows should be slim: a shard is held in memory. An
    empty table gives an empty result.
    """
    pieces = checkpoint(pieces.drop("sequence_id", "offset"))
    shards = max(1, -(-pieces.count() // shard_pieces))

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        held = list(batches)
        if not held:
            return
        rows = pd.concat(held, ignore_index=True)
        sequence, offset = place(rows["length"].to_numpy(dtype=np.int64), capacity)
        rows["sequence_id"] = sequence + (TaskContext.get().partitionId() << 40)
        rows["offset"] = offset
        yield rows

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return pieces.repartition(shards).mapInPandas(pack, f"{fields}, sequence_id long, offset long")


def pack_tokens(pieces: DataFrame, capacity: int = 2048, shard_pieces: int = SHARD_PIECES) -> DataFrame:
    """Add `sequence_id` and `offset` to the rows of `token_pieces`, which keep their `ids`.

    Only lengths are packed; the tokens are joined to their places afterwards, so no shard holds them in memory.
    A sequence is the ids of its rows by offset.
    """
    pieces = checkpoint(pieces.withColumn("_row", F.monotonically_increasing_id()))
    places = pack_pieces(pieces.select("_row", "length"), capacity, shard_pieces).select("_row", "sequence_id", "offset")
    return pieces.join(places, "_row").drop("_row")


def with_digest(pieces: DataFrame) -> DataFrame:
    """Replace the ids by their CRC-32, which identifies a piece's tokens in a slim row."""
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
