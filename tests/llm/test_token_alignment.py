"""Token links of two tokenizers against a plain alignment, and the hash that counts them."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest

from visitlens.llm import packing, pair_index, token_alignment

TEXTS = ["The cat sat.", "The cat sat on 中文 mats", None, "", "  two  spaces\n\tand tabs ", "▁ is not a space", "<|endoftext|> </s> <0x0A>", "naïve Ünïcode 🙂!",
         "x" * 20_000, "The cat " * 3_000, "\x00  odd　ends", "The cat sat."]


def expected(texts: list[str | None]) -> list[tuple]:
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    folder, byte = os.environ["TOKENIZER_DIR"], packing.byte_alphabet()
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    docs, counts, best = [], Counter(), defaultdict(int)
    for text in texts:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        spelled = [[bytes(byte[c] for c in first.id_to_token(i)) for i in a],
                   [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in b]]
        if not text or {b"".join(s) for s in spelled} != {(" " + text).encode()}:
            docs.append(([], [], [], []))
            continue
        ends = [np.cumsum([len(t) for t in s]).tolist() for s in spelled]
        groups, links, i, j = [], [], 0, 0
        for end in sorted(set(ends[0]) & set(ends[1])):
            k, m = ends[0].index(end) + 1, ends[1].index(end) + 1
            groups.append(",".join(map(str, a[i:k])) + "|" + ",".join(map(str, b[j:m])))
            links.append((a[k - 1], b[m - 1]))
            i, j = k, m
        counts.update(links)
        docs.append((a, b, groups, links))
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    return [(i, len(a), len(b), len(groups), len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links),
             hashlib.sha256(";".join(groups).encode()).hexdigest() if a else "") for i, (a, b, groups, links) in enumerate(docs)]


@pytest.mark.parametrize("bucket, table", [(200_000, 8_000_000), (8, 16)])
def test_alignment_matches_a_plain_one(spark, monkeypatch, bucket, table):
    monkeypatch.setattr(token_alignment, "BUCKET_PAIRS", bucket)
    monkeypatch.setattr(token_alignment, "TABLE_PAIRS", table)
    monkeypatch.setattr(token_alignment, "FAN_IN", 2)
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(TEXTS)], "doc_id long, text string, row string").repartition(5)
    assert sorted(map(tuple, token_alignment.align_documents(docs).collect())) == expected(TEXTS)


def test_no_tokens_at_all(spark):
    for rows in ([], [(1, None), (1, None)]):
        found = token_alignment.align_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
        assert list(map(tuple, found)) == [(1, 0, 0, 0, 0, 0, 0, "")] * len(rows)


def test_every_key_has_its_own_slot():
    keys = np.unique(np.random.default_rng(1).integers(0, 2**40, 50_000))
    total = 4
    parts = [pair_index.build(keys[pair_index.buckets(keys, total) == i]) for i in range(total)]
    index = pair_index.PairIndex(parts)
    assert sorted(index.slots(keys).tolist()) == list(range(len(keys)))
    assert (index.keys[index.slots(keys)] == keys).all()
    half = pair_index.PairIndex(parts[1:3], 1, total)
    inside = np.isin(pair_index.buckets(keys, total), (1, 2))
    assert ((half.slots(keys) >= 0) == inside).all()
    with pytest.raises(KeyError):
        index.slots(keys + 2**41)
