"""Exact operators against brute force on small invented rows, odd ones included."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from visitlens.llm import (licenses, mixing, near_duplicates, packing, quality_rules, ranked_search, repeated_passages,
                           surrogates)
from visitlens.llm.common import word_count
from visitlens.llm.suffix_array import common_prefixes, suffix_array

SCHEMA = "doc_id long, text string, source string, size string"


def texts(seed: int = 1, n: int = 60) -> list[str | None]:
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 6))) for _ in range(400)]
    base = [" ".join(rng.choices(words, k=rng.randint(3, 160))) for _ in range(n)]
    shared = " ".join(rng.choices(words, k=150))
    near = [" ".join("new" if rng.random() < 0.03 else w for w in base[i].split()) for i in range(15)]
    return [*base, *near, *base[:5], base[1][:40] + shared + "x", "ü" + shared, "a" * 900, None, "", " \t\n", "one"]


def table(spark, rows=None):
    """`size` is a column that clashes with names that operators use."""
    rows = texts() if rows is None else rows
    sources = ["s1", "s0", None, "s2"]
    return spark.createDataFrame([(i, t, sources[i % 4], "own") for i, t in enumerate(rows)], SCHEMA).repartition(3)


def test_mix_meets_targets(spark):
    docs = table(spark)
    mixed = mixing.mix_sources(docs, word_count(F.col("text")), lambda s: mixing.cyclic_weights(s, (5.0, 2.0, 1.0)))
    rows = mixed.collect()
    assert len(rows) == docs.count() and max(r["copies"] for r in rows) <= 3
    taken, size, target = defaultdict(int), defaultdict(int), {}
    for r in rows:
        taken[r["source"]] += r["copies"] * r["size"]
        size[r["source"]] += r["size"]
        target[r["source"]] = r["target"]
    assert abs(sum(target.values()) - sum(size.values())) < 1e-6 * sum(size.values())
    for source, words in target.items():
        assert words <= 3 * size[source] + 1e-6
        assert abs(taken[source] - words) <= 10
    again = mixing.mix_sources(docs, word_count(F.col("text")), lambda s: mixing.cyclic_weights(s, (5.0, 2.0, 1.0)))
    assert sorted((r["doc_id"], r["copies"]) for r in again.collect()) == sorted((r["doc_id"], r["copies"]) for r in rows)
    assert mixing.repeat_rows(mixed, ["doc_id", "text"]).count() == sum(r["copies"] for r in rows)


def test_near_duplicates_match_all_pairs(spark):
    rows, plan = texts(), near_duplicates.Plan(shingle_words=4)
    sets = []
    for text in rows:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set())
    least = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and 100 * len(a & b) >= 80 * len(a | b):
                    least[i] = least[j] = min(least[i], least[j])
    found = {r["doc_id"]: r for r in near_duplicates.near_duplicates(table(spark), plan).collect()}
    assert [found[i]["component_id"] for i in range(len(rows))] == least
    assert [found[i]["n_shingles"] for i in range(len(rows))] == [len(s) for s in sets]


def test_crowded_buckets_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "PAIRED_MEMBERS", 1)
    monkeypatch.setattr(near_duplicates, "BLOCK_MEMBERS", 2)
    monkeypatch.setattr(near_duplicates, "LEADERS", 0)
    found = near_duplicates.near_duplicates(table(spark), near_duplicates.Plan(shingle_words=4)).collect()
    monkeypatch.undo()
    whole = near_duplicates.near_duplicates(table(spark), near_duplicates.Plan(shingle_words=4)).collect()
    assert sorted(map(tuple, found)) == sorted(map(tuple, whole))


@pytest.mark.parametrize("shard", [1_000_000, 2_000])
def test_repeats_match_brute_force(spark, monkeypatch, shard):
    rows, length = [t or "" for t in texts()], 200
    if shard < 10_000:
        # Settles common anchors by digests, as for a string that half of all documents hold.
        judge = repeated_passages._judge
        monkeypatch.setattr(repeated_passages, "_judge", lambda *a: judge(*a, shard_bytes=shard))
    seen = Counter(t.encode()[i:i + length] for t in rows for i in range(len(t.encode()) - length + 1))
    found = {r["doc_id"]: r for r in repeated_passages.remove_repeats(table(spark), length).collect()}
    for i, text in enumerate(rows):
        raw = text.encode()
        gone = np.zeros(len(raw), dtype=bool)
        for at in range(len(raw) - length + 1):
            if seen[raw[at:at + length]] > 1:
                gone[at:at + length] = True
        assert bytes(found[i]["kept"]) == bytes(b for b, g in zip(raw, gone) if not g)
        assert found[i]["n_removed"] == gone.sum() and found[i]["n_bytes"] == len(raw)
        assert found[i]["n_spans"] == (np.diff(gone.astype(int), prepend=0) == 1).sum()


def test_suffix_array_of_random_strings():
    rng = random.Random(2)
    for _ in range(300):
        text = [rng.randint(1, rng.choice([1, 2, 3, 9])) for _ in range(rng.randint(1, 60))] + [0]
        order = suffix_array(np.array(text), 11)
        assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
        shared = common_prefixes(np.array(text), order)
        for a, b in zip(order, order[1:]):
            assert text[a:a + shared[b]] == text[b:b + shared[b]]
            assert text[a + shared[b]] != text[b + shared[b]]


def test_packing_is_a_round_trip(spark):
    pytest.importorskip("tokenizers")
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = [*texts(), "a  b \n c <|endoftext|> d"]
    pieces = packing.token_pieces(table(spark, rows), capacity=64).collect()
    by_doc = defaultdict(bytes)
    for r in sorted(pieces, key=lambda r: (r["doc_id"], r["piece"])):
        assert len(by_doc[r["doc_id"]]) == 4 * r["start"] and r["length"] <= 64
        by_doc[r["doc_id"]] += bytes(r["ids"])
    tokenizer = Tokenizer.from_file(path)
    for i, text in enumerate(rows):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert np.frombuffer(by_doc[i], dtype="<u4").tolist() == ids
    packed = packing.pack_pieces(packing.with_digest(packing.token_pieces(table(spark, rows), 64)), 64).collect()
    end = defaultdict(int)
    for r in sorted(packed, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == end[r["sequence_id"]]
        end[r["sequence_id"]] += r["length"]
    assert max(end.values()) <= 64 and len(end) <= -(-sum(end.values()) // 64) + 1


def test_packed_corpus_holds_every_token(spark):
    pytest.importorskip("tokenizers")
    from tokenizers import Tokenizer

    rows = [*texts(n=20), "many tokens " * 3000]
    docs = table(spark, rows).select("doc_id", "text")
    packed = corpus_pipeline.packed(spark, docs.union(docs.where("doc_id < 5")), "").collect()
    sequences, runs = defaultdict(list), []
    for r in sorted(packed, key=lambda r: (r["sequence_id"], r["offset"])):
        assert len(sequences[r["sequence_id"]]) == r["offset"]
        sequences[r["sequence_id"]] += np.frombuffer(r["ids"], dtype="<u4").tolist()
        runs.append((r["doc_id"], r["start"], tuple(sequences[r["sequence_id"]][r["offset"]:])))
    assert max(map(len, sequences.values())) <= 2048
    encode = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).encode
    for i, text in enumerate(rows):
        ids = [t for _, _, run in sorted(r for r in runs if r[0] == i) for t in run]
        whole = encode(text or "", add_special_tokens=False).ids + [0]
        assert ids == whole * (2 if i < 5 else 1)


def test_search_beats_best_fit():
    counts = np.zeros(11, dtype=np.int64)
    counts[[6, 5, 4, 3, 2]] = [1, 1, 1, 1, 1]
    assert sum(n for _, n in packing.complete_bins(counts, 10)) == 2
    rng = np.random.default_rng(1)
    for _ in range(50):
        lengths = rng.integers(1, 41, 60)
        counts = np.bincount(lengths, minlength=41)
        bins = packing.complete_bins(counts, 40, nodes=500)
        assert sum(n for _, n in bins) <= len(packing.best_fit(counts, 40))
        assert Counter(s for way, n in bins for s in way * n) == Counter(lengths.tolist())
        assert all(sum(way) <= 40 for way, _ in bins)


def test_search_matches_full_scoring(spark):
    rows = texts(3, 40)
    counts = {i: Counter(t.encode().lower().split()) for i, t in enumerate(rows) if t and t.split()}
    n, mean = len(counts), sum(c.total() for c in counts.values()) / len(counts)
    df = Counter(w for c in counts.values() for w in c)
    found = defaultdict(list)
    for r in ranked_search.search(table(spark, rows), F.col("doc_id") % 7 == 0, k=5).orderBy("query_id", "rank").collect():
        found[r["query_id"]].append(r["score"])
    for query in (i for i in counts if i % 7 == 0):
        scores = []
        for i, c in counts.items():
            score = sum(m * np.log1p((n - df[w] + 0.5) / (df[w] + 0.5)) * c[w] * 2.2
                        / (c[w] + 1.2 * (0.25 + 0.75 * c.total() / mean)) for w, m in counts[query].items() if w in c)
            if i != query and score > 0:
                scores.append(score)
        assert np.allclose(found[query], sorted(scores, reverse=True)[:5])


# Made-up contact data for the test.
PRIVATE = ["Write to Ann.Lee@mail.example.com or ann.lee@mail.example.com now", "call +1 (201) 555-0100, +1 201 555 0100.",
           "Mrs. Clara Novak met Mr. Novak; Herr Schmidt left", "from 10.1.2.3 card 4111222233334444", "nothing here", None, ""]


def test_surrogates_keep_identity_and_form(spark):
    out = {r["doc_id"]: r["text"] for r in surrogates.replace_personal_data(table(spark, PRIVATE), "key").collect()}
    assert len(out) == len(PRIVATE) and out[4] == "nothing here"
    assert out[5] is None and out[6] == ""
    mails = out[0].split()
    assert mails[2].lower() == mails[4] and "@" in mails[4] and "lee" not in out[0].lower()
    phones = "".join(c for c in out[1] if c.isdigit())
    assert phones[:11] == phones[11:] and "5550100" not in phones and out[1].startswith("call +1 (")
    words = out[2].split()
    assert words[0] == "Mrs." and words[1] in surrogates.GIVEN["female"]
    assert words[2] == words[5].strip(";") and "Novak" not in out[2] and "Schmidt" not in out[2]
    assert "4111222233334444" not in out[3] and "10.1.2.3 " not in out[3]
    other = {r["doc_id"]: r["text"] for r in surrogates.replace_personal_data(table(spark, PRIVATE), "other").collect()}
    assert other[0] != out[0]


def test_forms_of_numbers_and_addresses(spark):
    # Made-up numbers and addresses for the test.
    private = ["212-555-0134", "212.555.0134", "(212) 555 0134", "1-212-555-0134", "030 1234567", "030/1234567", "020 7946 0958", "01 23 45 67 89",
               "3782 822463 10005", "3782-822463-10005", "DE89 3704 0044 0532 0130 00", "DE89370400440532013000", "GB29 NWBK 6016 1331 9268 19",
               "2001:db8:85a3:0:0:8a2e:370:7334", "fe80::1ff:fe23:4567:890a"]
    plain = ["2020-01-02", "01.02.2020", "01/02/2020", "05/2020", "12:30:45", "1,234,567.89", "1 234 567", "3.14159", "0.05 1234", "x[1::2]", "std::a1",
             "10 000 000", "pages 100-200", "2019-2020", "version 1.2.3"]
    rows = [f"see {value} there" for value in private + plain]
    out = {r["doc_id"]: r["text"] for r in surrogates.replace_personal_data(table(spark, rows), "key").collect()}
    for i, value in enumerate(private):
        assert value not in out[i] and out[i].startswith("see ") and out[i].endswith(" there"), (value, out[i])
        if ":" not in value:
            assert [c for c in out[i][4:-6] if not c.isalnum()] == [c for c in value if not c.isalnum()]
            kept = [a for a, b in zip(out[i][4:-6], value) if a == b and a.isdigit()]
            assert len(kept) < len(value) / 2, (value, out[i])
    assert [out[i] for i in range(len(private), len(rows))] == rows[len(private):]


def test_whole_names_are_replaced(spark):
    # Made-up people for the test.
    names = ["Mr McDonald", "Mr McGregor", "Mr Jean-Paul Sartre", "Mr John Adam Smith", "Mrs O'Neill", "Mr. J. R. Ewing", "Herr Ludwig van der Berg", "Ms Smith-Jones"]
    rows = [f"then {name} left" for name in names] + ["then Mr McDonald's dog left"]
    out = {r["doc_id"]: r["text"] for r in surrogates.replace_personal_data(table(spark, rows), "key").collect()}
    for i, name in enumerate(names):
        words = out[i].split()
        assert words[0] == "then" and words[1] == name.split()[0] and words[-1] == "left"
        assert not set(re.findall(r"\w{3,}", name)[1:]) & set(re.findall(r"\w+", out[i])), out[i]
    assert out[0].split()[2] != out[1].split()[2] and out[8] == out[0].replace(" left", "'s dog left")


def test_given_names_stay_distinct(spark):
    # Made-up people for the test: more given names than there are common ones to draw.
    given = [a + b for a in ("Jo", "Pa", "Ri", "Ste", "To") for b in ("han", "vel", "mon", "lin", "ras", "dor")]
    rows = [f"then Mr {name} Novak left" for name in given] + ["then Mr Johan Pavel Novak left", "then Mr Johan van Novak left"]
    out = {r["doc_id"]: r["text"].split() for r in surrogates.replace_personal_data(table(spark, rows), "key").collect()}
    assert len({out[i][2] for i in range(len(given))}) == len(given)
    assert len({out[i][3] for i in range(len(given))}) == 1
    assert out[len(given)][2:5] == [out[given.index("Johan")][2], out[given.index("Pavel")][2], out[0][3]]
    assert out[len(given) + 1][2] == out[0][2] and out[len(given) + 1][3] != out[0][3]


def test_names_are_replaced_wherever_they_stand(spark):
    # Made-up people for the test.
    rows = ["Mr John Novak arrived. John Novak spoke. Later Novak's dog left; NOVAK and his novak did not.", "John Novak has no title here.",
            "Herr Ludwig van der Berg kam. Ludwig Berg ging. Der Berg blieb."]
    out = {r["doc_id"]: r["text"] for r in surrogates.replace_personal_data(table(spark, rows), "key").collect()}
    given, name = out[0].split()[1:3]
    assert out[0] == f"Mr {given} {name} arrived. {given} {name} spoke. Later {name}'s dog left; {name.upper()} and his novak did not."
    assert {given, name}.isdisjoint({"John", "Novak"}) and out[1] == rows[1]
    assert "Berg" not in out[2] and "Ludwig" not in out[2]


def test_long_words_and_plain_paths(spark):
    # Made-up contact data for the test.
    rows = ["Mr A" + "b" * 50_000, "Mr A" + "-Bc" * 20_000, "x@y" + ".a" * 20_000, "a1-" * 30_000, "x" * 300_000 + " 5"]
    plain = ["a state-of-the-art-in-2020 example", "see /docs/2020/getting-started/with-version-2/index for more"]
    out = {r["doc_id"]: r["text"] for r in surrogates.replace_personal_data(table(spark, rows + plain), "key").collect()}
    assert out[0] != rows[0] and out[1] != rows[1] and out[2].endswith(".example.org") and out[4] == rows[4]
    assert [out[5], out[6]] == plain


def test_mail_surrogates_never_run_out(spark, monkeypatch):
    # Made-up addresses for the test: more than there are one-letter mailboxes at first.
    monkeypatch.setattr(surrogates, "_like", lambda text, digest: F.substr(F.translate(digest, "0123456789", "abcdefabcd"), F.lit(1), F.length(text) - 4))
    entities = spark.createDataFrame([("email", f"{i}@x.org") for i in range(200)], "kind string, original string")
    assert surrogates.assign_surrogates(entities, "key").select("surrogate").distinct().count() == 200


def test_near_copies_go_by_row(spark):
    copied, own = (" ".join(f"{word}{i}" for i in range(60)) for word in ("copied", "own"))
    docs = spark.createDataFrame([(1, copied), (2, copied), (2, own), (None, copied)], "doc_id long, text string")
    left = corpus_pipeline.distinct_documents(spark, docs, "").collect()
    assert sorted(map(tuple, left)) == [(1, copied), (2, own)]


def test_texts_move_once_to_lose_their_copies(spark):
    left = corpus_pipeline.distinct_documents(spark, table(spark, ["one text", "one text", "another"]), "")
    plan = left._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(row" in plan and "hashpartitioning(doc_id" not in plan


def test_colliding_surrogates_draw_again(spark, monkeypatch):
    few = lambda kind, original, digest: F.conv(F.substring(digest, 1, 1), 16, 10)
    monkeypatch.setattr(surrogates, "surrogate_of", few)
    entities = spark.createDataFrame([("ip", str(i)) for i in range(3, 11)], "kind string, original string")
    made = surrogates.assign_surrogates(entities, "key").collect()
    assert len({r["surrogate"] for r in made}) == len(made) == 8
    assert not {r["surrogate"] for r in made} & {r["original"] for r in made}


def test_licenses_in_any_spelling(spark):
    loud = "Copyright (c) 2020 Somebody\n\n" + licenses.MIT.upper().replace(",", " ;").replace("LICENSE", "LICENCE")
    rows = [loud, "text\nLicensed under the Apache Licence version 2.0\nmore", "Licensed to nobody.", None, ""]
    found = licenses.find_licenses(table(spark, rows), licenses.known_licenses(spark)).collect()
    assert sorted(map(tuple, found)) == [(0, "MIT", True), (1, "Apache-2.0", False)]


def test_full_licenses_and_other_notices(spark):
    terms = licenses.license_text("Apache-2.0").split("END OF TERMS")[0]
    regents = licenses.license_text("BSD-3-Clause").replace("the copyright holder nor", "the University nor").replace("3. ", "* ")
    header = "\n".join(["# Licensed under the Apache License, Version 2.0 (the \"License\");", "# you may not use this file except in",
                        "# compliance with the License. You may obtain a copy", "# of the License at", "#", "# somewhere"])
    rows = {terms: ("Apache-2.0", True), regents: ("BSD-3-Clause", True), header: ("Apache-2.0", False)}
    for name in ("BSD-2-Clause", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "CC0-1.0"):
        rows[" ".join(licenses.license_text(name).split("\n")[:1]) + "\n" + "\n".join(licenses.license_text(name).split("\n")[1:]).upper()] = (name, True)
    rows |= {"a\nThis project is distributed under the terms of the GNU GPL v3.\nb": ("GPL-3.0", False),
             "a\nSPDX-License-Identifier: BSD-3-Clause": ("BSD-3-Clause", False), "a\nReleased under GPLv2+": ("GPL-2.0-or-later", False),
             "a\nThis article is available under the Creative Commons Attribution-ShareAlike 4.0 licence.": ("CC-BY-SA-4.0", False)}
    found = licenses.find_licenses(table(spark, list(rows)), licenses.known_licenses(spark)).collect()
    assert sorted(map(tuple, found)) == [(i, *expected) for i, expected in enumerate(rows.values())]


def test_copyright_lines_with_and_without_a_year(spark):
    held = ["© 2020 Jane Doe", "Copyright (c) Jane Doe", "Copyright (c) <year> <copyright holders>", "(c) 2020 Jane Doe", "Copyright 2020 Jane Doe",
            "Copyright © Jane Doe. All rights reserved.", "# Copyright Jane Doe", "COPYRIGHT (C) 2020 JANE DOE\nAll rights reserved."]
    rows = [f"{line}\n\n{licenses.license_text(name)}" for line in held for name in ("MIT", "ISC")]
    # Wrapped so that lines begin with "copyright notice" and "COPYRIGHT HOLDERS".
    rows += [licenses.license_text("MIT").replace("\n", " ").replace("copyright", "\ncopyright").replace("COPYRIGHT", "\nCOPYRIGHT"),
             licenses.license_text("ISC").replace("\n", " ").replace("copyright", "\ncopyright")]
    found = licenses.find_licenses(table(spark, rows), licenses.known_licenses(spark)).collect()
    assert sorted(map(tuple, found)) == [(i, ("MIT", "ISC")[i % 2], True) for i in range(len(rows))]
    kept = ["copyright notice and this", "COPYRIGHT HOLDERS BE LIABLE", "copyright license to reproduce", "(c) You must retain"]
    lines = table(spark, kept).select(licenses.canonical_lines(F.col("text"))[0]).collect()
    assert all(r[0] for r in lines)


def test_lines_are_judged_before_documents(spark):
    article = "\n".join(f"Line {i} of a plain story about river number {i} and its {i} boats." for i in range(20))
    rows = ["Home | News | Shop | Help\n" + article, article.replace(" ", "!! "), article + "\n" + article, "too short",
            None, "a b c a b c a b"]
    found = {r["doc_id"]: r for r in quality_rules.clean_documents(table(spark, rows)).collect()}
    assert found[0]["kept"] and found[0]["clean_text"] == article
    assert not found[1]["kept"] and not found[1]["base_failed"]
    assert found[2]["n_dup_lines"] == 20 and found[2]["base_failed"]
    assert found[3]["base_failed"] and found[4]["n_words"] == 0
    assert found[5]["n_repeat_words"] == 8 and found[5]["word_chars"] == 8


def test_shared_lines_are_boilerplate_in_any_language(spark):
    rng = random.Random(8)
    prose = lambda: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(60))
    furniture = " Zum Warenkorb hinzufügen "
    plain = ["The library keeps its catalog in the main hall.", "We bake bread more often in winter than in summer."]
    copied = prose() + "\nonly in copies\n" + prose()
    rows = [prose() + "\n" + furniture + "\n" + "\n".join(plain[i:i + 1]) for i in range(15)] + [copied] * 30
    found = {r["doc_id"]: r for r in quality_rules.clean_documents(table(spark, rows)).collect()}
    for i, text in enumerate(rows):
        assert found[i]["clean_text"] == text.replace(furniture + "\n", "") and found[i]["kept"]


def test_rows_without_an_id_are_linked(spark):
    copied = " ".join(f"w{i}" for i in range(100))
    docs = spark.createDataFrame([(7, copied + " end"), (None, copied), (3, "something else")], "doc_id long, text string")
    found = near_duplicates.near_duplicates(docs).collect()
    assert sorted((r["component_id"], r["doc_id"] or 0, r["kept"]) for r in found) == [(3, 3, True), (7, 0, False), (7, 7, True)]


def test_search_packs_as_few_bins_as_can_be(spark):
    lengths = [50, 49, 47, 37, 31, 25, 25, 21, 14, 1]
    assert sum(n for _, n in packing.complete_bins(np.bincount(lengths, minlength=101), 100)) == 3

    def fewest(left: tuple[int, ...], rooms: tuple[int, ...], capacity: int) -> int:
        if not left:
            return len(rooms)
        size, *rest = left
        tries = [fewest(tuple(rest), (*rooms[:i], room - size, *rooms[i + 1:]), capacity)
                 for i, room in enumerate(rooms) if room >= size and room not in rooms[:i]]
        return min([*tries, fewest(tuple(rest), (*rooms, capacity - size), capacity)])

    rng = np.random.default_rng(6)
    for _ in range(150):
        capacity = int(rng.integers(6, 30))
        lengths = rng.integers(1, capacity // 2 + 2, rng.integers(1, 8))
        found = packing.complete_bins(np.bincount(lengths, minlength=capacity + 1), capacity)
        assert sum(n for _, n in found) == fewest(tuple(lengths.tolist()), (), capacity)


def test_repeated_rows_hide_no_match(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "SHARD_POSTINGS", 40)
    monkeypatch.setattr(ranked_search, "BLOCK", 2)
    rows = [(0, "red fox jumps")] * 12 + [(i, f"red fox number {i}") for i in range(1, 12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(1)
    found = ranked_search.search(docs, F.col("doc_id") == 0, k=10).orderBy("rank").collect()
    assert [r["rank"] for r in found] == list(range(1, 11)) and 0 not in {r["doc_id"] for r in found}


def test_shards_change_no_answer(spark, monkeypatch):
    docs = table(spark, texts(5, 60) * 2)
    ask = lambda: ranked_search.search(docs, F.col("doc_id") % 5 == 0, k=7).orderBy("query_id", "rank").collect()
    whole = ask()
    monkeypatch.setattr(ranked_search, "SHARD_POSTINGS", 50)
    monkeypatch.setattr(ranked_search, "BLOCK", 3)
    monkeypatch.setattr(ranked_search, "TOGETHER", 2)
    assert whole and ask() == whole


def test_stored_index_is_small(spark):
    """A posting takes a few bytes, so the index of a large table stays smaller than its texts."""
    rows = [" ".join(f"w{(i * 7 + j * j) % 900}" for j in range(300)) for i in range(200)]
    shards = ranked_search.index_shards(table(spark, rows).coalesce(1))
    postings = sum(len(set(r.split())) for r in rows)
    assert shards.agg(F.sum(F.length("shard"))).first()[0] < 5 * postings


def test_empty_tables(spark):
    empty = table(spark).limit(0)
    mixed = mixing.mix_sources(empty, word_count(F.col("text")), lambda s: mixing.cyclic_weights(s, (1.0,)))
    for result in (mixed, near_duplicates.near_duplicates(empty), repeated_passages.remove_repeats(empty),
                   packing.pack_pieces(packing.token_pieces(empty).drop("ids")), quality_rules.clean_documents(empty),
                   surrogates.replace_personal_data(empty, "key"), ranked_search.search(empty, F.lit(True)),
                   licenses.find_licenses(empty, licenses.known_licenses(spark))):
        assert result.count() == 0


def test_dominated_fillings_are_not_spelled_out():
    """With every shorter length at hand, only pairs fill a room of 100; its other 190 million partitions are dominated."""
    counts = np.full(101, 200)
    counts[[0, 100]] = 0
    found = list(packing.fillings(counts, 100))
    assert len(found) == 50 and set(found) == {(a, 100 - a) for a in range(50, 100)}
