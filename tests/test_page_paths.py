"""Frequent page paths against plain enumeration."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.conftest import scale_dir
from visitlens.plans.page_paths import frequent_page_paths_of, page_lists
from visitlens.sources.tables import SESSION_SCHEMA, read_sessions


def visit(visitor, number, pages, bought=None):
    """A session row, made up for the test: pages are (hitNumber, path, type)."""
    hits = [{"hitNumber": n, "type": kind, "page": {"pagePath": path}} for n, path, kind in pages]
    row = {"fullVisitorId": visitor, "visitId": number, "totals": {"transactions": bought}, "hits": hits}
    return tuple(row.get(f.name) for f in SESSION_SCHEMA)


def plain(path, kind="PAGE"):
    return [(i, page, kind) for i, page in enumerate(path)]


def enumerated(lists, least):
    """Every path of two or more pages that enough of the (pages, bought) lists show."""
    visits, buying = Counter(), Counter()
    for pages, bought in lists:
        shown = {p for n in range(2, len(pages) + 1) for p in combinations(pages, n)}
        visits.update(shown)
        buying.update(shown if bought else ())
    return {p: (n, buying[p]) for p, n in visits.items() if n >= least}


def found(table, share):
    return {tuple(r["pages"]): (r["visits"], r["buying_visits"]) for r in frequent_page_paths_of(table, share).collect()}


@pytest.mark.parametrize("share", ["0.07", "0.3", "0.000001"])
def test_equals_enumeration(spark, share):
    paths = ["abcd", "abdc", "acbd", "aba", "abab", "bcd", "dcba", "a", "b", "abcdab"] * 10
    rows = [visit(f"v{i}", i, plain(p), 1 if i % 3 == 0 else None) for i, p in enumerate(paths)]
    rows += [visit("none", 1, []), visit("other", 1, plain("abc", "EVENT"))]
    table = spark.createDataFrame(rows, SESSION_SCHEMA)
    expected = enumerated([(p, i % 3 == 0) for i, p in enumerate(paths)], float(share) * 100 - 1e-9)
    assert found(table, share) == expected
    assert found(table.union(table), share) == expected


def test_pages_of_a_visit(spark):
    rows = [visit("v", 1, [(2, "b", "PAGE"), (1, "a", "PAGE"), (1, "a", "PAGE"), (3, "b", "PAGE"), (4, None, "PAGE")]),
            visit("v", 1, [(None, "z", "PAGE"), (4, "a", "PAGE"), (3, "x", "EVENT")], 1), visit("w", 1, [], 0)]
    table = spark.createDataFrame(rows, SESSION_SCHEMA).union(spark.createDataFrame([("n", 1) + (None,) * 9], SESSION_SCHEMA))
    assert {r[0]: (r["pages"], r["bought"]) for r in page_lists(table).collect()} == {"v": (["z", "a", "b", "a"], True), "w": ([], False), "n": ([], False)}
    assert found(table, "1")[("z", "a", "b", "a")] == (1, 1)
    assert found(table.limit(0), "0.01") == {}


def test_every_stored_path_holds(spark):
    """On the odd tables each path has the support that a look at every visit gives, and no pair is missing."""
    table = read_sessions(spark, scale_dir("odd"))
    lists = [(r["pages"], r["bought"]) for r in page_lists(table).where(F.size("pages") > 0).collect()]
    result = found(table, "0.01")
    pairs = {p: n for p, n in enumerated_pairs(lists).items() if n * 100 >= len(lists)}
    assert {p: n for p, (n, _) in result.items() if len(p) == 2} == pairs
    for path, (visits, buying) in result.items():
        shown = [bought for pages, bought in lists if shows(pages, path)]
        assert (visits, buying) == (len(shown), sum(shown)) and visits * 100 >= len(lists)


def enumerated_pairs(lists):
    return Counter(pair for pages, _ in lists for pair in set(combinations(pages, 2)))


def shows(pages, path):
    rest = iter(pages)
    return all(page in rest for page in path)
