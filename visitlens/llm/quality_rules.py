"""Line-first cleaning: judge lines by rules, remove the bad ones, then judge what is left.

A document is rejected as a whole only if base rules fail (too short, or mostly
repeated phrases) or if removing its bad lines costs it too much of its text. So
a good article with a menu above it keeps its article.

Boilerplate is learned from the corpus, in whatever language: a short line that many
otherwise different documents share. Copies and near copies of one document do not make its
lines common: the different texts that hold a line must also differ in their longest line.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlens.llm.common import word_count

WORD_BYTES = re.compile(r"[^\x20\x09-\x0D]+")
SYMBOLS = re.compile(r"[#*$%&|<>]")
MARKS = re.compile(r"[^\w\s]|_")
SEPARATORS = ("|", "»", "›", ">", "·", "•")
# What ends a sentence or a shout, in several scripts.
SHOUTS = ("!", "¡", "！", "?!", "՜")


@dataclass(frozen=True)
class LineRules:
    """Limits for a line and for a document; shares are between 0 and 1.

    max_symbol_words, max_shouted_words: words that hold a symbol, or that end in an
    exclamation mark, as a share of the line's words. max_marks: characters that are neither
    letters, marks, digits nor white space, as a share of the line. max_separators: stand-alone
    separators as a share of its words (navigation). max_doubled_words: words that
    repeat the word before them. min_boilerplate_chars, max_boilerplate_words: the
    shortest line that can be page furniture, as any text may have the like of "Yes.", and the longest; it is if at least min_sharing different documents, and that share of all, have it,
    and min_different of the texts with it have a longest line of their own.
    min_kept_words: words that must be left after cleaning, as a share of the document's words.
    """

    min_words: int = 50
    max_repeat_share: float = 0.5
    max_symbol_words: float = 0.2
    max_shouted_words: float = 0.3
    max_separators: float = 0.15
    max_doubled_words: float = 0.25
    max_marks: float = 0.4
    min_boilerplate_chars: int = 8
    max_boilerplate_words: int = 25
    min_sharing: int = 10
    min_sharing_share: float = 0.001
    min_different: float = 0.8
    min_kept_words: float = 0.7


def line_key(line: str) -> int:
    """What Spark's xxhash64 gives for the line without blanks at its ends."""
    return xxhash.xxh64_intdigest(line.strip(" ").encode("utf-8", "replace"), seed=42)


def shared_lines(docs: DataFrame, rules: LineRules) -> frozenset[int]:
    """Keys of lines that many different documents share.

    Each of them lies in at least `min_sharing_share` of all documents, so their number is bounded by
    the lines of a document and not by the size of the corpus.
    """
    lines = F.filter(F.split(F.col("text"), "\n"), lambda line: F.trim(line) != "")
    longest = F.array_max(F.transform(lines, lambda line: F.struct(F.length(line), F.xxhash64(line).alias("key"))))["key"]
    short = F.filter(lines, lambda line: (F.length(F.trim(line)) >= rules.min_boilerplate_chars)
                     & (word_count(line) <= rules.max_boilerplate_words))
    rows = docs.where("text is not null").select(F.xxhash64("text").alias("text"), longest.alias("longest"), F.explode(F.array_distinct(
        F.transform(short, lambda line: F.xxhash64(F.trim(line))))).alias("line"))
    least = max(rules.min_sharing, rules.min_sharing_share * docs.count())
    # Repeats within a task are dropped before they move, and a line on every page is counted in all tasks.
    common = (rows.distinct().groupBy("line", "longest").count().groupBy("line")
              .agg(F.count("*").alias("different"), F.sum("count").alias("texts"))
              .where((F.col("different") >= least) & (F.col("different") >= rules.min_different * F.col("texts"))))
    return frozenset(r["line"] % 2**64 for r in common.select("line").collect())


def line_fault(words: list[str], line: str, rules: LineRules, shared: frozenset[int] = frozenset()) -> str | None:
    """The first rule that a line breaks, or None. Lines without words break none."""
    n = len(words)
    if not n:
        return None
    if sum(w in SEPARATORS for w in words) > rules.max_separators * n:
        return "navigation"
    if SYMBOLS.search(line) and sum(bool(SYMBOLS.search(w)) for w in words) > rules.max_symbol_words * n:
        return "symbols"
    if sum(w.endswith(SHOUTS) for w in words) > max(1, rules.max_shouted_words * n):
        return "punctuation"
    if len(MARKS.findall(line)) > rules.max_marks * len(line):
        return "punctuation"
    if n >= 4 and sum(a == b for a, b in zip(words, words[1:])) > rules.max_doubled_words * n:
        return "doubled words"
    if n <= rules.max_boilerplate_words and shared and line_key(line) in shared:
        return "boilerplate"
    return None


def repeated_words(words: list[str]) -> int:
    """Words that lie in a three-word window found at least twice, the first included."""
    windows = list(zip(words, words[1:], words[2:]))
    seen = Counter(windows)
    if len(seen) == len(windows):
        return 0
    covered, end = 0, 0
    for i, window in enumerate(windows):
        if seen[window] > 1:
            covered += i + 3 - max(i, end)
            end = i + 3
    return covered


def clean_text(text: str | None, rules: LineRules = LineRules(), shared: frozenset[int] = frozenset()) -> dict:
    """Measures, cleaned text and verdict of one document."""
    text = text or ""
    lines = text.split("\n")
    by_line = [WORD_BYTES.findall(line) for line in lines]
    words = [w for line in by_line for w in line]
    seen: set[str] = set()
    repeats, kept_lines, kept_words = 0, [], 0
    for line, own in zip(lines, by_line):
        again = bool(own) and line in seen
        repeats += again
        if own:
            seen.add(line)
        if not again and line_fault(own, line, rules, shared) is None:
            kept_lines.append(line)
            kept_words += len(own)
    n, n_repeat = len(words), repeated_words(words)
    failed = n < rules.min_words or n_repeat > rules.max_repeat_share * n
    return {
        "n_words": n, "word_chars": sum(map(len, words)), "n_symbols": len(SYMBOLS.findall(text)),
        "n_dup_lines": repeats, "n_repeat_words": n_repeat, "base_failed": failed,
        "kept": not failed and kept_words >= rules.min_kept_words * n, "clean_text": "\n".join(kept_lines),
    }


MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "base_failed boolean, kept boolean, clean_text string")


def clean_documents(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """One row for each row of `docs`: doc_id, measures, `kept` and the text without bad lines.

    Words are runs of anything but ASCII white space, lines end at `\\n`. NULL and empty
    texts have no words and so fail the base rules. Repeated rows are judged alike.
    """
    shared = shared_lines(docs, rules)

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = pd.DataFrame([clean_text(t, rules, shared) for t in batch["text"]],
                                 columns=[part.split()[0] for part in MEASURES.split(", ")])
            found.insert(0, "doc_id", batch["doc_id"].to_numpy())
            yield found

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(judge, f"doc_id {kind}, {MEASURES}")
