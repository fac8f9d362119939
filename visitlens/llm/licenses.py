"""Find licences by the digest of their canonical text.

A text and a known licence are the same if they differ only in case, punctuation,
white space, list marks, copyright lines, the holder's name or equivalent spellings. Both
are brought to one canonical form and compared by SHA-256, so matching is a join on equal
digests. The folder `license_texts` holds the full texts, one file for each SPDX identifier,
and `notices.json` the licences' names and the standard headers of source files.
"""

from __future__ import annotations

import json
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TEXTS = Path(__file__).with_name("license_texts")
# Spellings that mean the same in a licence, as lower-case words: what is replaced, and by what. Each is found
# by one word, so that a line break never hides it.
EQUIVALENT = (("licence", "license"), ("licenced", "licensed"), ("sublicence", "sub license"), ("sublicense", "sub license"),
              ("noncommercial", "non commercial"), ("sharealike", "share alike"), ("noderivatives", "no derivatives"),
              ("owner", "holder"), ("http", "https"), ("merchantibility", "merchantability"),
              ("version", ""), ("v", ""), ("v1", "1"), ("v2", "2"), ("v3", "3"), ("v4", "4"))
# Parts that each user of a licence words for himself or that its publisher has changed over time.
VARIABLE = ((r"\bneither the names? of .{1,150}? nor the names of (?:its |their |any |the )?", "neither the name of the holder nor the names of "),
            (r"\bsoftware is provided by .{1,150}? as is\b", "software is provided by the holder as is"),
            (r"\bin no event shall .{1,150}? be liable\b", "in no event shall the holder be liable"),
            (r"\b(?:51 franklin st(?:reet)? (?:fifth floor|suite 500) boston ma 02110 1301|59 temple place(?: suite 330)? boston ma 02111 1307"
             r"|675 mass ave cambridge ma 02139) usa\b ?", ""))
# One of these is in every text that has such a part.
VARIABLE_SIGNS = ("neither the name", "software is provided by", "in no event shall", "boston ma", "cambridge ma")
# The start of a notice that puts a work under a licence, and what may follow the licence's name.
NOTICE = (r"^(?:(?:(?:this|the|all) (?:[\p{L}\p{N}]+ ){1,4}(?:is|are) )?(?:(?:dual )?licensed|released|distributed|published|(?:made )?available)"
          r" under (?:the )?(?:terms (?:and conditions )?of )?(?:the |an? )?|(?:spdx )?license (?:identifier )?)"
          r"(.{1,150}?)(?: license)?(?: https .{1,150})?(?: see (?:the )?license(?: file| txt| md)* for (?:more )?(?:details|information))?$")
# A line that names who holds the copyright: with a sign, a year or a name after the word. Wrapped sentences of
# a licence that begin with "copyright notice", "copyright holders" and the like stay.
COPYRIGHT_LINE = (r"(?m)^[^\p{L}\p{N}\n©(]*+(?:©.*|(?i:\(c\)[ \t]*(?:copyright\b.*|[<\[{]?(?:\d{4}|y{4}|year)\b.*|.{0,80}\b(?:19|20)\d{2}\b.{0,80}$))"
                  r"|(?i:copyright)\b[ \t:]*(?:(?:©|(?i:\(c\))|[<\[{]?(?i:\d{4}|y{4}|year)\b).*"
                  r"|(?!(?:THE|THIS|ANY)\b|(?i:(?:notice|holder|owner|licen[cs]e|law|and|or|act|interest|disclaimer|treaty|statement|permission|protection|right|as|in|on|of|is|to|for|by)s?\b))"
                  r"(?:\p{Lu}.*|.*\b\d{4}\b.*))|(?i:all rights reserved)\b(?:.*\b\d{4}\b.*|[^\p{L}\p{N}\n]*))$")


def license_text(name: str) -> str:
    """The full text of a licence by its SPDX identifier."""
    return (TEXTS / f"{name}.txt").read_text(encoding="utf-8")


MIT = license_text("MIT")


def known_texts() -> list[tuple[str, str]]:
    """SPDX identifier and text of each known licence and notice.

    A full text is known with and without what follows its terms (how to apply them), a short
    one also with its name as a heading.
    """
    notices = json.loads((TEXTS / "notices.json").read_text(encoding="utf-8"))
    known = [tuple(header) for header in notices["headers"]]
    for license, names in notices["names"].items():
        known += [(license, f"Licensed under the {name}") for name in names]
    for file in sorted(TEXTS.glob("*.txt")):
        text, end = license_text(file.stem), "END OF TERMS AND CONDITIONS"
        terms = text.split(end)[0]
        known += [(file.stem, t) for t in {text, terms, terms + end if end in text else text}]
        if len(text) < 3000:
            headings = [h for name in notices["names"][file.stem] for h in (f"{name} License", f"The {name} License", name)]
            known += [(file.stem, f"{heading}\n{text}") for heading in [*headings, f"The {file.stem} License ({file.stem})"]]
    return known


def canonical_lines(text: Column) -> Column:
    """Each line as lower-case words in one spelling, without list marks; copyright lines are empty."""
    text = F.regexp_replace(text, COPYRIGHT_LINE, "")
    text = F.regexp_replace(text, r"(?im)^[^\p{L}\p{N}\n]*+(?:\d{1,2}|\p{L}|[ivx]{2,4})(?:\.\d{1,2})?[.)](?=\s)", "")
    text = F.regexp_replace(text, r"\+(?<=\d\+)", " or later")
    words = F.concat(F.lit(" "), F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}\n]+", " "), F.lit(" "))
    words = F.replace(words, F.lit("\n"), F.lit(" \n "))
    for found, same in EQUIVALENT:
        words = F.replace(words, F.lit(f" {found} "), F.lit(f" {same} " if same else " "))
    return F.transform(F.split(words, "\n", -1), lambda line: F.trim(line))


def canonical(lines: Column) -> Column:
    """The words of all lines as one string."""
    return F.array_join(F.filter(lines, lambda line: line != ""), " ")


def digest_of(words: Column) -> Column:
    """SHA-256 of canonical words, with one wording for variable parts and notices."""
    variable = words.contains(" under ") | words.startswith("license ") | words.startswith("spdx ")
    for sign in VARIABLE_SIGNS:
        variable = variable | words.contains(sign)
    same = words
    for found, wording in VARIABLE:
        same = F.regexp_replace(same, found, wording)
    digest = F.sha2(F.when(variable, F.regexp_replace(same, NOTICE, "licensed under $1")).otherwise(words), 256)
    return F.coalesce(digest, F.lit(""))  # Never NULL, so that a join does not work it out twice to test that.


def known_licenses(spark: SparkSession, texts: list[tuple[str, str]] | None = None) -> DataFrame:
    """license and digest of each known text."""
    table = spark.createDataFrame(known_texts() if texts is None else list(texts), "license string, text string")
    words = table.select("license", canonical(canonical_lines(F.col("text"))).alias("words"))
    return words.select("license", digest_of(F.col("words")).alias("digest")).distinct()


def find_licenses(docs: DataFrame, known: DataFrame) -> DataFrame:
    """doc_id, license and `whole_text` for each licence text that a document is or holds as a line or paragraph.

    Every whole text, every paragraph and every line of it is looked up. A document with several
    licences has a row for each; one without, or with a NULL text, has none. In a text that is a
    licence as a whole, the sample notices count as part of it. `known` is a list that people
    keep, a few thousand rows at most, and so is sent to every executor.
    """
    lines = docs.where("text is not null").select("doc_id", canonical_lines(F.col("text")).alias("lines"))
    paragraphs = F.transform(F.filter(F.split(F.array_join("lines", "\n"), "\n\n+"), lambda part: part.contains("\n")),
                             lambda part: F.trim(F.replace(part, F.lit("\n"), F.lit(" "))))
    each = F.concat(F.array(canonical(F.col("lines"))), paragraphs, F.filter("lines", lambda line: line != ""))
    parts = (lines.select("doc_id", F.transform(each, lambda part, i: F.struct(
                 (i == 0).alias("whole"), digest_of(part).alias("digest"))).alias("parts"))
             .select("doc_id", F.col("parts")[0]["digest"].alias("text_digest"), F.inline_outer("parts")))
    found = (parts.join(F.broadcast(known), "digest").groupBy("doc_id", "text_digest")
             .agg(F.collect_set(F.struct("license", "whole")).alias("found"), F.max("whole").alias("is_license")))
    return (found.select("doc_id", "is_license", F.inline("found")).where("whole or not is_license")
            .groupBy("doc_id", "license").agg(F.max("whole").alias("whole_text")))
