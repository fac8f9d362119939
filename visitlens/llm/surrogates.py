"""Replace personal data by surrogates that keep their kind, format, gender and script.

A surrogate comes from a keyed digest of what it stands for, so nobody without the key can
tell the original, while every mention of one person or account gets the same surrogate in
all documents. Surrogates are checked against each other and against the originals of the
corpus; where two meet, one moves on to its next digest. Two people never become one.

All steps are DataFrame operations. Only texts that hold personal data are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitlens.session import checkpoint

# Titles before a name, by gender.
TITLES = {"male": ("Mr", "Herr", "Señor", "Monsieur", "Господин"),
          "female": ("Mrs", "Ms", "Miss", "Frau", "Señora", "Madame", "Госпожа")}
GIVEN = {"male": ("Adam", "Bruno", "Carl", "David", "Emil", "Felix", "Hugo", "Ivan", "Jonas", "Leon", "Martin", "Oscar"),
         "female": ("Alma", "Bianca", "Clara", "Diana", "Emma", "Flora", "Hanna", "Irina", "Julia", "Lena", "Maria", "Olga")}
GIVEN_CYRILLIC = {"male": ("Адам", "Борис", "Виктор", "Глеб", "Денис", "Иван"), "female": ("Анна", "Вера", "Дарья", "Елена", "Ирина", "Ольга")}
# Syllables of made-up surnames, one for each hexadecimal digit.
SYLLABLES = ("ba", "de", "fi", "go", "ku", "la", "me", "ni", "po", "ru", "sa", "te", "vi", "wo", "zu", "ha")
SYLLABLES_CYRILLIC = ("ба", "де", "фи", "го", "ку", "ла", "ме", "ни", "по", "ру", "са", "те", "ви", "во", "зу", "ха")

# A word of a name, with inner capitals, apostrophes and hyphens but no possessive 's; an initial; words between names.
# Repeated groups are possessive throughout: others recurse once for each repetition, which a long text can drive too deep.
NAME_WORD = r"(?:\p{Ll}{1,2}['’])?\p{Lu}(?:[\p{L}\p{M}]|['’-](?!s\b)(?=\p{L}))++(?!\p{L})"
INITIAL = r"\p{Lu}(?:\.-?(?= ?\p{Lu})|(?= \p{Lu}))"
SURNAME = r"((?:(?<= )\p{Ll}+ )*(?<= )\S+)$"
PARTICLE = r"(?:van|von|vom|zu|zum|zur|de|der|den|del|della|di|da|dos|du|la|le|el|al|bin|ibn|ter|ten|y|e)"

# The kinds in the order in which they are tried at each place.
PATTERNS = {
    "email": r"(?<![^\s\"'()<>,;:=])[^\s\"'()<>,;:=@]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)++",
    "ip": r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?!\d|\.\d)",
    "ip6": r"(?<![\w:.])(?:(?:[\da-fA-F]{1,4}:){7}[\da-fA-F]{1,4}|(?=[\da-fA-F:]*::)(?=[a-fA-F:]*\d)[\da-fA-F]{3,4}:(?:[\da-fA-F]{0,4}:){1,6}[\da-fA-F]{0,4})(?![\w:])",
    "iban": r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z\d]{4})(?: ?(?=[A-Z ]{0,8}\d)[A-Z\d]{4}){1,6}(?: ?(?=[A-Z]{0,2}\d)[A-Z\d]{1,3})?(?!\w)",
    # International; North American; then national forms with a leading zero, told from dates by the length of their groups.
    "phone": r"\+\d{1,3}[ .-]?\(?\d{1,4}\)?(?:[ .-]?\d{2,4}){2,4}(?!\d)|(?<!\d)\(\d{3}\) ?\d{3}[ .-]\d{4}(?!\d)"
             r"|(?<!\d)(?<!\d[.,/-])(?:(?:1[ .-])?[2-9]\d\d(?:-\d{3}-|\.\d{3}\.| \d{3} )\d{4}"
             r"|\(?0\d{1,4}\)?[ /-]{1,3}\d{5,8}|\(?0\d{2,4}\)?[ /-]{1,3}\d{3,4}(?:[ -]\d{2,5}){1,3}|0\d(?:[ .-]\d\d){4})(?!\d|[.,/-]\d)",
    "number": r"(?<!\d)(?:(?:\d{4}[ -]){3}\d{4}|3[47]\d\d[ -]\d{6}[ -]\d{5}|\d{13,19}|\d{3}-\d{2}-\d{4})(?!\d)",
    # Letters and digits touch at least three times, as in keys; in slugs and paths they mostly keep apart.
    "secret": r"(?<![\w+/-])(?=(?>[\w+/-]*?[A-Za-z]\d)(?>[\w+/-]*?\d[A-Za-z])[\w+/-]*?[A-Za-z]\d"
              r"|(?>[\w+/-]*?\d[A-Za-z])(?>[\w+/-]*?[A-Za-z]\d)[\w+/-]*?\d[A-Za-z])[\w+/-]{20,}+",
    "name": r"\b(?:" + "|".join(t for ts in TITLES.values() for t in ts) + r")\b\.? "
            + f"(?:(?:{INITIAL}|{NAME_WORD}|{PARTICLE}(?= (?:{PARTICLE} )*\\p{{Lu}})) ?){{0,7}}(?<= ){NAME_WORD}",
}
ANY = "|".join(f"(?:{p})" for p in PATTERNS.values())


def may_hold(text: Column) -> Column:
    """A quick first look: every kind has a digit, an @ or a title in it."""
    signs = text.rlike("[0-9@]")
    for title in (t for ts in TITLES.values() for t in ts):
        signs = signs | text.contains(title + " ") | text.contains(title + ". ")
    return signs


def kind_of(mention: Column) -> Column:
    """The kind of a found mention; a secret has no other kind's form."""
    kind = F.lit("secret")
    for name in ("name", "number", "phone", "iban", "ip6", "ip", "email"):
        kind = F.when(mention.rlike(f"^(?:{PATTERNS[name]})$"), name).otherwise(kind)
    return kind


def identity(kind: Column, mention: Column) -> Column:
    """What all mentions of one thing have in common: digits, a lower-case address, a surname."""
    return (F.when(kind.isin("phone", "number"), F.regexp_replace(mention, r"\D", ""))
            .when(kind == "iban", F.replace(mention, F.lit(" "), F.lit("")))
            .when(kind == "ip6", F.regexp_replace(F.lower(mention), r"\b0+(?=[\da-f])", ""))
            .when(kind == "email", F.lower(mention))
            .when(kind == "name", F.lower(F.regexp_extract(mention, SURNAME, 1))).otherwise(mention))


def entities_of(kind: Column, mention: Column) -> Column:
    """(kind, original) of all that a mention names: one thing, or a surname and then each given name."""
    gender = F.when(F.substring_index(mention, " ", 1).rlike("^(" + "|".join(TITLES["female"]) + r")\.?$"), "given female").otherwise("given male")
    given = F.filter(F.split(F.regexp_replace(F.regexp_replace(mention, SURNAME, ""), r"^\S+ ", ""), " "), lambda word: word != "")
    return F.concat(F.array(F.struct(kind.alias("kind"), identity(kind, mention).alias("original"))), F.when(
        kind == "name", F.transform(given, lambda word: F.struct(gender.alias("kind"), F.lower(word).alias("original")))).otherwise(F.array()))


def _pick(options: tuple[str, ...], digit: Column) -> Column:
    return F.element_at(F.array(*[F.lit(o) for o in options]), (F.conv(digit, 16, 10).cast("int") % len(options) + 1))


def _cyrillic(text: Column) -> Column:
    return text.rlike(r"\p{IsCyrillic}")


def _like(text: Column, digest: Column) -> Column:
    """Letters for letters and digits for digits, with case and all other characters as they are."""
    digits, letters = F.translate(digest, "abcdef", "135792"), F.translate(digest, "0123456789", "abcdefbdfa")

    def one(char: Column, i: Column) -> Column:
        at = i % 64 + 1
        return (F.when(char.rlike(r"\d"), F.substr(digits, at, F.lit(1)))
                .when(char.rlike(r"\p{Lu}"), F.upper(F.substr(letters, at, F.lit(1))))
                .when(char.rlike(r"\p{L}"), F.substr(letters, at, F.lit(1))).otherwise(char))

    return F.array_join(F.transform(F.split(text, ""), one), "")


def surrogate_of(kind: Column, original: Column, digest: Column) -> Column:
    """The stand-in for an identity. Numbers keep their first digit, which names a country or card network.

    `digest` ends with the number of earlier draws. A given name is a common one at first, then made up.
    Made-up names and mail domains grow by one part with each draw, so there are always enough of them.
    """
    draws = F.substring(digest, 65, 9).cast("int")
    octets = [(F.conv(F.substring(digest, 1 + 4 * i, 4), 16, 10).cast("int") % 254 + 1).cast("string") for i in range(4)]

    def surname(syllables: tuple[str, ...]) -> Column:
        return F.array_join(F.transform(F.sequence(F.lit(1), 6 + draws), lambda i: _pick(syllables, F.substr(digest, i, F.lit(1)))), "")

    def given(gender: str, ending: str, ending_cyrillic: str) -> Column:
        common = F.when(_cyrillic(original), _pick(GIVEN_CYRILLIC[gender], F.substring(digest, 1, 4))).otherwise(
            _pick(GIVEN[gender], F.substring(digest, 1, 4)))
        made_up = F.when(_cyrillic(original), F.concat(surname(SYLLABLES_CYRILLIC), F.lit(ending_cyrillic))).otherwise(
            F.concat(surname(SYLLABLES), F.lit(ending)))
        return F.when(F.substring(digest, 65, 9) == "0", F.lower(common)).otherwise(made_up)

    return (F.when(kind == "given female", given("female", "na", "на")).when(kind == "given male", given("male", "n", "н"))
            .when(kind.isin("phone", "number"), F.concat(F.substring(original, 1, 1),
                                                     _like(F.substr(original, F.lit(2)), digest)))
            .when(kind == "email", F.concat(_like(F.substring_index(original, "@", 1), digest), F.lit("@"),
                                            _like(F.repeat(F.lit("x"), 6 + draws), F.reverse(digest)), F.lit(".example.org")))
            .when(kind == "ip", F.concat_ws(".", *octets))
            .when(kind == "ip6", F.concat_ws(":", F.lit("2001"), F.lit("db8"), *[F.substring(digest, 1 + 4 * i, 4) for i in range(6)]))
            .when(kind == "iban", F.concat(F.substring(original, 1, 2), F.upper(_like(F.substr(original, F.lit(3)), digest))))
            .when(kind == "name", F.when(_cyrillic(original), surname(SYLLABLES_CYRILLIC)).otherwise(surname(SYLLABLES)))
            .otherwise(_like(original, digest)))


def render(kind: Column, mention: Column, surrogate: Column, given: Column) -> Column:
    """Put a surrogate into the form of one mention: its separators, title and case, with the surrogates of given names."""
    def digit(char: Column, i: Column) -> Column:
        before = F.length(F.regexp_replace(F.substr(mention, F.lit(1), i), r"\D", ""))
        return F.when(char.rlike(r"\d"), F.substr(surrogate, before + 1, F.lit(1))).otherwise(char)

    def sign(char: Column, i: Column) -> Column:
        before = F.length(F.replace(F.substr(mention, F.lit(1), i), F.lit(" "), F.lit("")))
        return F.when(char == " ", char).otherwise(F.substr(surrogate, before + 1, F.lit(1)))

    title = F.substring_index(mention, " ", 1)
    return (F.when(kind.isin("phone", "number"), F.array_join(F.transform(F.split(mention, ""), digit), ""))
            .when(kind == "iban", F.array_join(F.transform(F.split(mention, ""), sign), ""))
            .when(kind == "name", F.concat_ws(" ", title, F.transform(given, lambda name: F.initcap(name)), F.initcap(surrogate)))
            .when((kind == "email") & (mention == F.upper(mention)), F.upper(surrogate)).otherwise(surrogate))


def with_known_names(text: Column, names: Column) -> Column:
    """`text` with each capitalised word that is a key of `names` replaced, in capitals if it was."""
    def known(word: Column) -> Column:
        new = F.try_element_at(names, F.lower(word))
        return F.coalesce(F.when(word == F.upper(word), F.upper(new)).otherwise(F.initcap(new)), word)

    words = F.regexp_extract_all(text, F.lit(NAME_WORD), F.lit(0))
    return F.array_join(F.transform(F.split(text, NAME_WORD, -1), lambda gap, i: F.concat(
        gap, F.coalesce(known(F.get(words, i)), F.lit("")))), "")


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """kind, original and surrogate, one to one, for distinct (kind, original).

    A surrogate that is also an original, or that two originals draw, is kept by at most one;
    the others draw again. A row that is settled stays settled, so reruns agree.
    """
    originals = entities.select("kind", F.col("original").alias("surrogate"))
    settled, waiting, attempt = None, entities, 0
    while True:
        digest = F.concat(F.sha2(F.concat_ws("|", F.lit(key), "kind", "original", F.lit(attempt)), 256), F.lit(str(attempt)))
        drawn = waiting.withColumn("surrogate", surrogate_of(F.col("kind"), F.col("original"), digest))
        taken = originals if settled is None else originals.union(settled.select("kind", "surrogate"))
        won = (drawn.join(taken, ["kind", "surrogate"], "left_anti")
               .groupBy("kind", "surrogate").agg(F.min("original").alias("original"))
               .select("kind", "original", "surrogate"))
        settled = checkpoint(won if settled is None else settled.union(won))
        waiting = checkpoint(entities.join(settled, ["kind", "original"], "left_anti"))
        if waiting.isEmpty():
            return settled
        attempt += 1


def replace_personal_data(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """The same rows and columns, with personal data in `text` replaced.

    Found are mail addresses, secrets, IP addresses, phone, card, bank account and social
    security numbers, and names after a title. The words of such a name are replaced wherever else
    they stand in the same text with a capital. NULL and empty texts, and texts without any of these, stay as
    they are. Equal texts are worked on once. All rows are returned, repeated ones too.
    """
    body = F.col(f"`{text}`")
    holds = F.coalesce(may_hold(body) & body.rlike(ANY), F.lit(False))
    found = docs.where(holds).select(F.md5(body).alias("text_key"), F.regexp_extract_all(body, F.lit(ANY), F.lit(0)).alias("m"))
    per_text = found.groupBy("text_key").agg(F.first("m").alias("m"))
    mentions = checkpoint(per_text.select("text_key", F.posexplode("m").alias("place", "mention"))
                          .withColumn("mention_kind", kind_of(F.col("mention")))
                          .select("*", F.posexplode(entities_of(F.col("mention_kind"), F.col("mention"))).alias("part", "entity"))
                          .select("text_key", "place", "mention", "mention_kind", "part", "entity.*"))
    surrogates = assign_surrogates(mentions.select("kind", "original").distinct(), key)
    whole = (mentions.join(surrogates, ["kind", "original"]).groupBy("text_key", "place", "mention", "mention_kind")
             .agg(F.array_sort(F.collect_list(F.struct("part", "surrogate")))["surrogate"].alias("s")))
    new = render(F.col("mention_kind"), F.col("mention"), F.col("s")[0], F.slice("s", 2, F.size("s")))
    by_text = (whole.groupBy("text_key")
               .agg(F.array_sort(F.collect_list(F.struct("place", new.alias("new")))).alias("new_mentions")))
    # A surname with particles is also known by its last word. One word stands for one name in a text, a surname first.
    named = (mentions.where("mention_kind = 'name'").join(surrogates, ["kind", "original"])
             .groupBy("text_key", F.substring_index("original", " ", -1).alias("word"))
             .agg(F.min(F.struct("part", "surrogate"))["surrogate"].alias("new"))
             .groupBy("text_key").agg(F.map_from_entries(F.collect_list(F.struct("word", "new"))).alias("names")))
    by_text = by_text.join(named, "text_key", "left")
    touched = docs.where(holds).select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                                       F.md5(body).alias("text_key")).join(by_text, "text_key", "left")
    gaps = F.split(F.col(f"row.`{text}`"), ANY, -1)
    written = F.array_join(F.transform(gaps, lambda gap, i: F.concat(
        F.when(F.col("names").isNull(), gap).otherwise(with_known_names(gap, F.col("names"))), F.coalesce(F.get(F.col("new_mentions.new"), i), F.lit("")))), "")
    return docs.where(~holds).unionByName(touched.select(
        *[written.alias(c) if c == text else F.col(f"row.`{c}`").alias(c) for c in docs.columns]))
