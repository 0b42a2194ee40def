"""Remove personal data, and terms that give it away.

Emails, IP addresses, card and phone numbers are found by pattern.  A word can reveal
such an entity as well: if most texts with the word also name the entity in the same
paragraph, the word says who is meant.  Corpus counts estimate this: in how many different
texts a word shares a paragraph with an entity, and in how many it occurs at all.  Words
above the disclosure threshold are replaced wherever they occur.

Everything is done with DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carryover.operators.joins import maybe_in
from carryover.llm.spans import replaced, with_matches
from carryover.session import materialize

MIN_TOGETHER = 3  # different texts in which a word must share a paragraph with the same entity
MIN_REVEALED = 0.5  # share of the texts with a word that must name the entity in its paragraph
MIN_TERM = 4

# In the order in which spans are listed.  A look-behind starts each search at the start of a run.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9]){15,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
HINTS = {"email": "@", "phone": "+"}
TERM = "term"
_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_WORD = rf"\p{{L}}{{{MIN_TERM},}}"
_BLANK_LINES = r"\n\s*\n"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits has a valid Luhn check digit."""
    def part(digit: Column, place: Column) -> Column:
        doubled = digit.cast("int") * F.when(place % 2 == 1, 2).otherwise(1)
        return F.when(doubled > 9, doubled - 9).otherwise(doubled)

    values = F.transform(F.regexp_extract_all(F.reverse(digits), F.lit("[0-9]"), F.lit(0)), part)
    return F.aggregate(values, F.lit(0), lambda total, value: total + value) % 10 == 0


def find_entities(rows: DataFrame, text: str = "text") -> DataFrame:
    """Add the columns email, ip, card and phone: arrays of start, end and value in code points."""
    found = with_matches(rows, text, PATTERNS, HINTS)
    tests = {
        "ip": lambda s: s["value"].rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"),
        "card": lambda s: F.length(_digits(s["value"])).between(16, 19) & passes_luhn(_digits(s["value"])),
        "phone": lambda s: F.length(_digits(s["value"])).between(8, 15),
    }
    return found.withColumns({kind: F.filter(kind, test) for kind, test in tests.items()})


def naming_paragraphs(texts: DataFrame) -> DataFrame:
    """Paragraphs that name entities: content (the hash of the text), place, entities and words.

    No entity spans a line end, so a paragraph shows the same ones as its text.
    """
    content = F.xxhash64("text").alias("content")
    found = find_entities(texts.select(content, F.explode(F.split("text", _BLANK_LINES)).alias("text")))
    entities = F.array_distinct(F.concat(*[F.transform(kind, lambda s: s["value"]) for kind in PATTERNS]))
    return found.where(sum(F.size(kind) for kind in PATTERNS) > 0).select(
        "content", F.xxhash64("content", "text").alias("place"), entities.alias("entities"),
        _words("text").alias("words"))


def revealing_terms(paragraphs: DataFrame, texts: DataFrame) -> DataFrame:
    """Words that disclose an entity, with their share of texts that name it.

    ``paragraphs`` are those of ``naming_paragraphs``, ``texts`` has the column text.
    Copies of a text count once.
    """
    named = paragraphs.select("content", "place", F.explode("entities").alias("entity")).distinct()
    often = named.groupBy("entity").agg(F.count_distinct("content").alias("texts"), F.bit_xor("place").alias("places"))
    # Entities named in the same paragraphs have the same counts with every word, so one stands for all.
    often = often.where(F.col("texts") >= MIN_TOGETHER).groupBy("texts", "places").agg(F.min("entity").alias("entity"))
    named = materialize(named.join(often.select("entity"), "entity", "left_semi"), "disclosure-entities")
    words = paragraphs.select("place", "words").join(named.select("place").distinct(), "place", "left_semi")
    near = named.join(words.dropDuplicates(["place"]), "place").select(
        "entity", "content", F.explode("words").alias("term"))
    together = (near.groupBy("term", "entity").agg(F.count_distinct("content").alias("together"))
                .where(F.col("together") >= MIN_TOGETHER).groupBy("term").agg(F.max("together").alias("together")))
    # A word beside many entities cannot reveal one, so its other texts need not be counted.
    beside = paragraphs.select("content", F.explode("words").alias("term")).groupBy("term").agg(
        F.count_distinct("content").alias("beside"))
    together = together.join(beside, "term").where(F.col("together") >= MIN_REVEALED * F.col("beside"))
    together = materialize(together.select("term", "together"), "disclosure-candidates")
    if together.isEmpty():
        return together.select("term", F.lit(0.0).alias("revealed"))
    spread = maybe_in(words_of(texts), together, "term", "left_semi").join(together, "term", "left_semi")
    spread = spread.groupBy("term").agg(F.count_distinct("content").alias("texts"))
    return together.join(spread, "term").select("term", (F.col("together") / F.col("texts")).alias("revealed")).where(
        F.col("revealed") >= MIN_REVEALED)


def _words(text: str) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(_WORD), F.lit(0)))


def words_of(texts: DataFrame) -> DataFrame:
    """The different words of each text, beside the hash of the text."""
    return texts.select(F.xxhash64("text").alias("content"), F.explode(_words("text")).alias("term"))


def find_personal_data(documents: DataFrame) -> DataFrame:
    """``documents`` with the columns email, ip, card, phone and term: arrays of start, end and value.

    ``documents`` has a column text, and no column of those names or ``content``.  Null
    counts as an empty text; every row comes back.  Without any entity there are no terms.
    """
    texts = documents.select(F.coalesce("text", F.lit("")).alias("text"))
    paragraphs = materialize(naming_paragraphs(texts), "disclosure-paragraphs")
    terms = materialize(revealing_terms(paragraphs, texts), "disclosure-terms")
    found = find_entities(documents.withColumn("text", F.coalesce("text", F.lit(""))))
    none = F.array().cast("array<struct<start:int,end:int,value:string>>")
    if terms.isEmpty():
        return found.withColumn(TERM, none)
    by_text = materialize(maybe_in(words_of(texts), terms, "term", "left_semi").join(terms, "term").groupBy("content").agg(
        F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.array_join(F.sort_array(F.collect_set("term")), "|"),
                 F.lit(r")(?!\p{L})")).alias("pattern")), "disclosure-texts")
    named = found.withColumn("content", F.xxhash64("text")).join(by_text, "content", "left")
    pattern = F.coalesce("pattern", F.lit(r"(?!)"))
    return with_matches(named, "text", {TERM: pattern}).drop("content", "pattern")


def sanitised(documents: DataFrame) -> DataFrame:
    """``documents`` with personal data in ``text`` replaced by its kind in capitals; null stays null.

    All other columns stay as they are, whatever their names.
    """
    others = {f"_other{i}": c for i, c in enumerate(documents.columns) if c != "text"}
    found = find_personal_data(documents.select("text", F.col("text").isNull().alias("_is_null"),
                                                *[F.col(f"`{c}`").alias(name) for name, c in others.items()]))

    def marks(kind: str) -> Column:
        return F.transform(kind, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"),
                                                    F.lit(f"[{kind.upper()}]").alias("kind")))

    spans = F.array_sort(F.concat(*map(marks, (*PATTERNS, TERM))))
    text = F.when(~F.col("_is_null"), replaced(F.col("text"), F.col("_spans"), lambda s: s["kind"]))
    return found.withColumn("_spans", spans).withColumn("text", text).select(
        *[F.col("text") if c == "text" else F.col(f"_other{i}").alias(c) for i, c in enumerate(documents.columns)])
