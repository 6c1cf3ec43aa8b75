"""Rules that tell prose from junk, by plain counts and by distribution divergence.

A document's histograms of character classes and of common words are compared
with those of each language by the Jensen-Shannon distance (0: equal, 1: nothing
in common). A document far from every language is junk: tables, shouting, symbol
noise, word lists. Short texts have unsteady histograms, so each comparison asks
for a minimum length. The languages are those of the documents themselves; where a
document's language has too few texts to say what is usual, it is not compared.
Everything runs as DataFrame operations; only the languages' totals are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blockweave.sources.tables import read_table

WHITE_SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"#*$%&|<>"
#: Character classes beside small letters a-z; what is in none of them counts as other letters.
CLASSES = {
    "capital": r"A-Z",
    "digit": r"0-9",
    "stop": r".,;:?'\x22()-",
    "symbol": r"!#*$%&|<>=+~^_@/{}\[\]\x5C\x60",
}
#: Each language is known by so many of its commonest words.
N_COMMON = 10
#: A language has a reference if so many of its texts are long enough.
MIN_TEXTS = 10
N_CLASSES = len(CLASSES) + 2
MAX_CLASS_DISTANCE = 0.3
MAX_WORD_DISTANCE = 0.21
MIN_WORDS = 20
MIN_WORDS_FOR_CLASSES = 50
MIN_WORDS_FOR_COMMON = 100
WINDOW = 8


def _bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    return F.filter(F.split(text, WHITE_SPACE), lambda w: w != "")


def repeated_words(words: Column, window: int = WINDOW) -> Column:
    """How many words lie in a window of ``window`` words that occurs twice or more in the text."""
    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeats = _bound(placed, lambda s: F.transform(
            F.filter(s, lambda e, k: F.coalesce(F.get(s, k - 1)["h"] == e["h"], F.lit(False)) | F.coalesce(F.get(s, k + 1)["h"] == e["h"], F.lit(False))),
            lambda e: e["i"]))
        return _bound(F.sort_array(repeats), lambda starts: F.aggregate(
            F.transform(starts, lambda p, k: F.when(k == 0, window).otherwise(F.least(F.lit(window), p - F.get(starts, k - 1)))),
            F.lit(0).cast("long"), lambda total, n: total + n))

    hashes = _bound(words, lambda w: F.transform(F.sequence(F.lit(1), F.size(w) - (window - 1)), lambda i: F.xxhash64(F.slice(w, i, window))))
    counted = _bound(hashes, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(F.lit(0).cast("long")))
    return F.when(F.size(words) < window, F.lit(0).cast("long")).otherwise(counted)


def _only(text: Column, characters: str) -> Column:
    """How many characters of a text are among those listed."""
    return F.length(F.regexp_replace(text, f"[^{characters}]+", ""))


def _class_counts(words: Column) -> Column:
    """Counts of small letters, of CLASSES and of other letters; last, those of SYMBOLS."""
    def counts(all_words: Column, rest: Column) -> Column:
        found = [_only(rest, c) for c in CLASSES.values()]
        return F.array(F.length(all_words) - F.length(rest), *found, F.length(rest) - sum(found, F.lit(0)), _only(rest, SYMBOLS))

    return _bound(F.array_join(words, ""), lambda w: _bound(F.regexp_replace(w, "[a-z]+", ""), lambda rest: counts(w, rest)))


def _word_counts(words: Column, common: dict[str, list[str]]) -> Column:
    """Counts of every common word, language by language, in one array."""
    every = sorted({w for own in common.values() for w in own})
    few = F.filter(words, lambda w: w.isin(every))
    return _bound(few, lambda f: F.array(*[F.size(f) - F.size(F.array_remove(f, w)) for own in common.values() for w in own]))


def histograms(docs: DataFrame, common: dict[str, list[str]]) -> DataFrame:
    """``docs`` with its words and the counts that the comparisons use, under ``_`` names."""
    text = F.coalesce("text", F.lit(""))
    return (docs.withColumn("_words", words_of(text))
            .withColumns({"_classes": _class_counts(F.col("_words")), "_common": _word_counts(F.col("_words"), common)}))


def common_words(docs: DataFrame) -> dict[str, list[str]]:
    """The N_COMMON commonest words of every language in column ``lang``.

    Each text that is long enough has the same weight, whatever its length, so a long
    list of one word does not make it common. Languages with fewer words are left out.
    """
    texts = docs.where("lang IS NOT NULL").select("lang", words_of(F.col("text")).alias("words")).where(F.size("words") >= MIN_WORDS_FOR_COMMON)
    weights = texts.select("lang", F.floor(1_000_000_000 / F.size("words")).alias("weight"), F.explode("words").alias("word"))
    order = Window.partitionBy("lang").orderBy(F.desc("weight"), "word")
    totals = weights.groupBy("lang", "word").agg(F.sum("weight").alias("weight")).where(F.col("word").rlike(r"\p{L}"))  # table rules are no words
    top = totals.withColumn("place", F.row_number().over(order)).where(F.col("place") <= N_COMMON)
    found: dict[str, list[str]] = {}
    for r in sorted(top.collect(), key=lambda r: (r["lang"], r["place"])):  # N_COMMON rows per language
        found.setdefault(r["lang"], []).append(r["word"])
    return {lang: words for lang, words in found.items() if len(words) == N_COMMON}


@dataclass
class References:
    """What is usual in each language."""

    common: dict[str, list[str]]  # its commonest words
    classes: dict[str, list[float]]  # shares of the character classes
    words: dict[str, list[float]]  # shares of the common words, and of all others


def language_references(docs: DataFrame) -> References:
    """Each language's usual shares of character classes and of common words.

    A share is the median over all documents of the language that are long enough,
    so junk among them hardly moves it. A language with fewer than MIN_TEXTS such
    documents has no reference. One whose common words are so rare that a text may
    lack them all (as where no spaces part the words) has none for words.
    """
    common = common_words(docs)
    if not common:
        return References({}, {}, {})
    names = list(common)
    median = lambda share: F.percentile_approx(share, 0.5, 1000)
    chars = sum((F.col("_classes")[i] for i in range(N_CLASSES)), F.lit(0))
    own = lambda i: F.get("_common", F.col("_at") + i) / F.size("_words")
    rows = (histograms(docs.where(F.col("lang").isin(names)).select("lang", "text"), common).where(F.size("_words") >= MIN_WORDS_FOR_COMMON)
            .withColumn("_at", F.array_position(F.lit(names), F.col("lang")).cast("int") * N_COMMON - N_COMMON))
    found = rows.groupBy("lang").agg(F.count("*").alias("n"), F.array(*[median(F.col("_classes")[i] / chars) for i in range(N_CLASSES)]).alias("classes"),
                                     F.array(*[median(own(i)) for i in range(N_COMMON)]).alias("common")).where(F.col("n") >= MIN_TEXTS).collect()
    classes = {r["lang"]: [c / sum(r["classes"]) for c in r["classes"]] for r in found}
    words = {r["lang"]: [*r["common"], 1 - sum(r["common"])] for r in found}
    return References(common, classes, {lang: shares for lang, shares in words.items() if _without_common(shares) > MAX_WORD_DISTANCE})


def _without_common(shares: list[float]) -> float:
    """The distance between a reference and a text that has none of its common words."""
    rest = shares[-1]
    return ((math.log2(2 / (1 + rest)) + (rest * math.log2(2 * rest / (1 + rest)) if rest > 0 else 0) + 1 - rest) / 2) ** 0.5


def distance(counts: Column, shares: Column) -> Column:
    """Jensen-Shannon distance (base 2) between an array of counts and a reference's array of shares."""
    part = lambda p, q: F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)
    terms = lambda total: F.zip_with(counts, shares, lambda c, q: part(c / total, q) + part(q, c / total))
    total = F.aggregate(counts, F.lit(0).cast("long"), lambda a, b: a + b)
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(_bound(total, terms), F.lit(0.0), lambda a, b: a + b) / 2))


def judged(docs: DataFrame, references: References | None = None) -> DataFrame:
    """``docs`` with counts, distances and the verdict ``kept``.

    Added columns: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    class_distance and word_distance (to the nearest language; null for a text too
    short to compare, or whose own language has no reference), base_failed, kept. They replace
    columns of the same names. A null text counts as empty and fails for its length.
    """
    references = language_references(docs) if references is None else references
    text, words, n = F.coalesce("text", F.lit("")), F.col("_words"), F.col("n_words")
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    chars = sum((F.col("_classes")[i] for i in range(N_CLASSES)), F.lit(0))
    counted = histograms(docs, references.common).withColumn("_lines", lines).withColumns({
        "n_words": F.size(words).cast("long"),
        "word_chars": chars.cast("long"),
        "n_symbols": F.col("_classes")[N_CLASSES].cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": repeated_words(words),
    }).drop("_words", "_lines")
    array = lambda shares: F.array(*map(F.lit, shares))
    by_class = F.transform(F.array(*map(array, references.classes.values())), lambda shares: distance(F.slice("_classes", 1, N_CLASSES), shares))
    own = lambda at: _bound(F.slice("_common", at, N_COMMON), lambda c: F.concat(c, F.array(n.cast("int") - F.aggregate(c, F.lit(0), lambda a, b: a + b))))
    places = [F.struct(F.lit(1 + N_COMMON * list(references.common).index(k)).alias("at"), array(shares).alias("shares")) for k, shares in references.words.items()]
    by_word = F.transform(F.array(*places), lambda r: distance(own(r["at"]), r["shares"]))
    return counted.withColumns({
        "class_distance": F.when((n >= MIN_WORDS_FOR_CLASSES) & F.col("lang").isin(list(references.classes)), F.array_min(by_class)) if references.classes else F.lit(None).cast("double"),
        "word_distance": F.when((n >= MIN_WORDS_FOR_COMMON) & F.col("lang").isin(list(references.words)), F.array_min(by_word)) if references.words else F.lit(None).cast("double"),
        "base_failed": (n < MIN_WORDS) | (100 * F.col("n_repeat_words") > 30 * n),
    }).withColumn("kept", ~F.col("base_failed") & (F.coalesce("class_distance", F.lit(0.0)) <= MAX_CLASS_DISTANCE)
                  & (F.coalesce("word_distance", F.lit(0.0)) <= MAX_WORD_DISTANCE)).drop("_classes", "_common")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return judged(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "class_distance", "word_distance")
