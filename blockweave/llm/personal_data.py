"""Personal data in texts: patterns for well-formed values, and contexts for the rest.

Emails, IP addresses, card and phone numbers that their formats prove are the seeds.
The two words before a value form a lexical pattern, in which an earlier value and the
text's start count as words of their own. Patterns and values make a graph:
a pattern that mostly precedes known values earns confidence, and lends it to values
that no format proves (a mistyped card number after "card number:"). Those then count
as known, and the next round may trust more patterns.

Everything runs as DataFrame operations. Positions are code points, ends exclusive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blockweave.llm.graph import saved
from blockweave.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
#: Each pattern matches what its plain form would, but never steps back or starts again inside a
#: run of its own characters, so long runs cost time in proportion to their length.
#: Plain forms: [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+, [0-9]+(\.[0-9]+){3},
#: [0-9]([ -]?[0-9])+ of 13 digits or more, \+[0-9][ ().0-9-]+[0-9].
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9]){12,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Values that might be personal data, whether or not a format proves them.
CANDIDATE = r"[^\s@]++@[^\s@]++|[+(]?[0-9][0-9().-]*+(?:\x20[0-9(][0-9().-]*+)*+"
#: A pattern is trusted if it precedes so many different known values, and these are such a share of all.
MIN_VALUES = 5
MIN_SHARE = 0.8
#: What stands in a pattern for the text's start and for an earlier value.
START, VALUE = "<start>", "<value>"


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is worked out once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def _blocks(values: Column) -> Column:
    """An array cut into about as many arrays as each of them has elements."""
    def cut(every: Column) -> Column:
        width = F.ceil(F.sqrt(F.size(every))).cast("int")
        return F.when(F.size(every) > 0, F.transform(F.sequence(F.lit(1), F.size(every), width), lambda at: F.slice(every, at, width))).otherwise(F.array(every))

    return _with(values, cut)


def running(values: Column, add: Callable[[Column, Column], Column]) -> Column:
    """For each place of an array of longs, ``add`` over the numbers up to it (none below 0).

    Spark copies an array that grows, so only short ones do: those of a block, and the blocks' totals.
    """
    none = F.array().cast("array<bigint>")
    last = lambda numbers: F.coalesce(F.get(numbers, F.size(numbers) - 1), F.lit(0).cast("bigint"))
    grown = lambda numbers, number: F.concat(numbers, F.array(add(last(numbers), number)))

    def joined(blocks: Column) -> Column:
        totals = F.aggregate(blocks, none, lambda numbers, block: grown(numbers, last(block)))
        of_block = lambda totals: F.transform(blocks, lambda block, i: F.when(i == 0, block).otherwise(F.transform(block, lambda n: add(F.get(totals, i - 1), n))))
        return F.flatten(_with(totals, of_block))

    return _with(F.transform(_blocks(values), lambda block: F.aggregate(block, none, grown)), joined)


def matches(text: Column, pattern: str) -> Column:
    """start, end, value and the text before (since the last match), for every match from left to right."""
    values, between = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    pairs = F.filter(F.zip_with(values, between, lambda v, b: F.struct(v.alias("value"), b.alias("before"))), lambda p: p["value"].isNotNull())

    def placed(pair: Column, end: Column) -> Column:
        end = end.cast("int")
        return F.struct((end - F.length(pair["value"])).alias("start"), end.alias("end"), pair["value"].alias("value"), pair["before"].alias("before"))

    lengths = lambda every: F.transform(every, lambda p: (F.length(p["before"]) + F.length(p["value"])).cast("bigint"))
    return _with(pairs, lambda every: F.zip_with(every, running(lengths(every), lambda a, b: a + b), placed))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _passes_luhn(value: Column) -> Column:
    digits = F.filter(F.split(F.reverse(_digits(value)), ""), lambda d: d != "")
    doubled = F.transform(digits, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(F.get(F.array(*map(F.lit, (0, 2, 4, 6, 8, 1, 3, 5, 7, 9))), d.cast("int"))))
    return F.aggregate(doubled, F.lit(0), lambda a, b: a + b) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: F.when(F.length(F.ltrim(part, F.lit("0"))) <= 3, F.right(part, F.lit(3)).cast("int") <= 255).otherwise(False))
    if kind == "card":
        return F.length(_digits(value)).between(13, 19) & _passes_luhn(value)
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    return F.lit(True)


def _proven_of(text: Column, kind: str) -> Column:
    good = F.filter(matches(text, PATTERNS[kind]), lambda m: _valid(kind, m["value"]))
    return F.transform(good, lambda m: F.struct(F.lit(KINDS.index(kind)).alias("kind"), m["start"].alias("start"), m["end"].alias("end")))


def proven(text: Column) -> Column:
    """All spans that a format proves: array of kind (its place in KINDS), start, end."""
    sign = {"email": text.contains("@"), "ip": text.rlike("[0-9]\\.[0-9]"), "card": text.rlike("[0-9][\\x20-]?[0-9][\\x20-]?[0-9][\\x20-]?[0-9]"), "phone": text.contains("+")}
    empty = F.array().cast("array<struct<kind:int,start:int,end:int>>")
    return F.concat(*[F.when(sign[kind], _proven_of(text, kind)).otherwise(empty) for kind in KINDS])


def _shape(value: Column) -> Column:
    """The kind that a value could be by its looks, as a place in KINDS; null for none."""
    n = F.length(_digits(value))
    return (F.when(value.contains("@"), 0).when(value.rlike(r"^[0-9]+(\.[0-9]+){2,4}$"), 1).when(n.between(12, 20), 2).when(n.between(7, 15), 3))


def _last_words(text: Column, n: int) -> Column:
    """The last ``n`` words of a text, joined by spaces."""
    near = F.right(text, F.lit(60))  # the rest is looked at only if two whole words do not fit
    end = F.when(near.rlike(r"\s\S+\s+\S+\s*$"), near).otherwise(text)
    return F.substring_index(F.trim(F.regexp_replace(end, r"\s+", " ")), " ", -n)


def _context(found: Column, i: Column) -> Column:
    """The two words before the value at place ``i`` of all that a text has."""
    word = _last_words(F.get(found, i - 1)["before"], 1)
    word = F.when(word != "", word).when(i == 1, START).otherwise(VALUE)
    lead = F.when(i == 0, f"{START} {START}").otherwise(F.concat(word, F.lit(f" {VALUE}")))
    return F.lower(_last_words(F.concat(lead, F.lit(" "), _last_words(F.get(found, i)["before"], 2)), 2))


def overlapped(found: Column, spans: Column) -> Column:
    """For each of ``found``, which are in order and apart, whether one of ``spans`` overlaps it.

    All starts and ends are put in one order. A span overlaps a value if it starts before
    the value ends, unless it has ended by the value's start.
    """
    ends, opens, closes, starts = range(4)  # what comes first where several meet
    edge = lambda at, kind: at.cast("bigint") * 4 + kind
    edges = F.concat(F.transform(spans, lambda s: edge(s["end"], ends)), F.transform(found, lambda m: edge(m["start"], opens)),
                     F.transform(found, lambda m: edge(m["end"], closes)), F.transform(spans, lambda s: edge(s["start"], starts)))

    def seen(every: Column, counted: int, wanted: int) -> Column:
        """How many edges of one kind come before each edge of another."""
        n = running(F.transform(every, lambda e: (e % 4 == counted).cast("bigint")), lambda a, b: a + b)
        pairs = F.zip_with(every, n, lambda e, n: F.struct((e % 4).alias("kind"), n.alias("n")))
        return F.transform(F.filter(pairs, lambda p: p["kind"] == wanted), lambda p: p["n"])

    return _with(F.sort_array(edges), lambda every: F.zip_with(seen(every, starts, closes), seen(every, ends, opens), lambda a, b: a > b))


def candidates(text: Column, base: Column) -> Column:
    """Possible values with the lexical pattern before them, and whether a proven span overlaps."""
    def row(every: Column, known: Column, m: Column, i: Column) -> Column:
        return F.struct(_context(every, i).alias("context"), m["value"].alias("value"), _shape(m["value"]).alias("kind"), m["start"].alias("start"), m["end"].alias("end"), F.get(known, i).alias("known"))

    rows = lambda every: _with(overlapped(every, base), lambda known: F.transform(every, lambda m, i: row(every, known, m, i)))
    return F.when(text.rlike("[0-9@]"), F.filter(_with(matches(text, CANDIDATE), rows), lambda c: c["kind"].isNotNull()))


def trusted_patterns(found: DataFrame) -> DataFrame:
    """context and kind of the patterns that earn trust, from columns context, value, kind and known."""
    edges = saved(found.groupBy("context", "kind", "value").agg(F.max("known").alias("known")), "contexts")
    believed = edges.where("known").select("kind", "value").distinct()
    n_patterns = -1
    while True:  # more known values never cost a pattern its trust, so this ends when no pattern is new
        marked = edges.join(believed.withColumn("believed", F.lit(1)), ["kind", "value"], "left")
        scores = marked.groupBy("context", "kind").agg(F.count("believed").alias("n"), (F.count("believed") / F.count("*")).alias("share"))
        patterns = saved(scores.where((F.col("n") >= MIN_VALUES) & (F.col("share") >= MIN_SHARE)), "patterns")
        n_before, n_patterns = n_patterns, patterns.count()
        if n_patterns in (0, n_before):
            return patterns.select("context", "kind")
        reached = edges.join(patterns.select("context", "kind"), ["context", "kind"]).select("kind", "value")
        believed = edges.where("known").select("kind", "value").union(reached).distinct()


def identified(docs: DataFrame) -> DataFrame:
    """``docs`` with ``base`` (proven spans) and ``spans`` (those and the discovered ones).

    Both are arrays of kind (place in KINDS), start and end, ordered by them, and replace
    columns of these names. Null texts have none. Discovered spans never overlap proven ones.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.drop("base", "spans", "_row", "_found").withColumn("base", proven(text)).withColumn("_found", candidates(text, F.col("base")))
    rows = saved(rows.withColumn("_row", F.monotonically_increasing_id()), "personal-data")
    found = rows.select("_row", F.explode("_found").alias("c")).select("_row", "c.*")
    new = found.where("NOT known").join(trusted_patterns(found), ["context", "kind"])
    new = new.groupBy("_row").agg(F.collect_list(F.struct("kind", "start", "end")).alias("new"))
    spans = F.sort_array(F.concat("base", F.coalesce("new", F.array().cast("array<struct<kind:int,start:int,end:int>>"))))
    return rows.drop("_found").join(new, "_row", "left").withColumn("spans", spans).drop("_row", "new")


def masked(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in brackets; where spans overlap, the first one names them all."""
    names = F.array(*(F.lit(f"[{k.upper()}]") for k in KINDS))
    by_place = F.sort_array(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    # where the spans so far end, and from there the text up to the next one
    reach = lambda every: running(F.transform(every, lambda s: s["end"].cast("bigint")), F.greatest)
    cuts = lambda every: _with(reach(every), lambda ends: F.transform(every, lambda s, i: F.struct(
        F.when(i == 0, 0).otherwise(F.get(ends, i - 1)).cast("int").alias("from"), s["start"].alias("to"), F.get(ends, i).cast("int").alias("end"), s["kind"].alias("kind"))))

    def block(cuts: Column) -> Column:
        """The masked text of one block of spans; finding a place takes time in proportion to the text before it, so the block's part is cut out first."""
        first, last = cuts[0]["from"], F.get(cuts, F.size(cuts) - 1)["end"]
        piece = lambda part: lambda c: F.when(c["to"] >= c["from"], F.concat(F.substring(part, c["from"] - first + 1, c["to"] - c["from"]), F.get(names, c["kind"]))).otherwise("")
        return _with(F.substring(text, first + 1, last - first), lambda part: F.array_join(F.transform(cuts, piece(part)), ""))

    def whole(cuts: Column) -> Column:
        rest = F.substring(text, F.get(cuts, F.size(cuts) - 1)["end"] + 1, F.length(text))
        return F.concat(F.array_join(F.transform(_blocks(cuts), block), ""), rest)

    return F.when(F.size(spans) > 0, _with(_with(by_place, cuts), whole)).otherwise(text)


def _count(spans: str, place: int) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == place)).cast("long")


def _listed(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    counts = [_count("base", place).alias(f"n_{kind}") for place, kind in enumerate(KINDS)]
    return identified(docs).select("doc_id", *counts, F.sha2(_listed(F.sort_array("base")), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
