"""Finding secrets in texts with a trigram index.

Each rule is a regular expression. From it follows a Boolean query: the trigrams that every
match must hold. The index lists, for each trigram that some rule asks for, the texts that
have it. Intersecting these lists gives a rule's candidates, and only they are searched
with the expression. A rule without mandatory trigrams searches every text.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_parse = re._parser.parse
_MOST_STRINGS = 64


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has at least ``min_length`` characters."""

    kind: str
    pattern: str
    group: int
    min_length: int


RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}", 0, 24),
)

# A query is a set of alternatives, each a set of trigrams that all have to occur; {frozenset()} asks for nothing.
Query = frozenset


def _strings(item) -> list[str] | None:
    """All texts that a small part of an expression can match, or None if they are many."""
    kind, value = str(item[0]), item[1]
    if kind == "LITERAL":
        return [chr(value).lower()]
    if kind == "SUBPATTERN":
        return _sequence(value[3])
    if kind == "BRANCH":
        options = [_sequence(branch) for branch in value[1]]
        return None if None in options else sum(options, [])
    if kind == "MAX_REPEAT" and value[1] == 1:
        once = _sequence(value[2])
        return once and (once if value[0] else ["", *once])
    return None


def _sequence(items) -> list[str] | None:
    parts = [_strings(i) for i in items]
    if None in parts:
        return None
    found = ["".join(p) for p in product(*parts)]
    return found if len(found) <= _MOST_STRINGS else None


def trigram_query(pattern: str) -> Query:
    """The trigrams, in lower case, that every match of ``pattern`` must hold."""
    def both(a: Query, b: Query) -> Query:
        return frozenset(x | y for x in a for y in b)

    query, run = frozenset([frozenset()]), [""]
    for item in [*_parse(pattern), None]:
        strings = item and _strings(item)
        if strings and len(run) * len(strings) <= _MOST_STRINGS:
            run = [a + b for a in run for b in strings]
            continue
        query = both(query, frozenset(frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in run))
        run = [""]
    return frozenset([frozenset()]) if frozenset() in query else query


def trigram_postings(texts: DataFrame, trigrams: list[str]) -> DataFrame:
    """``trigram, row``: the inverted index of ``row, text`` for the given trigrams."""
    folded = texts.select("row", F.lower("text").alias("text"))
    return folded.select("row", F.explode(F.filter(F.array(*map(F.lit, trigrams)), lambda t: F.contains("text", t))).alias("trigram"))


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def running(numbers: Column, merge: Callable[[Column, Column], Column], levels: int = 2, block: int = 128) -> Column:
    """For each number (long, 0 or more) the merged ones before it, 0 for the first.

    Blocks of numbers are merged first, and blocks of blocks, so that long arrays take little more than linear time.
    """
    def total(array: Column) -> Column:
        return F.aggregate(array, F.lit(0).cast("long"), lambda a, x: merge(a, x))

    def each(own: Column) -> Column:
        if not levels:
            return F.transform(own, lambda x, i: total(F.slice(own, 1, i)))
        starts = F.sequence(F.lit(0), F.floor((F.greatest(F.size(own), F.lit(1)) - 1) / block).cast("int"))
        blocks = F.transform(starts, lambda b: total(F.slice(own, b * block + 1, block)))
        return bound(running(blocks, merge, levels - 1, block), lambda before: F.transform(own, lambda x, i: merge(
            before[F.floor(i / block).cast("int")], total(F.slice(own, F.floor(i / block).cast("int") * block + 1, i % block)))))

    return bound(numbers, each)


def _candidates(texts: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """``row, kinds``: the rules with mandatory trigrams whose query a text of ``row, text`` meets."""
    queries = {r.kind: q for r in rules if frozenset() not in (q := trigram_query(r.pattern))}
    trigrams = sorted({t for query in queries.values() for choice in query for t in choice})
    lists = trigram_postings(texts, trigrams).groupBy("row").agg(F.collect_set("trigram").alias("held"))

    def meets(query: Query) -> Column:
        options = [F.forall(F.array(*map(F.lit, sorted(c))), lambda t: F.array_contains("held", t)) for c in query]
        return F.exists(F.array(*options), lambda x: x)

    kinds = F.array_compact(F.array(*(F.when(meets(q), F.lit(kind)) for kind, q in queries.items())))
    return lists.select("row", kinds.alias("kinds")).where(F.size("kinds") > 0)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``doc, spans``: every row, whole in the struct ``doc``, with the secrets in its ``text``.

    ``spans`` lists ``start, place, end, kind`` by start, then by the rule's place in ``rules``; positions count
    code points, and the end is exclusive. A rule's matches are its leftmost ones that don't overlap;
    those shorter than the rule allows are dropped. Whole texts are searched. A null or
    empty text has no spans, repeated rows are returned as often as they come, an empty table gives no rows.
    """
    doc = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc")
    # A text's key in the index: with the id, so that copies of a text don't meet in one place.
    rows = docs.select(doc, F.coalesce("text", F.lit("")).alias("text"), F.xxhash64("doc_id", "text").alias("row"))
    lists = _candidates(rows.select("row", "text"), rules).withColumnRenamed("row", "listed")
    searched = rows.join(lists, F.col("row") == F.col("listed"), "left")
    none = F.array().cast("array<string>")
    indexed = {r.kind for r in rules if frozenset() not in trigram_query(r.pattern)}
    for r in rules:
        search = F.regexp_extract_all("text", F.lit(r.pattern), F.lit(0))
        searched = searched.withColumn(f"all_{r.kind}", F.coalesce(
            F.when(F.array_contains("kinds", r.kind), search), none) if r.kind in indexed else search)
    for r in rules:
        found = F.size(f"all_{r.kind}") > 0
        searched = searched.withColumns({
            f"gaps_{r.kind}": F.when(found, F.transform(F.split("text", r.pattern, -1), F.length)),
            f"size_{r.kind}": F.when(found, F.transform(F.regexp_extract_all("text", F.lit(r.pattern), F.lit(r.group)), F.length))})
    for r in rules:
        gaps = F.slice(f"gaps_{r.kind}", 1, F.size(f"all_{r.kind}"))
        searched = searched.withColumn(f"steps_{r.kind}", F.zip_with(gaps, f"all_{r.kind}", lambda g, m: g + F.length(m)))
    spans = []
    for place, r in enumerate(rules):
        ends = F.zip_with(running(F.col(f"steps_{r.kind}"), lambda a, x: a + x), f"steps_{r.kind}", lambda before, step: before + step)
        matches = F.filter(F.arrays_zip(ends.alias("e"), F.col(f"all_{r.kind}").alias("m"), F.col(f"size_{r.kind}").alias("n")),
                           lambda x: x["n"] >= r.min_length)
        spans.append(F.coalesce(F.when(F.size(f"all_{r.kind}") > 0, F.transform(matches, lambda x: F.struct(
            (x["e"] - F.length(x["m"])).alias("start"), F.lit(place).alias("place"), x["e"].alias("end"), F.lit(r.kind).alias("kind")))),
            F.array().cast("array<struct<start:bigint,place:int,end:bigint,kind:string>>")))
    return searched.select("doc", F.array_sort(F.concat(*spans)).alias("spans"))


def redact(text: Column, spans: Column, mark: str = "[SECRET]") -> Column:
    """``text`` with ``mark`` in place of each span; overlapping spans get one mark."""
    def pieces(characters: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(characters, (start + 1).cast("int"), (end - start).cast("int")), "")

        ends = F.transform(spans, lambda s: s["end"])
        # Up to where the spans before each one reach: the text goes on from there.
        kept = F.zip_with(spans, running(ends, F.greatest), lambda s, upto: F.when(
            s["start"] >= upto, F.concat(between(upto, s["start"]), F.lit(mark))).otherwise(""))
        return F.concat(F.array_join(kept, ""), between(F.array_max(ends), F.size(characters).cast("long")))

    return F.when(F.size(spans) > 0, bound(F.split(text, ""), pieces)).otherwise(text)
