"""Personal data in text: exact patterns first, then identifiers that turn up in the same contexts.

Everything runs in Spark functions. Matches of fixed expressions are the seed
entities. The two words before a seed are a lexical pattern for its kind.
Patterns and the identifiers that follow them form a graph, on which scores
spread for a few rounds: a pattern is as good as what it finds, an identifier as
good as the best pattern that finds it. Identifiers after trusted patterns are
personal data too.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.common import let, stored, whole_text

#: The kinds in the order of results. Possessive quantifiers and the look-behinds keep the time linear on long
#: runs of characters; they don't change what the plain expressions match.
KINDS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: What an unseen identifier may look like. Of any kind: runs of at least six characters with four digits or more.
IDENTIFIER = r"(?<![A-Za-z0-9@._%+-])(?=(?:[A-Za-z@._%+-]*+[0-9]){4})[A-Za-z0-9@._%+-]{6,}+"
#: Like an e-mail name: letters, then more letters or digits after a mark or digit. Plain words don't differ from other words.
NAME = r"(?<![\p{L}0-9@._%+-])\p{L}++(?:[@._%+-]*+[\p{L}0-9]++)++"
#: Like a phone or card number: 6 to 19 digits in groups, joined by a dot, or by spaces, brackets, slashes and hyphens.
JOINT = r"(?:\.|\x20?[()/-]{0,2}\x20?)"
NUMBER = rf"(?<![\p{{L}}0-9@._%+-])\+?\(?[0-9](?:{JOINT}[0-9]){{5,18}}+(?!{JOINT}[0-9]|[\p{{L}}@_%+])"
#: The forms of candidates, and for each kind the place of its form.
FORMS = (f"{NAME}|{IDENTIFIER}", IDENTIFIER, f"{NUMBER}|{IDENTIFIER}")
FORM_OF = {"email": 0, "ip": 1, "card": 2, "phone": 2}
ROUNDS = 3
LEAST_SEEDS = 3  # different seeds that a trusted pattern must have found
LEAST_TRUST = 0.8
SPAN = "array<struct<rank int, start int, end int, value string, context string>>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the checksum of card numbers holds: from the right, every second digit counts double, less 9 if over 9."""
    value = lambda d, i: F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d)
    counted = F.transform(F.split(F.reverse(digits), ""), lambda d, i: value(d.cast("int"), i))
    return F.aggregate(counted, F.lit(0), lambda a, b: a + b) % 10 == 0


def _valid(kind: str, span: Column) -> Column:
    value = span["value"]
    if kind == "ip":
        parts = F.transform(F.split(value, r"\."), lambda part: F.regexp_replace(part, "^0+", ""))
        return F.forall(parts, lambda part: (F.length(part) < 3) | (F.length(part) == 3) & (part <= "255"))
    if kind == "card":
        return let(_digits(value), lambda d: F.length(d).between(13, 19) & _luhn(d))
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    return F.lit(True)


def find_spans(text: Column, expression: str, rank: int) -> Column:
    """All matches from left to right, with their place in code points and the two words before each."""
    def place(matches: Column) -> Column:
        # The pieces between the matches give their distances.
        gaps = F.slice(F.split(text, expression, -1), F.lit(1), F.size(matches))

        def add(spans: Column, pair: Column) -> Column:
            start = F.coalesce(F.try_element_at(spans, F.lit(-1))["end"], F.lit(0)) + F.length(pair["gap"])
            last = F.try_element_at(spans, F.lit(-1))
            before = F.concat(F.coalesce(F.concat(last["context"], last["value"]), F.lit("")), pair["gap"])
            return F.concat(spans, F.array(F.struct(
                F.lit(rank).alias("rank"), start.alias("start"), (start + F.length(pair["match"])).alias("end"),
                pair["match"].alias("value"), F.substring(before, -80, 80).alias("context"))).cast(SPAN))

        def two_words(span: Column) -> Column:
            words = F.lower(F.regexp_extract(span["context"], r"(\S+\s+\S+)\s*$", 1))
            return span.withField("context", F.regexp_replace(words, r"\s+", " "))

        pairs = F.zip_with(gaps, matches, lambda gap, match: F.struct(gap.alias("gap"), match.alias("match")))
        return F.when(F.size(matches) > 0, F.transform(F.aggregate(pairs, F.array().cast(SPAN), add), two_words)).otherwise(F.array().cast(SPAN))

    return let(F.regexp_extract_all(text, F.lit(expression), F.lit(0)), place)


def _form(rank: str) -> Column:
    return F.get(F.array(*[F.lit(FORM_OF[kind]) for kind in KINDS]), F.col(rank))


def trusted_patterns(seeds: DataFrame, candidates: DataFrame) -> DataFrame:
    """The patterns (rank, context) to trust, after scores have spread over the graph of patterns and identifiers.

    A pattern scores the mean of the different identifiers it finds, with one
    unknown of score 0 added. An identifier scores like its best pattern, a
    seed always 1. Candidates count for the kinds that have their form. Only counts and scores per pattern and identifier are joined.
    """
    rule, thing = ["rank", "context"], ["rank", "value"]
    known = seeds.where("context != ''").groupBy(*rule, "value").agg(F.lit(1.0).alias("seed"))
    supported = known.groupBy(*rule).agg(F.count("*").alias("seeds")).where(F.col("seeds") >= LEAST_SEEDS)
    unseen = candidates.join(supported.withColumn("form", _form("rank")), ["form", "context"]).select(*rule, "value").distinct().withColumn("seed", F.lit(0.0))
    edges = stored(known.join(supported.select(*rule), rule, "left_semi").union(unseen), "pattern-graph")
    scored = edges.withColumn("score", F.col("seed"))
    for _ in range(ROUNDS):
        patterns = scored.groupBy(*rule).agg((F.sum("score") / (F.count("*") + 1)).alias("trust"))
        things = edges.join(patterns, rule).groupBy(*thing).agg(F.greatest(F.max("trust"), F.max("seed")).alias("score"))
        scored = edges.join(things, thing)
    return patterns.where(F.col("trust") >= LEAST_TRUST).select(*rule)


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Per row of ``documents`` its ``doc_id``, the ``base`` spans that the fixed expressions match, and all ``spans``.

    Matches of one kind don't overlap; those of different kinds may. A match
    that fails its check (range, length, checksum) is dropped. Spans that the
    patterns add never overlap a base span. Both lists are in the order of
    ``KINDS``, then of place. A null text has no spans. Repeated rows are kept,
    and other columns are left out.
    """
    text = F.col("text")
    base = F.concat(*[F.filter(find_spans(text, expression, rank), partial(_valid, kind))
                      for rank, (kind, expression) in enumerate(KINDS.items())])
    rows = documents.select("doc_id", whole_text().alias("text")).select(
        "doc_id", F.monotonically_increasing_id().alias("row"), base.alias("base"),
        F.concat(*[find_spans(text, expression, form) for form, expression in enumerate(FORMS)]).alias("others"))
    free = F.filter("others", lambda o: ~F.exists("base", lambda b: (b["start"] < o["end"]) & (o["start"] < b["end"])))
    rows = stored(rows, "matches").withColumn("others", free)
    others = rows.select("row", F.inline("others")).where("context != ''").withColumnRenamed("rank", "form")
    patterns = trusted_patterns(rows.select(F.inline("base")), others)
    added = (others.join(patterns.withColumn("form", _form("rank")), ["form", "context"]).groupBy("row")
             .agg(F.collect_set(F.struct("rank", "start", "end", "value", "context")).alias("added")))
    spans = F.array_sort(F.concat("base", F.coalesce("added", F.array().cast(SPAN))))
    return rows.join(added, "row", "left").select("doc_id", "base", spans.alias("spans"))


def described(spans: str) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["rank"]), s["start"], s["end"])), ",")
