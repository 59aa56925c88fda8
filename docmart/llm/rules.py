"""Quality rules: a table of thresholds on what a text looks like, compiled into Spark expressions.

The counts of a text are made in one expression and named once; every rule is the share of
one count in another, with a least and a greatest value. No user function runs, so Spark evaluates all of it in the JVM,
row by row and without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SYMBOLS, CAPITALS = "[#*$%&|<>]", r"\p{Lu}"
WINDOW = 8  # words
LEAST_WORDS, MOST_REPEATED = 20, 30  # words, percent

#: Frequent words of English, French, German and Spanish; most sentences hold some.
STOP_WORDS = (
    "a and are as at be by for from in is it of on or that the this to was with "
    "au de des du en est et il la le les ou par pas pour que qui sur un une "
    "auf das dem den der die ein eine für ist mit nicht sich und von wie zu "
    "al como con del el es los las lo más no para por se su una y"
).split()


@dataclass(frozen=True)
class Rule:
    """The share of one count in another (columns of text_counts) that must lie within least and most."""

    name: str
    part: str
    whole: str
    least: float = float("-inf")
    most: float = float("inf")


RULES = (
    Rule("mean word length", "word_chars", "n_words", 2, 15),
    Rule("symbols per word", "n_symbols", "n_words", most=0.1),
    Rule("capitals per word", "n_capitals", "n_words", most=2),
    Rule("stop words", "n_stop_words", "n_words", least=0.02),
    Rule("repeated lines", "n_dup_lines", "n_lines", most=0.5),
    Rule("lines cut off", "n_cut_lines", "n_lines", most=0.5),
)


def let(value: Column, then) -> Column:
    """then(value), with the value computed once however often it is used."""
    return F.transform(F.array(value), then)[0]


def repeated_words(words: Column, window: int = WINDOW) -> Column:
    """How many words lie in a run of `window` words (a power of two) that the text holds twice or more.

    Runs are compared by 64-bit hashes, made from those of their halves. Equal ones become neighbours by
    sorting, so the work grows with n log n; texts without a repeated run are done before that.
    """

    def runs(length: int) -> Column:
        if length == 1:
            return F.transform(words, lambda x: F.xxhash64(x))
        half = length // 2
        return let(runs(half), lambda x: F.zip_with(x, F.slice(x, half + 1, 1 << 30), lambda a, b: F.xxhash64(a, b)))

    def again(placed: Column) -> Column:
        same = lambda x, i: x["run"].eqNullSafe(F.get(placed, i)["run"])
        return F.filter(placed, lambda x, i: same(x, i - 1) | same(x, i + 1))

    def covered(places: Column) -> Column:
        to_next = lambda x, i: F.least(F.coalesce(F.get(places, i + 1) - x, F.lit(window)), F.lit(window))
        return F.aggregate(F.transform(places, to_next), F.lit(0), lambda total, x: total + x)

    def count(found: Column) -> Column:
        placed = F.sort_array(F.transform(found, lambda x, i: F.struct(x.alias("run"), i.alias("at"))))
        places = F.sort_array(F.transform(let(placed, again), lambda x: x["at"]))
        return F.when(F.size(F.array_distinct(found)) < F.size(found), let(places, covered)).otherwise(0)

    whole_runs = F.slice(runs(window), F.lit(1), F.size(words) - (window - 1))
    return F.when(F.size(words) > window, let(whole_runs, count)).otherwise(0)


def text_counts(text: str = "text") -> Column:
    """A generator of one row with the counts of a whole text; NULL has none of anything.

    Words are runs of characters other than white space, lines end at a line feed and count if they
    hold a word.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))

    def of_lines(found: Column) -> list[Column]:
        return [
            F.size(found).alias("n_lines"),
            (F.size(found) - F.size(F.array_distinct(found))).alias("n_dup_lines"),
            F.size(F.filter(found, lambda x: x.rlike(r"(\.\.\.|…)\s*$"))).alias("n_cut_lines"),
        ]

    def counts(words: Column) -> Column:
        return F.struct(
            F.size(words).alias("n_words"),
            F.aggregate(words, F.lit(0), lambda n, x: n + F.char_length(x)).alias("word_chars"),
            F.regexp_count(whole, F.lit(SYMBOLS)).alias("n_symbols"),
            F.regexp_count(whole, F.lit(CAPITALS)).alias("n_capitals"),
            F.size(F.filter(words, lambda x: F.lower(x).isin(STOP_WORDS))).alias("n_stop_words"),
            repeated_words(words).alias("n_repeat_words"),
            let(lines, lambda x: F.struct(*of_lines(x))).alias("lines"),
        )

    words = F.filter(F.split(whole, r"[\x20\x09-\x0D]+"), lambda x: x != "")
    return F.inline(F.transform(F.array(words), counts))


def base_failed() -> Column:
    """Too short to judge, or mostly repetition: no rule is asked."""
    return (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))


def passes(rules: tuple[Rule, ...] = RULES) -> Column:
    """The table as one expression over the counts: True if every ratio lies within its limits.

    A ratio without a value, such as one over no lines, breaks no rule.
    """
    within = [F.coalesce(F.try_divide(r.part, r.whole).between(r.least, r.most), F.lit(True)) for r in rules]
    return reduce(and_, within, F.lit(True))


def judged(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per row of docs (doc_id, text): its counts, base_failed, and kept.

    Repeated rows are judged each by itself; other columns of docs are left out.
    """
    counted = docs.select("doc_id", text_counts()).select("*", "lines.*").drop("lines")
    counted = counted.select("doc_id", *[F.col(c).cast("long") for c in counted.columns[1:]])
    return counted.withColumn("base_failed", base_failed()).withColumn("kept", ~F.col("base_failed") & passes(rules))
