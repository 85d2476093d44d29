"""Rules that tell text from junk, applied as a cascade that stops at the first rule a document breaks.

Which rule comes first doesn't change what is kept, only what it costs: a cheap rule that rejects much spares the costly
ones. So the cost of every rule and the share that it rejects are measured on a sample, and the rules are ordered by
rejection per cost. Everything is a built-in function of Spark, so no text leaves the JVM.
"""

from __future__ import annotations

import time
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riverwatch.llm.frames import keep, pack

# Documents on which the rules are measured, about. Their number doesn't grow with the table.
SAMPLE_ROWS = 2000
# Words of the windows in which repetition is looked for.
WINDOW = 8

_SPACE = r"[\x20\x09-\x0D]+"


class Rule(NamedTuple):
    name: str
    # SQL condition on `text` and the columns of `text_statistics` that tells a document to reject.
    rejects: str


RULES = (
    Rule("symbols", "10 * n_symbols > n_words"),
    Rule("word length", "word_chars not between 2 * n_words and 15 * n_words"),
    # One or two repeats say nothing about a text of a few lines.
    Rule("repeated lines", "10 * (n_dup_lines - 2) > 3 * (1 + regexp_count(text, '\\n'))"),
    Rule("shouting", r"2 * regexp_count(text, '\\p{Lu}') > regexp_count(text, '\\p{L}')"),
    Rule("few letters", r"2 * regexp_count(text, '\\p{L}') < word_chars"),
)


def _let(value: Column, then) -> Column:
    """`then(value)`, with the value computed once however often it is used."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def _repeated_words(words: Column, window: int) -> Column:
    """Words that lie in runs of `window` words found more than once."""
    def covered(runs: Column) -> Column:
        placed = F.sort_array(F.transform(runs, lambda run, at: F.struct(run.alias("run"), at.alias("at"))))
        alike = _let(placed, lambda all_: F.transform(
            F.filter(all_, lambda x, k: F.coalesce(x["run"] == F.get(all_, k - 1)["run"], F.lit(False))
                     | F.coalesce(x["run"] == F.get(all_, k + 1)["run"], F.lit(False))), lambda x: x["at"]))
        # Each such run covers its words up to the next one's start.
        return _let(F.sort_array(alike), lambda at: F.aggregate(
            F.transform(at, lambda x, k: F.least(F.lit(window), F.coalesce(F.get(at, k + 1) - x, F.lit(window)))),
            F.lit(0).cast("long"), lambda total, x: total + x))

    def repeated(words: Column) -> Column:
        runs = F.transform(F.sequence(F.lit(1), F.size(words) - window + 1), lambda k: F.xxhash64(F.slice(words, k, window)))
        some = _let(runs, lambda r: F.when(F.size(F.array_distinct(r)) < F.size(r), covered(r)).otherwise(0))
        return F.when(F.size(words) >= window, some).otherwise(0).cast("long")

    # A filter on the result is computed from the text itself, which must not be split again for every run.
    return _let(words, repeated)


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """The whole documents in column `row`, their `text`, and what the rules look at.

    n_words: runs of characters other than ASCII white space; word_chars: code points in them; n_symbols: characters of
    `#*$%&|<>`; n_dup_lines: lines with a word that equal an earlier one; n_repeat_words: words in runs of eight that the text
    has more than once. A null text counts as an empty one.
    """
    rows = pack(docs).withColumn("text", F.coalesce(F.col(f"row.`{text}`"), F.lit("")))
    rows = rows.withColumn("words", F.array_remove(F.split("text", _SPACE), ""))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return rows.select(
        "row", "text", F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("words"), WINDOW).alias("n_repeat_words"))


def by_rejection_per_cost(rows: DataFrame, rules: tuple[Rule, ...]) -> list[Rule]:
    """The rules in the order in which they reject most for their time, measured one by one on `rows`."""
    def measure(condition: str) -> tuple[float, float]:
        start = time.perf_counter()
        share = rows.agg(F.avg(F.expr(condition).cast("int"))).first()[0]
        return share or 0.0, time.perf_counter() - start

    columns = " or ".join(f"{c} is null" for c in rows.columns if c != "row")
    measure(columns)  # so that the first rule doesn't pay for reading the rows from disk
    reading = measure(columns)[1]
    worth = {}
    for rule in rules:
        share, seconds = measure(rule.rejects)
        worth[rule] = share / max(seconds - reading, 1e-3)
    return sorted(rules, key=lambda rule: (-worth[rule], rule.name))


def apply_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text", sample_rows: int = SAMPLE_ROWS,
                unless: str = "false") -> DataFrame:
    """The `text_statistics` of `docs` with `kept`: whether a document breaks none of the rules.

    Documents for which the condition `unless` holds are rejected before any rule is looked at. A rule whose condition
    is null rejects nothing.
    """
    sample = docs.sample(fraction=min(1.0, sample_rows / max(docs.count(), 1)), seed=1)
    measured = keep(text_statistics(sample, text)).where(f"not ({unless})")
    kept = F.when(F.expr(unless), False)
    for rule in by_rejection_per_cost(measured, rules):
        kept = kept.when(F.expr(rule.rejects), False)
    return text_statistics(docs, text).withColumn("kept", kept.otherwise(True))
