"""Document quality rules compiled from a threshold table into one projection.

Every measure and every rule is a built-in column expression, so the check runs
inside the scan: no shuffle and no Python on the executors.

Words are maximal runs of characters other than blank and tab to carriage
return. A NULL or empty text has no words and fails. Very long texts are
measured whole. Rows are judged on their own, so repeated rows get equal
results, and all input columns are kept (measures replace input columns of the
same name).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm.staging import let

BLANKS = " \t\n\u000b\f\r"
WORD = r"[^\x20\x09-\x0D]+"
WINDOW = 8

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in is that it for was on are as with be by this from at or an "
    "der die das und ist nicht ein eine mit von zu den auf sich im dem "
    "le la les de des du et est un une que en dans pour par sur "
    "el los las y del se una con no lo su al es"
).split()


@dataclass(frozen=True)
class Rule:
    """A measure must lie within [low, high]; None leaves that side open."""

    measure: str
    low: float | None = None
    high: float | None = None


# A document is kept when every rule holds.
RULES = (
    Rule("n_words", low=20),
    Rule("repeat_word_ratio", high=0.30),
    Rule("mean_word_chars", low=2.0, high=20.0),
    Rule("symbol_ratio", high=0.50),
    Rule("dup_line_ratio", high=0.50),
    Rule("n_stop_kinds", low=1),
)


def _repeated(hashes: Column) -> Column:
    """Words inside a window of WINDOW words that the text holds at least twice."""

    def covered(positions: Column) -> Column:
        steps = F.transform(
            positions,
            lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get(positions, i + 1) - p, F.lit(WINDOW))),
        )
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, n: total + n)

    def positions(ordered: Column) -> Column:
        twice = F.filter(
            ordered,
            lambda x, i: F.coalesce(x["h"] == F.get(ordered, i - 1)["h"], F.lit(False))
            | F.coalesce(x["h"] == F.get(ordered, i + 1)["h"], F.lit(False)),
        )
        return F.sort_array(F.transform(twice, lambda x: x["i"]))

    def of_windows(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0).cast("long")).otherwise(
            let(let(placed, positions), covered)
        )

    # Hashes of 2, 4 and then 8 consecutive words, each from two of the level before.
    def doubled(level: Column, step: int) -> Column:
        return let(level, lambda h: F.transform(h, lambda x, i: F.xxhash64(x, F.get(h, i + step))))

    windows = F.slice(doubled(doubled(doubled(hashes, 1), 2), 4), 1, F.greatest(F.size(hashes) - (WINDOW - 1), F.lit(0)))
    return F.when(F.size(hashes) < WINDOW, F.lit(0).cast("long")).otherwise(let(windows, of_windows))


def measured(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the measures that the rules refer to."""
    body = F.coalesce(F.col(text), F.lit(""))
    words = F.regexp_extract_all(body, F.lit(WORD), F.lit(0))
    lines = F.filter(F.split(body, "\n", -1), lambda line: F.length(F.btrim(line, F.lit(BLANKS))) > 0)
    stops = F.array(*[F.lit(w) for w in sorted(set(STOP_WORDS))])

    def of_words(w: Column) -> Column:
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            let(F.transform(w, lambda x: F.xxhash64(x)), _repeated).alias("n_repeat_words"),
            F.size(F.array_intersect(w, stops)).alias("n_stop_kinds"),
        )

    def of_lines(line: Column) -> Column:
        return F.struct(
            F.size(line).alias("n_lines"),
            (F.size(line) - F.size(F.array_distinct(line))).cast("long").alias("n_dup_lines"),
        )

    symbols = F.length(body) - F.length(F.regexp_replace(body, "[#*$%&|<>]+", ""))
    out = docs.withColumns({"_words": let(words, of_words), "_lines": let(lines, of_lines)})
    out = out.withColumns(
        {name: F.col(f"_words.{name}") for name in ("n_words", "word_chars", "n_repeat_words", "n_stop_kinds")}
        | {name: F.col(f"_lines.{name}") for name in ("n_lines", "n_dup_lines")}
        | {"n_symbols": symbols.cast("long")}
    ).drop("_words", "_lines")
    per_word = F.greatest(F.col("n_words"), F.lit(1))
    return out.withColumns(
        {
            "repeat_word_ratio": F.col("n_repeat_words") / per_word,
            "mean_word_chars": F.col("word_chars") / per_word,
            "symbol_ratio": F.col("n_symbols") / per_word,
            "dup_line_ratio": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)),
        }
    )


def judged(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text") -> DataFrame:
    """``docs`` with its measures, ``failed_rules`` (names of failed measures) and ``kept``."""
    failures = []
    for rule in rules:
        value = F.col(rule.measure)
        bad = F.lit(False)
        if rule.low is not None:
            bad = bad | (value < rule.low)
        if rule.high is not None:
            bad = bad | (value > rule.high)
        failures.append(F.when(bad, F.lit(rule.measure)))
    out = measured(docs, text).withColumn("failed_rules", F.array_compact(F.array(*failures)))
    return out.withColumn("kept", F.size("failed_rules") == 0)
