"""Secrets in texts: named assignments, access keys, hex digests and high-entropy strings.

Known formats are found by pattern. Other secrets are found by entropy: a window
slides over every candidate string while the counts of its characters are
updated by the one entering and the one leaving, and the string is reported
when some window is nearly as varied as random characters of its class.
Strings that match the allow list are left out.

All of it is built-in column expressions over single rows: no shuffle, no
Python on the executors. NULL and empty texts hold nothing. Texts of any length
are scanned whole, repeated rows get equal results, and input columns are kept
(result columns replace input columns of the same name).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm.staging import let


@dataclass(frozen=True)
class Format:
    """A known format: matches of ``pattern`` whose ``group`` has ``least`` characters or more."""

    kind: str
    pattern: str
    group: int
    least: int


FORMATS = (
    Format(
        "assign",
        r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    Format("access", "AKIA[A-Z0-9]{12,}", 0, 16),
    Format("hex", "[0-9a-f]{32,}", 0, 32),
)


@dataclass(frozen=True)
class CharacterClass:
    """Strings made of ``alphabet`` only, suspicious from ``bits`` of entropy per character."""

    pattern: str
    alphabet: str
    bits: float


WINDOW = 20
CLASSES = (
    CharacterClass("[0-9a-fA-F]+", "0123456789abcdefABCDEF", 3.0),
    CharacterClass(
        "[A-Za-z0-9+/=_-]+", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/=_-", 3.7
    ),
)
# Looking back lets the search try each word once instead of from each of its letters.
CANDIDATE = r"(?<![A-Za-z0-9+/=_-])[A-Za-z0-9+/=_-]{20,}"
# Letters that read as words: one case, or capitalised words as in names of code. Random
# strings of both cases almost never do. Possessive, so that long strings need no deep stack.
CAPITALISED = "[A-Z][a-z]{2,}+|As|At|By|Id|If|In|Is|Of|On|Or|To|API|HTML|HTTP|ID|JSON|SQL|URL|XML"
WORDS = f"(?:[a-z]++|[A-Z]++|[a-z]*+(?:{CAPITALISED})++)(?![A-Za-z])"
# Identifiers and placeholders that are varied but not secret.
ALLOWED = (
    "[0-9]+",
    "[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}",
    "(?i).*(example|placeholder|changeme|xxxx).*",
    f"{WORDS}(?:[/_=-]++{WORDS})*+",
)


def _matches(text: Column, pattern: str, group: int, least: int) -> Column:
    """Array of (start, end, match) for the non-overlapping matches, in code points.

    Matches whose ``group`` is shorter than ``least`` are left out. They never enter
    the list, which is copied whenever it grows.
    """

    def placed(found: Column) -> Column:
        def step(state: Column, gap: Column, i: Column) -> Column:
            start = state["at"] + F.length(gap)
            end = start + F.length(F.get(found["whole"], i))
            span = F.struct(
                start.alias("start"),
                end.alias("end"),
                F.get(found["whole"], i).alias("match"),
            )
            return F.struct(end.alias("at"), span.alias("span"), (F.length(F.get(found["part"], i)) >= least).alias("long"))

        # Offsets are running sums: every gap between matches shifts the ones after it.
        zipped = F.transform(F.slice(found["gaps"], 1, F.size(found["whole"])), lambda g, i: F.struct(g.alias("g"), i.alias("i")))
        empty = F.array().cast("array<struct<start:int,end:int,match:string>>")
        total = F.aggregate(
            zipped,
            F.struct(F.lit(0).alias("at"), empty.alias("spans")),
            lambda s, x: let(
                step(s, x["g"], x["i"]),
                lambda n: F.struct(
                    n["at"].alias("at"), F.when(n["long"], F.concat(s["spans"], F.array(n["span"]))).otherwise(s["spans"]).alias("spans")
                ),
            ),
        )
        return total["spans"]

    found = F.struct(
        F.split(text, pattern, -1).alias("gaps"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("whole"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("part"),
    )
    return let(found, placed)


def peak_entropy(string: Column, alphabet: str, window: int = WINDOW) -> Column:
    """Highest Shannon entropy (bits per character) of any ``window`` characters in a row.

    The sum of n * log2(n) over the character counts n of the window is kept up
    to date: one count grows and one shrinks per step. The string must hold at
    least ``window`` characters, all of them from ``alphabet``.
    """
    table = F.array(*[F.lit(n * math.log2(n) if n else 0.0) for n in range(window + 2)])

    def slide(codes: Column) -> Column:
        def step(state: Column, x: Column) -> Column:
            new, old = x["new"], x["old"]
            grown = F.get(state["counts"], new)
            total = state["total"] + F.get(table, grown + 1) - F.get(table, grown)

            def leave(counts: Column) -> Column:
                shrunk = F.get(counts, old)
                return F.when(old < 0, F.lit(0.0)).otherwise(F.get(table, shrunk) - F.get(table, shrunk - 1))

            added = F.transform(state["counts"], lambda n, i: n + (i == new).cast("int"))
            return let(
                added,
                lambda counts: let(
                    total - leave(counts),
                    lambda t: F.struct(
                        F.transform(counts, lambda n, i: n - (i == old).cast("int")).alias("counts"),
                        t.alias("total"),
                        F.when(x["i"] >= window - 1, F.least(state["least"], t)).otherwise(state["least"]).alias("least"),
                    ),
                ),
            )

        steps = F.transform(
            codes,
            lambda c, i: F.struct(
                c.alias("new"), F.when(i >= window, F.get(codes, i - window)).otherwise(F.lit(-1)).alias("old"), i.alias("i")
            ),
        )
        start = F.struct(
            F.array_repeat(F.lit(0), len(alphabet)).alias("counts"),
            F.lit(0.0).alias("total"),
            F.lit(window * math.log2(window)).alias("least"),
        )
        return F.lit(math.log2(window)) - F.aggregate(steps, start, step)["least"] / window

    codes = F.transform(F.split(string, ""), lambda c: F.instr(F.lit(alphabet), c) - 1)
    return let(F.filter(codes, lambda c: c >= 0), slide)


def _suspicious(string: Column) -> Column:
    """Whether a candidate string is varied like a random one and not on the allow list."""
    verdict = F.lit(False)
    for kind in reversed(CLASSES):
        verdict = F.when(string.rlike(f"^{kind.pattern}$"), peak_entropy(string, kind.alphabet) >= kind.bits).otherwise(verdict)
    allowed = F.lit(False)
    for pattern in ALLOWED:
        allowed = allowed | string.rlike(f"^(?:{pattern})$")
    return ~allowed & verdict


def scanned(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with array column ``secrets`` of (start, end, rank, kind, match).

    Positions count code points, ends are exclusive. ``rank`` orders the kinds
    and entries are sorted by start, then rank. Entropy findings that overlap a
    known format are left out.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    none = F.array().cast("array<struct<start:int,end:int,rank:int,kind:string,match:string>>")

    def named_spans(found: Column, rank: int, kind: str) -> Column:
        return F.transform(
            found,
            lambda s: F.struct(
                s["start"].alias("start"), s["end"].alias("end"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), s["match"].alias("match")
            ),
        )

    # Cheap searches leave most texts without any need for the full patterns.
    lowered = F.lower(body)
    named = F.lit(False)
    for word in ("passw", "secret", "token", "apikey", "api_key"):
        named = named | F.contains(lowered, F.lit(word))
    may_hold = {"assign": named, "access": F.contains(body, F.lit("AKIA")), "hex": body.rlike("[0-9a-f]{32}")}
    known = []
    for rank, f in enumerate(FORMATS):
        found = named_spans(_matches(body, f.pattern, f.group, f.least), rank, f.kind)
        known.append(F.when(may_hold[f.kind], found).otherwise(none))

    def merged(base: Column) -> Column:
        def free(v: Column) -> Column:
            return ~F.exists(base, lambda b: (b["start"] < v["end"]) & (v["start"] < b["end"]))

        # Overlaps are settled first, as entropy costs far more.
        varied = F.filter(_matches(body, CANDIDATE, 0, WINDOW), lambda s: free(s) & _suspicious(s["match"]))
        varied = named_spans(varied, len(FORMATS), "entropy")
        return F.sort_array(F.concat(base, F.when(body.rlike(CANDIDATE), varied).otherwise(none)))

    return docs.withColumn("secrets", let(F.concat(*known), merged))
