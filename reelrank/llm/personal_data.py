"""Personal data in texts: known formats, and identifiers learned from their contexts.

Addresses, card and phone numbers in known formats are found by pattern. They
are the seeds for finding more: the words around an identifier form lexical
patterns, whatever the identifier looks like. Patterns and the strings they
surround make a graph over the whole corpus. Confidence spreads along it in
rounds: a pattern is as good as the strings it surrounds, and a string as good
as its best pattern, unless its other pattern mostly surrounds other strings.
Strings that no format covers are reported when good patterns surround them.

Texts are read once; only strings with digits or an at sign enter the graph.
They may be written in groups with blanks, as phone and account numbers are.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm.staging import stored
from reelrank.llm.words import slices

KINDS = ("email", "ip", "card", "phone")
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"[0-9]+(?:\.[0-9]+)(?:\.[0-9]+)(?:\.[0-9]+)")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]+\Z")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# The second group of an account number may be a bank code without digits.
STRING = re.compile(r"[A-Z]{2}[0-9]{2}\x20[A-Z]{4}(?=\x20[0-9])|[^\x20\x09-\x0D]*[0-9@][^\x20\x09-\x0D]*")
GROUP = re.compile(r"[0-9A-Z\x20().-]+")
LETTER = re.compile(r"[^\W\d_]")
MARKED = re.compile(r"[0-9@]")
NOT_DIGIT = re.compile(r"[^0-9]")
EDGES = ".,;:!?()[]{}<>\"'*&%$#|"

# A string must have this many digits, or an at sign, to be an identifier.
LEAST_DIGITS = 5
# Neighbours with this many digits each are two identifiers, not groups of one.
WHOLE_DIGITS = 7
# Longer rows of groups are tables of numbers; account numbers have up to 34 characters.
MOST_DIGITS = 34
ROUNDS = 3
# Least confidence for a learned identifier, and strings that a pattern must surround.
CONFIDENCE = 0.8
SUPPORT = 4
# A pattern worth less than this speaks against the strings it surrounds.
DOUBT = 0.2


def passes_luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    total = sum(int(d) for d in digits[-1::-2])
    return (total + sum(int(d) * 2 - 9 * (d > "4") for d in digits[-2::-2])) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches of EMAIL, found from each at sign so that plain words are skipped."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and LOCAL_PART.match(text[start - 1]):
            start -= 1
        domain = DOMAIN.match(text, at)
        if start < at and domain:
            done = domain.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def known_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of all strings in known formats, by kind and start."""
    spans = [(0, a, b) for a, b in _emails(text)]
    for m in ADDRESS.finditer(text):
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in (part.lstrip("0") for part in m[0].split("."))):
            spans.append((1, *m.span()))
    for m in CARD.finditer(text):
        digits = NOT_DIGIT.sub("", m[0])
        if 13 <= len(digits) <= 19 and passes_luhn(digits):
            spans.append((2, *m.span()))
    for m in PHONE.finditer(text):
        if 9 <= len(NOT_DIGIT.sub("", m[0])) <= 15:
            spans.append((3, *m.span()))
    return spans


def _digits(string: str) -> int:
    return len(NOT_DIGIT.sub("", string))


def _grouped(text: str, strings: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """``strings`` (start, end), with those joined that are groups of one identifier."""
    runs: list[list[tuple[int, int]]] = []
    before = 0
    for a, b in strings:
        digits = _digits(text[a:b]) if GROUP.fullmatch(text, a, b) else WHOLE_DIGITS
        last = runs[-1][-1] if runs else (0, 0)
        near = text[last[1] : a] in (" ", ") ") and GROUP.fullmatch(text, *last) and GROUP.fullmatch(text, a, b)
        if near and min(before, digits) < WHOLE_DIGITS:
            runs[-1].append((a, b))
        else:
            runs.append([(a, b)])
        before = digits
    for run in runs:
        whole = (run[0][0], run[-1][1])
        for a, b in [whole] if _digits(text[slice(*whole)]) <= MOST_DIGITS else run:
            # An area code keeps the bracket that opens it.
            opened = text[a - 1 : a] == "(" and text.find(")", a, b) >= 0
            yield a - opened, b


def _word(tokens: list[str]) -> str | None:
    """The first word among ``tokens``, without marks and in lower case; other identifiers are no words."""
    return next((t.strip(EDGES + "=-_/").lower() for t in tokens if LETTER.search(t) and not MARKED.search(t)), None)


def _patterns(text: str, start: int, end: int) -> list[str]:
    """The word before and the word after a string, as far as there are any."""
    left = _word(text[max(0, start - 80) : start].split()[::-1])
    right = _word(text[end : end + 80].split())
    return ([f"{left} <>"] if left else []) + ([f"<> {right}"] if right else [])


def _contexts(text: str, spans: list[tuple[int, int, int]]) -> Iterator[tuple]:
    """(start, end, string, patterns, kind or None) of possible identifiers."""
    covered = sorted((a, b, k) for k, a, b in spans)
    at = 0
    strings = []
    for m in STRING.finditer(text):
        a = m.start() + len(m[0]) - len(m[0].lstrip(EDGES))
        b = m.start() + len(m[0].rstrip(EDGES))
        while at < len(covered) and covered[at][1] <= a:
            at += 1
        if a < b and (at == len(covered) or covered[at][0] >= b):
            strings.append((a, b))
    fresh = [(a, b, None) for a, b in _grouped(text, strings) if "@" in text[a:b] or _digits(text[a:b]) >= LEAST_DIGITS]
    for a, b, kind in covered + fresh:
        yield a, b, text[a:b], _patterns(text, a, b), kind


SPAN = "struct<kind:int,start:int,end:int>"
CONTEXT = "struct<start:int,end:int,string:string,patterns:array<string>,kind:int>"


def _read(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Known spans and contexts of each text; texts without digit or at sign are never decoded."""
    marks = np.zeros(256, dtype=bool)
    marks[list(b"0123456789@")] = True
    span = pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32())])
    context = pa.struct(
        [("start", pa.int32()), ("end", pa.int32()), ("string", pa.string()), ("patterns", pa.list_(pa.string())), ("kind", pa.int32())]
    )
    names = [f.name for f in context]
    for column in columns:
        spans: list = [[] for _ in range(len(column))]
        contexts: list = [[] for _ in range(len(column))]
        for first, texts in slices(column):
            sums = np.concatenate([[0], np.cumsum(marks[texts.data])])[texts.offsets]
            for i in np.flatnonzero(np.diff(sums)).tolist():
                text = texts.data[texts.offsets[i] : texts.offsets[i + 1]].tobytes().decode()
                own = known_spans(text)
                spans[first + i] = [dict(zip(("kind", "start", "end"), s)) for s in own]
                contexts[first + i] = [dict(zip(names, c)) for c in _contexts(text, own)]
        yield pa.StructArray.from_arrays([pa.array(spans, pa.list_(span)), pa.array(contexts, pa.list_(context))], names=["known", "contexts"])


def learned_strings(contexts: DataFrame) -> DataFrame:
    """Strings (string) that good patterns surround, from rows (string, patterns, kind)."""
    edges = contexts.select("string", F.explode("patterns").alias("pattern"), F.col("kind").isNotNull().alias("seed"))
    edges = stored(edges.groupBy("string", "pattern").agg(F.max("seed").alias("seed")), "pattern-edges")
    strings = edges.groupBy("string").agg(F.max("seed").cast("double").alias("trust"))
    for _ in range(ROUNDS):
        # Two imagined wrong strings keep rare patterns humble.
        patterns = edges.join(strings, "string").groupBy("pattern").agg(F.sum("trust").alias("good"), F.count("*").alias("all"))
        patterns = patterns.where(F.col("all") >= SUPPORT).select("pattern", (F.col("good") / (F.col("all") + 2)).alias("worth"))
        worth = F.when(F.min("worth") >= DOUBT, F.max("worth")).alias("worth")
        best = edges.join(patterns, "pattern").groupBy("string").agg(worth)
        seeds = edges.groupBy("string").agg(F.max("seed").alias("seed"))
        strings = seeds.join(best, "string", "left").select(
            "string", F.when(F.col("seed"), F.lit(1.0)).otherwise(F.coalesce("worth", F.lit(0.0))).alias("trust"), "seed"
        )
    return strings.where(~F.col("seed") & (F.col("trust") >= CONFIDENCE)).select("string")


def found(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without its text, with ``known`` and ``learned`` arrays of (kind, start, end).

    Positions count code points, ends are exclusive. ``known`` holds the formats
    in KINDS order, then by start; ``learned`` has kind len(KINDS). NULL and
    empty texts hold nothing; long texts are read whole; repeated rows count as
    one string each in the graph and all get their spans.
    """
    read = F.arrow_udf(_read, f"struct<known:array<{SPAN}>,contexts:array<{CONTEXT}>>")
    keep = [c for c in docs.columns if c.lower() not in (text.lower(), "known", "learned", "contexts", "row")]
    rows = docs.select(*keep, read(F.col(text)).alias("_read")).select(*keep, "_read.*")
    rows = stored(rows.withColumn("row", F.monotonically_increasing_id()), "identifiers")
    contexts = rows.select("row", F.inline("contexts"))
    fresh = contexts.where("kind is null").join(learned_strings(contexts), "string")
    span = F.struct(F.lit(len(KINDS)).alias("kind"), "start", "end")
    learned = fresh.groupBy("row").agg(F.sort_array(F.collect_list(span)).alias("learned"))
    none = F.array().cast(f"array<{SPAN}>")
    return rows.join(learned, "row", "left").select(*keep, "known", F.coalesce("learned", none).alias("learned"))


def named(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    kinds = F.array(*[F.lit(k) for k in (*KINDS, "learned")])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")
