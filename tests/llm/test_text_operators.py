"""Text operators against brute-force answers on small made-up documents."""

import math
import random
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelrank.llm import (
    decontamination,
    jaccard_join,
    mixing,
    packing,
    personal_data,
    quality_model,
    quality_rules,
    repeated_text,
    secret_scan,
    sharding,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard string, _score string"


def _documents() -> list[tuple[int | None, str | None]]:
    """Made-up texts: edited copies of a few originals, and odd rows."""
    rng = random.Random(11)
    vocabulary = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(1, 6))) for _ in range(400)]
    rows: list[tuple[int | None, str | None]] = []
    for _ in range(6):
        base = [rng.choice(vocabulary) for _ in range(60)]
        for _ in range(9):
            copy = list(base)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            rows.append((len(rows), " ".join(copy)))
    odd = [None, "", " \n\t", "one", "One", "one two", "ab " * 3000, rows[0][1], rows[1][1].upper()]
    rows += [(100 + i, text) for i, text in enumerate(odd)]
    return [*rows, rows[3], (None, rows[5][1])]


ROWS = _documents()


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "en", f"s{(i or 0) % 3}", 0, "x", "y") for i, t in ROWS], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def _shingles(text: str | None, length: int) -> frozenset:
    words = (text or "").lower().split()
    if len(words) < length:
        return frozenset([tuple(words)] if words else [])
    return frozenset(tuple(words[i : i + length]) for i in range(len(words) - length + 1))


@pytest.mark.parametrize(("limit", "pivots"), [(4000, 24), (6, 3), (3, 1)])
def test_near_duplicates(docs, limit, pivots):
    sets = [_shingles(t, 4) for _, t in ROWS]
    group = list(range(len(ROWS)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {g: min((ROWS[i][0] for i in range(len(ROWS)) if group[i] == g and ROWS[i][0] is not None), default=None) for g in group}
    want = Counter((ROWS[i][0], len(sets[i]), least[group[i]]) for i in range(len(ROWS)))
    found = jaccard_join.near_duplicates(docs, length=4, percent=75, limit=limit, pivots=pivots)
    assert Counter(tuple(r) for r in found.collect()) == want


@pytest.mark.parametrize("wide", [4000, 2])
def test_repeated_text(docs, wide):
    least = 60
    texts = [(t or "").encode() for _, t in ROWS]
    seen = Counter(t[i : i + least] for t in texts for i in range(len(t) - least + 1))
    want = Counter()
    for (doc, _), t in zip(ROWS, texts):
        gone = bytearray(len(t))
        for i in range(len(t) - least + 1):
            if seen[t[i : i + least]] > 1:
                gone[i : i + least] = b"\1" * least
        want[doc, len(t), sum(gone)] += 1
    found = repeated_text.without_repeats(docs, least, wide).select("doc_id", "n_bytes", "n_removed")
    assert Counter(tuple(r) for r in found.collect()) == want


def test_packing_round_trip(docs):
    bpe = packing.Tokenizer(open(packing.default_tokenizer(), "rb").read())
    parts: dict = {}
    for row in packing.packed(docs.where("doc_id is not null").dropDuplicates(["doc_id"]), layout=packing.Layout(128, 4, 5000)).collect():
        ids = np.frombuffer(row["ids"], dtype="<u2")
        assert len(ids) == row["token_rows"] * row["row_tokens"] and row["position_resets"] == row["segment_ends"][:-1]
        for a, b, doc, at in zip(row["segment_ends"], row["segment_ends"][1:], row["doc_ids"], row["doc_offsets"]):
            if doc is not None:
                parts.setdefault(doc, []).append((at, ids[a:b].tolist()))
    texts = {doc: sum((ids for _, ids in sorted(own)), []) for doc, own in parts.items()}
    assert {d: bpe.decode(ids[:-1]) for d, ids in texts.items()} == {i: t or "" for i, t in ROWS if i is not None}


def test_decontamination(spark, docs):
    items = [(1, ROWS[0][1]), (2, "what is never asked? nothing at all here"), (3, None), (4, " ".join(ROWS[20][1].split()[5:30]))]
    table = spark.createDataFrame(items, "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.contaminated(docs, table).collect()}
    assert {(0, 1), (107, 1), (20, 4)} <= found and not {i for _, i in found} & {2, 3}
    left = decontamination.decontaminated(docs, table)
    assert {r[0] for r in left.select("doc_id").collect() if r[0] is not None} == {i for i, _ in ROWS if i is not None} - {d for d, _ in found}


def test_one_word_answers_must_be_present(spark):
    question = "which small town lies between the two long rivers of the north?"
    texts = [f"{question} lindon", f"{question} answer: lindon", f"{question} marwick", question]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, texts[0])], "item_id long, text string")
    assert {r["doc_id"] for r in decontamination.contaminated(table, items).collect()} == {0, 1}


def test_retrieval_equals_full_scoring():
    rng = random.Random(3)
    index = decontamination.ItemIndex([(i, " ".join(rng.choice("abcde") for _ in range(rng.randint(2, 12)))) for i in range(150)])
    for _ in range(100):
        terms = rng.sample(index.terms.tolist(), rng.randint(1, 12))
        scores = Counter()
        for t in terms:
            scores.update(dict(zip(index.postings[t].items, index.postings[t].impacts)))
        assert {i for i, _ in index.search(terms, 0.4)} == {i for i, s in scores.items() if s >= 0.4 - 1e-9}


def test_shards_are_equal_and_gapless(docs):
    rows = sharding.shuffled_into_shards(docs, 5).collect()
    slots = {s: sorted(r["slot"] for r in rows if r["shard"] == s) for s in range(5)}
    assert Counter(r["doc_id"] for r in rows) == Counter(i for i, _ in ROWS)
    assert all(own == list(range(len(own))) for own in slots.values()) and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_mix_meets_targets(docs):
    rows = mixing.mixed(mixing.sized(docs)).collect()
    for source in {r["source"] for r in rows}:
        own = [r for r in rows if r["source"] == source]
        assert all(0 <= r["taken"] <= 2 * r["size"] for r in own)
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 2


def test_every_taken_block_has_its_shard(docs):
    rows = mixing.mixed(mixing.sized(docs), shards=3).collect()
    sizes = Counter()
    for r in rows:
        sizes[r["source"]] += r["size"]
    plans, block = mixing.planned(list(sizes.items()), shards=3)
    # So few words make blocks of a single word.
    assert block == 1 and all(len(r["shards"]) == r["taken"] for r in rows)
    for plan in plans:
        filled = Counter(shard for r in rows if r["source"] == plan.source for shard in r["shards"])
        assert tuple(filled[i] for i in range(3)) == plan.shard_quotas


def test_whole_documents_keep_the_mix(spark):
    rng = random.Random(5)
    rows = [(i, f"d{i}" + " w" * rng.randint(50, 400), "abc"[min(i % 5, 2)]) for i in range(600)]
    table = spark.createDataFrame([*rows, *rows[:40], *[rows[7]] * 30], "doc_id long, text string, source string")
    targets = {r["source"]: r["target"] for r in mixing.mixed(mixing.sized(table)).select("source", "target").distinct().collect()}
    words = Counter()
    for r in mixing.resampled(table).collect():
        words[r["source"]] += len(r["text"].split())
    assert all(abs(words[s] - target) <= 1000 for s, target in targets.items()), (words, targets)


def test_apportionment_gives_highest_quotients():
    for targets, seats, most in (([53.0, 31.0, 11.0, 5.0], 37, 99), ([50.0] + [0.6] * 100, 110, 99), ([7.0, 7.0, 0.0, 1.0], 9, 3), ([3.0, 2.0], 0, 9)):
        quotas = [0] * len(targets)
        for _ in range(seats):
            open_sources = [i for i, t in enumerate(targets) if t and quotas[i] < most]
            quotas[max(open_sources, key=lambda i: targets[i] / (2 * quotas[i] + 1))] += 1
        assert mixing.apportioned(targets, seats, [most] * len(targets)) == quotas


def test_known_formats(spark):
    # Credentials and personal data are made up for this test.
    text = 'é token = "Zx81kQ0pLm92" AKIAABCDEFGHIJKL99 mail bob.1@mail.example.com or +1 (555) 010-9999, 10.0.0.1, 4111 1111 1111 1111 key 9fQ2xL7vB3nM8kT1zR6w'
    row = spark.createDataFrame([(text,), (None,)], "text string")
    secrets = [[(s["kind"], s["match"]) for s in r["secrets"]] for r in secret_scan.scanned(row).collect()]
    assert secrets == [[("assign", 'token = "Zx81kQ0pLm92'), ("access", "AKIAABCDEFGHIJKL99"), ("entropy", "9fQ2xL7vB3nM8kT1zR6w")], []]
    known = [[text[s["start"] : s["end"]] for s in r["known"]] for r in personal_data.found(row).collect()]
    assert sorted(known) == [[], ["bob.1@mail.example.com", "10.0.0.1", "4111 1111 1111 1111", "+1 (555) 010-9999"]]


def test_secrets_without_digits(spark):
    # Keys are made up for this test.
    keys = ["qRtZxWvKpLmNbHgFdSaY", "hGtRbNqWzXcVkLpMjYdF=", "kQzWxRvT+bNmLpHgFdSaYc"]
    names = ["getUserAccountSettingsById", "docs/SomeLongerFolder/HTTPServer", "ANOTHER_CONSTANT_IDENTIFIER", "Abcdef" * 20_000]
    table = spark.createDataFrame([(f"use {s} here",) for s in [*keys, *names]], "text string")
    found = [s["match"] for r in secret_scan.scanned(table).collect() for s in r["secrets"]]
    assert sorted(found) == sorted(keys)


def test_learned_identifiers_of_unseen_forms(spark):
    # Personal data and order numbers are made up for this test.
    known = [f"please call +1 (555) 010-{n} tonight" for n in range(1000, 1020)]
    fresh = ["(017) 555-7713", "123-45-6789", "GB29 NWBK 6016 1331 9268 19"]
    orders = [f"parcel {n} shipped" for n in range(700000, 700020)]
    table = spark.createDataFrame([(t,) for t in [*known, *[f"please call {s} tonight" for s in fresh], *orders]], "text string")
    rows = personal_data.found(table.withColumn("body", F.col("text")), "body").collect()
    learned = [r["text"][s["start"] : s["end"]] for r in rows for s in r["learned"]]
    assert sorted(learned) == sorted(fresh)


def test_quality_model_on_held_out_documents(spark, docs):
    # Junk made up for this test: one word or symbols over and over.
    junk = [(1000 + i, f"w{i} ### " * 40) for i in range(60)]
    clean = [(2000 + i, ROWS[i % 54][1] + f" end{i}") for i in range(60)]
    table = spark.createDataFrame([*junk, *clean], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i >= 2000)) for i, _ in [*junk, *clean]], "doc_id long, quality int")
    model = quality_model.fitted(table, labels.where("doc_id % 3 <> 0"))
    held_out = quality_model.scored(table.where("doc_id % 3 = 0"), model).collect()
    assert np.mean([(r["score"] >= 0.3) == (r["doc_id"] >= 2000) for r in held_out]) >= 0.95


def test_quality_model_counts_repeated_ids_once(spark):
    # Junk made up for this test.
    rows = [(i, f"w{i} ### " * 20 if i % 2 else ROWS[i][1]) for i in range(40)]
    labels = spark.createDataFrame([(i, 1 - i % 2) for i, _ in rows], "doc_id long, quality int")
    tables = [spark.createDataFrame(r, "doc_id long, text string") for r in (rows, rows + [rows[1]] * 100)]
    once, often = ([r["score"] for r in quality_model.scored(tables[0], quality_model.fitted(t, labels)).orderBy("doc_id").collect()] for t in tables)
    assert once == pytest.approx(often, abs=1e-9)


def test_empty_tables(nothing):
    items = nothing.select(F.col("doc_id").alias("item_id"), "text")
    results = [
        jaccard_join.near_duplicates(nothing),
        repeated_text.without_repeats(nothing),
        packing.packed(nothing),
        decontamination.contaminated(nothing, items),
        sharding.shuffled_into_shards(nothing, 3),
        mixing.mixed(mixing.sized(nothing)),
        personal_data.found(nothing),
        secret_scan.scanned(nothing),
        quality_rules.judged(nothing),
        quality_model.scored(nothing, None),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_long_numbers_in_addresses():
    text = "0" * 5000 + "10.0.000255.1 and 10.0.256.1 and " + "9" * 5000 + ".1.1.1"
    assert [(k, text[a:b].lstrip("0")) for k, a, b in personal_data.known_spans(text) if k == 1] == [(1, "10.0.000255.1")]


def test_secrets_in_long_texts(spark):
    # Credentials are made up for this test.
    text = "face 0add beef token=ab " * 40_000 + "AKIA12 AKIAABCDEFGH1234 " + "0123456789abcdef" * 2 + " token: token=Zx81kQ0p"
    start = time.time()
    secrets = secret_scan.scanned(spark.createDataFrame([(text,)], "text string")).first()["secrets"]
    assert [(s["kind"], s["match"]) for s in secrets] == [("access", "AKIAABCDEFGH1234"), ("hex", "0123456789abcdef" * 2), ("assign", "token: token=Zx81kQ0p")]
    assert all(text[s["start"] : s["end"]] == s["match"] for s in secrets) and time.time() - start < 60


def test_counts_of_ten_billion_rows(monkeypatch):
    cells = np.full(2000, 5_000_000)
    matrix = sharding.count_matrix(cells, 24, 1)
    assert (matrix.sum(axis=1) == cells).all() and np.ptp(matrix.sum(axis=0)) <= 1 and matrix.min() >= 0
    monkeypatch.setattr(sharding, "NUMPY_ROWS", 40)
    rng, left = np.random.default_rng(5), np.array([30, 20, 10])
    drawn = Counter(tuple(sharding._draw(rng, left, 12).tolist()) for _ in range(20_000))
    for counts, n in drawn.items():
        expected = 20_000 * math.prod(math.comb(int(a), b) for a, b in zip(left, counts)) / math.comb(60, 12)
        assert abs(n - expected) < 6 * math.sqrt(expected) + 6


def test_a_long_item_changes_no_other_hits(spark):
    # Texts are made up for this test: the short item's words stand far apart in one document.
    rng = random.Random(12)
    words = [f"w{i}" for i in range(3000)]
    short = [" ".join(words[i : i + 2]) for i in range(0, 12, 2)]
    apart = " ".join(pair + " " + " ".join(rng.choice("abcdefgh") for _ in range(200)) for pair in short)
    table = spark.createDataFrame([(1, apart), (2, "x y " + " ".join(short) + " z")], "doc_id long, text string")
    items = [(1, " ".join(short)), (2, " ".join(reversed(words)))]
    for n in (1, 2):
        found = decontamination.contaminated(table, spark.createDataFrame(items[:n], "item_id long, text string")).collect()
        assert [(r["doc_id"], r["item_id"]) for r in found] == [(2, 1)]


def test_usual_transforms_stay_small(monkeypatch):
    rng = np.random.default_rng(5)
    pieces = []
    for _ in range(1_000):
        shared = rng.integers(0, 256, 420, dtype=np.uint8)
        pieces += [np.concatenate([rng.integers(0, 256, 10, dtype=np.uint8), shared, rng.integers(0, 256, 40, dtype=np.uint8)]) for _ in range(2)]
    sizes, starts = [], repeated_text.repeated_starts
    monkeypatch.setattr(repeated_text, "repeated_starts", lambda part, least: sizes.append(sum(len(p) + 1 for p in part)) or starts(part, least))
    found = repeated_text.repeated_ranges(pieces, [40] * len(pieces), 400)
    covered = {i: (min(a for j, a, _ in found if j == i), max(b for j, _, b in found if j == i)) for i in (0, 1, 1999)}
    assert set(covered.values()) == {(10, 430)}
    assert max(sizes) <= 2**19
