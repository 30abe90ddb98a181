"""Spelling variants, sequence packing and ranked search against brute-force answers on made-up texts."""

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from reelrank.llm import ranked_search, spelling, swap_packing

SCHEMA = "doc_id long, text string, word string, sequence_id long, rank int, _part int"


def _texts() -> list[tuple[int | None, str | None]]:
    rng = random.Random(23)
    vocabulary = ["".join(rng.choice("abcdé") for _ in range(rng.randint(3, 8))) for _ in range(300)]
    rows: list[tuple[int | None, str | None]] = []
    for i in range(80):
        words = [rng.choice(vocabulary[: rng.choice([20, 300])]) for _ in range(rng.randint(1, 120))]
        rows.append((i, " ".join(w.capitalize() if rng.random() < 0.2 else w for w in words)))
    odd = [None, "", " \n ", "a", "<|endoftext|> a  <|endoftext|>  b", "x" * 3000, "aaaaab " * 3000, "日本語 ÀÉ 12 z", rows[3][1]]
    return [*rows, *[(200 + i, t) for i, t in enumerate(odd)], rows[5], (None, rows[6][1])]


ROWS = _texts()


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "w", 1, 2, 3) for i, t in ROWS], SCHEMA).repartition(3)


def _folded(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def _one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and len(b) - len(a) < 2 and (a[same + 1 :] if len(a) == len(b) else a[same:]) == b[same + 1 :]


@pytest.mark.parametrize(("frequent", "least"), [(200, 5), (3, 5), (3, 2)])
def test_spelling_variants(docs, monkeypatch, frequent, least):
    monkeypatch.setattr(spelling, "FREQUENT", frequent)
    n = Counter(w for _, t in ROWS for w in re.findall("[A-Za-zÀ-ÿ]+", _folded(t)))
    n = {w: c for w, c in n.items() if len(w) >= least and c >= 2}
    near = {w: [x for x in n if _one_edit(w, x)] for w in n}
    assert sum(map(len, near.values())) > 50
    form = {w: min(own, key=lambda x: (-n[x], x), default=None) for w, own in near.items()}
    form = {w: x if x and n[x] >= 2 * n[w] else None for w, x in form.items()}
    want = set()
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        want.add((w, n[w], len(near[w]), form[w], n.get(form[w]), root))
    assert sum(x[3] is not None for x in want) > 10
    found = spelling.variants(spelling.word_counts(docs, least, 2)).collect()
    assert len(found) == len(want) and {tuple(r) for r in found} == want


def _sequences(rows) -> dict[int, list]:
    out: dict[int, list] = {}
    for r in rows:
        out.setdefault(r["sequence_id"], []).append((r["offset"], len(r["ids"]) // 4))
    return out


def test_packed_pieces_spell_the_documents(docs):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = swap_packing.packed(docs, capacity=64).collect()
    for own in _sequences(rows).values():
        at = 0
        for offset, size in sorted(own):
            assert offset == at
            at += size
        assert at <= 64
    parts: dict = {}
    for r in rows:
        ids = np.frombuffer(r["ids"], dtype="<u4").tolist()
        assert len(ids) == 64 or r["piece"] == 0
        parts.setdefault((r["doc_id"], r["start"], r["piece"]), []).append(ids)
    whole: dict = {}
    for (doc, start, piece), copies in sorted(parts.items(), key=lambda x: (x[0][0] or -1, x[0][2])):
        own = whole.setdefault(doc, [])
        assert start == len(own) and all(ids == copies[0] for ids in copies)
        own += copies[0]
    assert whole == {i: [*plain.encode(t or "", add_special_tokens=False).ids, 0] for i, t in ROWS}
    copies = Counter(i for i, _ in ROWS)
    assert Counter(r["doc_id"] for r in rows if r["piece"] == 0) == copies
    assert len(_sequences(rows)) <= 1.02 * sum(len(r["ids"]) // 4 for r in rows) / 64 + 1


def test_local_search_empties_sequences():
    rng = random.Random(2)
    for sizes in ([rng.randint(1, 100) for _ in range(400)], [60] * 40 + [40] * 40, [70] * 30, [], [100, 1], [rng.randint(20, 45) for _ in range(300)]):
        rows = swap_packing.packed_rows(sizes, 100)
        assert sorted(p for own in rows for p in own) == list(range(len(sizes)))
        assert all(sum(sizes[p] for p in own) <= 100 for own in rows)
        assert len(rows) <= len(swap_packing.Shelves(sizes, 100).rows)
    mixed_up = [31, 33, 36] * 50
    rng.shuffle(mixed_up)
    assert len(swap_packing.packed_rows(mixed_up, 100)) < len(swap_packing.Shelves(mixed_up, 100).rows)


@pytest.mark.parametrize(("tile_terms", "tile_docs", "pass_items"), [(4096, 1024, 512), (7, 5, 3)])
def test_ranked_search(spark, docs, monkeypatch, tile_terms, tile_docs, pass_items):
    for name, value in (("TILE_TERMS", tile_terms), ("TILE_DOCS", tile_docs), ("PASS_ITEMS", pass_items)):
        monkeypatch.setattr(ranked_search, name, value)
    items = [(i, ROWS[i][1][:60]) for i in range(6)] + [(7, None), (8, "日本語 12 nowhere"), (9, "?!"), (1, ROWS[1][1][:60]), (2, "12")]
    terms = [re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", _folded(t)) for _, t in ROWS]
    filled, total = sum(map(bool, terms)), sum(map(len, terms))
    holding = Counter(t for own in terms for t in set(own))
    want = set()
    for item in {i for i, _ in items}:
        asked = {t for i, text in items if i == item for t in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", _folded(text))}
        scores = []
        for (doc, _), own in zip(ROWS, terms):
            m, tf = 10 + 90 * len(own) * filled // total, Counter(own)
            score = sum(math.floor(1000 * math.log((2 * filled + 2) / (2 * holding[t] + 1))) * (10**9 * tf[t] // (1000 * tf[t] + 8 * m)) for t in asked if tf[t])
            scores += [(-score, doc is not None, doc or 0)] if score else []
        want |= {(item, rank + 1, doc if known else None, -score) for rank, (score, known, doc) in enumerate(sorted(scores)[:4])}
    found = ranked_search.ranked(docs, spark.createDataFrame(items, "item_id long, text string"), 4).collect()
    assert len(found) == len(want) and {tuple(r) for r in found} == want


def test_empty_tables(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    items = spark.createDataFrame([(1, "word")], "item_id long, text string")
    results = [
        spelling.variants(spelling.word_counts(nothing)),
        swap_packing.packed(nothing),
        ranked_search.ranked(nothing, items),
        ranked_search.ranked(nothing, items.limit(0)),
    ]
    assert [r.count() for r in results] == [0] * len(results)
