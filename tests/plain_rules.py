"""The catalog and enrichment rules restated in plain Python, row by row.

Tests compare the Spark jobs with these brute-force versions on small tables.
Nothing here is optimised: the ranking builds every same-genre pair.
"""

from __future__ import annotations

import datetime as dt
import json
import re

import pandas as pd

COLUMNS = [
    "id",
    "original_language",
    "original_title",
    "overview",
    "popularity",
    "release_date",
    "title",
    "vote_average",
    "vote_count",
]
MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]


def split_record(text: str) -> list[str | None]:
    fields, cur, quoted = [], [], False
    for ch in text:
        if ch == '"':
            quoted = not quoted
            cur.append(ch)
        elif ch == "," and not quoted:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    fields.append("".join(cur))
    out = []
    for f in fields:
        if len(f) >= 2 and f[0] == '"' and f[-1] == '"':
            f = f[1:-1].replace('""', '"')
        out.append(None if f in ("", "NULL", "null") else f)
    return out


def to_long(s):
    if s is None:
        return None, True
    if not re.fullmatch(r"[+-]?[0-9]+", s):
        return None, False
    v = int(s)
    if not -(2**63) <= v < 2**63:
        return None, False
    return v, True


def to_double(s):
    if s is None:
        return None, True
    if not re.fullmatch(r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)", s):
        return None, False
    return float(s), True


def to_date(s):
    if s is None:
        return None, True
    try:
        if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", s):
            return dt.date(int(s[:4]), int(s[5:7]), int(s[8:10])), True
        if re.fullmatch(r"[0-9]{2}/[0-9]{2}/[0-9]{4}", s):
            return dt.date(int(s[6:]), int(s[:2]), int(s[3:5])), True
        m = re.fullmatch(r"([0-9]{2})-([A-Za-z]{3})-([0-9]{4})", s)
        if m and m.group(2).lower() in MONTHS:
            return dt.date(int(m.group(3)), MONTHS.index(m.group(2).lower()) + 1, int(m.group(1))), True
    except ValueError:
        return None, False
    return None, False


def parse_catalog(records: pd.DataFrame):
    """(loaded rows as dicts, rejected (file_name, record_no, text) tuples)."""
    loaded, rejected = [], []
    for r in records.itertuples(index=False):
        if r.record_no <= 1:
            continue
        f = split_record(r.text)
        ok = len(f) == 9
        row = {}
        if ok:
            raw = dict(zip(COLUMNS, f))
            conv = {
                "id": to_long,
                "popularity": to_double,
                "release_date": to_date,
                "vote_average": to_double,
                "vote_count": to_long,
            }
            for c in COLUMNS:
                if c in conv:
                    v, good = conv[c](raw[c])
                    ok = ok and good
                    row[c] = v
                else:
                    row[c] = raw[c]
        if ok:
            loaded.append(row)
        else:
            rejected.append((r.file_name, r.record_no, r.text))
    return loaded, rejected


def _num(v, kind):
    if v is None or isinstance(v, bool):
        return None
    if isinstance(v, str):
        try:
            v = float(v) if kind == "double" else int(v)
        except ValueError:
            return None
    if kind == "long":
        return int(v) if float(v).is_integer() else None
    return float(v)


def flatten_body(body: str):
    """The typed fields of a successful body, or None when it is not a JSON object."""
    try:
        d = json.loads(body)
    except (ValueError, TypeError):
        return None
    if not isinstance(d, dict):
        return None
    rd = d.get("release_date")
    date = to_date(rd)[0] if isinstance(rd, str) and re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", rd) else None
    title = d.get("title")
    status = d.get("status")
    lang = d.get("original_language")
    return {
        "title": title if title is None or isinstance(title, str) else str(title),
        "runtime": _num(d.get("runtime"), "long"),
        "status": status if status is None or isinstance(status, str) else str(status),
        "popularity": _num(d.get("popularity"), "double"),
        "vote_average": _num(d.get("vote_average"), "double"),
        "vote_count": _num(d.get("vote_count"), "long"),
        "release_date": date,
        "original_lang": lang if lang is None or isinstance(lang, str) else str(lang),
        "genres": json.dumps(d.get("genres")),
    }


def enrich(loaded: list[dict], responses: pd.DataFrame) -> dict[int, dict]:
    ids = {r["id"] for r in loaded if r["id"] is not None}
    best = {}
    for r in responses.drop_duplicates("response_id").itertuples(index=False):
        if r.movie_id not in ids:
            continue
        key = (r.fetched_at, r.response_id)
        if r.movie_id not in best or key > best[r.movie_id][0]:
            best[r.movie_id] = (key, r)
    out = {}
    for mid, (_, r) in best.items():
        if r.status_code == 200 and r.body is not None:
            flat = flatten_body(r.body)
            if flat is not None:
                flat["raw_payload"] = r.body
                out[mid] = flat
    return out


def primary_genre(genres_text):
    if genres_text is None:
        return "Unknown"
    g = json.loads(genres_text)
    if isinstance(g, list) and g and isinstance(g[0], dict) and isinstance(g[0].get("name"), str):
        return g[0]["name"]
    return "Unknown"


def runtime_bucket(rt):
    if rt is None:
        return "unknown"
    if rt < 80:
        return "short"
    if rt <= 120:
        return "medium"
    return "long"


def features(loaded: list[dict], enriched: dict[int, dict]) -> list[dict]:
    rows = []
    for m in loaded:
        e = enriched.get(m["id"]) if m["id"] is not None else None
        e = e or {}

        def pick(api, own):
            return e.get(api) if e.get(api) is not None else m[own]

        rows.append(
            {
                "movie_id": m["id"],
                "title": pick("title", "title"),
                "original_language": pick("original_lang", "original_language"),
                "release_year": m["release_date"].year if m["release_date"] else None,
                "runtime": e.get("runtime"),
                "popularity": pick("popularity", "popularity"),
                "vote_average": pick("vote_average", "vote_average"),
                "vote_count": pick("vote_count", "vote_count"),
                "primary_genre": primary_genre(e.get("genres")) if e else "Unknown",
                "runtime_bucket": runtime_bucket(e.get("runtime")),
            }
        )
    return rows


def _desc_nulls_first(v):
    return (0, 0) if v is None else (1, -v)


def similar(rows: list[dict], k: int = 10) -> list[tuple]:
    """Every same-genre pair ranked per movie; the first k per movie_id."""
    by_genre: dict[str, list[dict]] = {}
    for r in rows:
        if r["movie_id"] is not None and r["primary_genre"] is not None:
            by_genre.setdefault(r["primary_genre"], []).append(r)
    per_movie: dict[int, list] = {}
    for members in by_genre.values():
        for a in members:
            for b in members:
                if a["movie_id"] == b["movie_id"]:
                    continue
                yd = None
                if a["release_year"] is not None and b["release_year"] is not None:
                    yd = abs(a["release_year"] - b["release_year"])
                key = (
                    _desc_nulls_first(b["vote_average"]),
                    _desc_nulls_first(b["popularity"]),
                    (1, 0) if yd is None else (0, yd),
                    b["movie_id"],
                )
                pair = (a["movie_id"], a["title"], b["movie_id"], b["title"], a["primary_genre"], yd, b["vote_average"], b["popularity"])
                per_movie.setdefault(a["movie_id"], []).append((key, pair))
    out = []
    for pairs in per_movie.values():
        pairs.sort(key=lambda x: x[0])
        out.extend(p for _, p in pairs[:k])
    return out
