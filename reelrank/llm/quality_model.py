"""Document quality by attention over passages, learned from document labels.

A document is a bag of passages with one label for the whole. Each passage is
described by the make-up of its characters and by how its words repeat, encoded
by a small network, and given a learned, gated attention weight. The document's
score comes from the weighted sum of its passages, so a junk stretch in a long
text counts even though no passage is labelled.

Only the text is scored. The network is fitted on the driver to a bounded sample
of labelled documents; scoring then runs over all documents without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.words import Texts, int_lists, slices, words

PASSAGE_WORDS = 64
# Labelled documents that the model is fitted to, at most.
TRAINING_DOCS = 2500


def _bytes(chars: bytes) -> np.ndarray:
    table = np.zeros(256, dtype=np.int64)
    table[list(chars)] = 1
    return table


KINDS = np.stack(
    [
        _bytes(bytes(range(65, 91))),
        _bytes(bytes(range(97, 123))),
        _bytes(b"0123456789"),
        _bytes(b".,;:"),
        _bytes(b"!?"),
        _bytes(b"#*$%&<>"),
        _bytes(b"|"),
        _bytes(b"\n"),
        _bytes(b"\"'()[]{}/\\=_-+@~^`"),
        _bytes(bytes(range(0xC0, 0x100))),
    ]
)
BACK = (1, 2, 4, 8)
FEATURES = len(KINDS) + len(BACK) + 3


def passages(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Feature rows of all passages and each text's first passage; every text has at least one."""
    found = words(texts)
    hashes = found.hashes(texts)
    total = np.diff(found.first)
    counts = np.maximum(1, -(-total // PASSAGE_WORDS))
    first = np.concatenate([[0], np.cumsum(counts)])
    text = np.repeat(np.arange(len(texts)), counts)
    nth = np.arange(first[-1]) - first[text]
    begin = found.first[text] + nth * PASSAGE_WORDS
    end = np.minimum(begin + PASSAGE_WORDS, found.first[text + 1])
    size = np.maximum(end - begin, 0)
    ends = np.append(found.ends, 0)
    starts = np.append(found.starts, 0)
    a = np.where(size > 0, starts[begin], 0)
    b = np.where(size > 0, ends[end - 1], 0)

    columns = []
    length = np.maximum(b - a, 1)
    for kind in KINDS:
        sums = np.concatenate([[0], np.cumsum(kind[texts.data])])
        columns.append(np.sqrt((sums[b] - sums[a]) / length))
    for back in BACK:
        same = np.zeros(len(hashes) + 1)
        if len(hashes) > back:
            same[back + 1 :] = hashes[back:] == hashes[:-back]
        sums = np.cumsum(same)
        low = np.minimum(begin + back, end)
        columns.append((sums[end] - sums[low]) / np.maximum(size, 1))
    columns += [np.log1p(size) / 4, np.log1p(total[text]) / 8, length / np.maximum(size, 1) / 10]
    return np.stack(columns, axis=1).astype(np.float32), first


@dataclass
class AttentionModel:
    """Passage encoder, gated attention and output layer."""

    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    def _forward(self, x: np.ndarray, first: np.ndarray, w: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
        bag = np.repeat(np.arange(len(first) - 1), np.diff(first))
        h = np.tanh(x @ w["encode"] + w["encode_bias"])
        look, gate = np.tanh(h @ w["look"]), 1 / (1 + np.exp(-(h @ w["gate"])))
        raw = (look * gate) @ w["attend"]
        e = np.exp(raw - np.maximum.reduceat(raw, first[:-1])[bag])
        attention = e / np.add.reduceat(e, first[:-1])[bag]
        pooled = np.add.reduceat(attention[:, None] * h, first[:-1], axis=0)
        score = 1 / (1 + np.exp(-np.clip(pooled @ w["out"] + w["out_bias"], -30, 30)))
        return {"bag": bag, "h": h, "look": look, "gate": gate, "attention": attention, "pooled": pooled, "score": score}

    def score(self, x: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Probability of good quality per document."""
        return self._forward((x - self.mean) / self.scale, first, self.weights)["score"]

    @classmethod
    def fitted(cls, x: np.ndarray, first: np.ndarray, y: np.ndarray, hidden: int = 24, steps: int = 250, seed: int = 7) -> AttentionModel:
        """Fit to labels ``y`` (0 or 1) by full-batch Adam on the cross-entropy."""
        rng = np.random.default_rng(seed)
        mean, scale = x.mean(axis=0), x.std(axis=0) + 1e-3
        shapes = {"encode": (x.shape[1], hidden), "encode_bias": (hidden,), "look": (hidden, 8), "gate": (hidden, 8), "attend": (8,), "out": (hidden,), "out_bias": (1,)}
        w = {k: rng.normal(0, 0.3, s) if "bias" not in k else np.zeros(s) for k, s in shapes.items()}
        model = cls(mean, scale, w)
        x = (x - mean) / scale
        m, v = ({k: np.zeros_like(a) for k, a in w.items()} for _ in range(2))
        for step in range(1, steps + 1):
            f = model._forward(x, first, w)
            bag, h, look, gate, attention = f["bag"], f["h"], f["look"], f["gate"], f["attention"]
            error = (f["score"] - y) / len(y)
            pooled = np.outer(error, w["out"])[bag]
            gain = (pooled * h).sum(axis=1)
            raw = attention * (gain - np.add.reduceat(attention * gain, first[:-1])[bag])
            by_look = raw[:, None] * w["attend"] * gate * (1 - look**2)
            by_gate = raw[:, None] * w["attend"] * look * gate * (1 - gate)
            hidden_error = attention[:, None] * pooled + by_look @ w["look"].T + by_gate @ w["gate"].T
            inner = hidden_error * (1 - h**2)
            slopes = {
                "encode": x.T @ inner,
                "encode_bias": inner.sum(axis=0),
                "look": h.T @ by_look,
                "gate": h.T @ by_gate,
                "attend": (look * gate).T @ raw,
                "out": f["pooled"].T @ error,
                "out_bias": error.sum(keepdims=True),
            }
            for k, g in slopes.items():
                g = g + 1e-5 * w[k]
                m[k], v[k] = 0.9 * m[k] + 0.1 * g, 0.99 * v[k] + 0.01 * g * g
                w[k] -= 0.02 * (m[k] / (1 - 0.9**step)) / (np.sqrt(v[k] / (1 - 0.99**step)) + 1e-8)
        return model


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, texts in slices(batch["text"]):
            x, first = passages(texts)
            rows = [x[a:b].ravel() for a, b in zip(first[:-1], first[1:])]
            yield pa.RecordBatch.from_arrays([batch["quality"].slice(at, len(texts)), int_lists(rows, np.float32)], names=["quality", "x"])


def fitted(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCS) -> AttentionModel | None:
    """A model for ``docs`` (doc_id, text) fitted to ``labels`` (doc_id, quality).

    At most ``most`` labelled documents are used, chosen by a hash of doc_id.
    Without labels of both kinds there is nothing to learn: None.
    """
    known = labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").cast("int").alias("quality"))
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    rows = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id")
    # A repeated doc_id counts once, so that memory and its weight in the fit stay bounded.
    rows = rows.groupBy("doc_id").agg(F.min_by("text", F.xxhash64("text")).alias("text"), F.min("quality").alias("quality"))
    sample = rows.mapInArrow(_features, "quality int, x array<float>").collect()
    sample.sort(key=lambda r: (r["quality"], len(r["x"]), r["x"]))
    y = np.array([r["quality"] for r in sample], dtype=float)
    if len(np.unique(y)) < 2:
        return None
    bags = [np.array(r["x"], dtype=np.float32).reshape(-1, FEATURES) for r in sample]
    return AttentionModel.fitted(np.concatenate(bags), np.concatenate([[0], np.cumsum([len(b) for b in bags])]), y)


def scored(docs: DataFrame, model: AttentionModel | None, column: str = "score") -> DataFrame:
    """``docs`` with the model's probability (0 to 1) that the text is of good quality.

    NULL and empty texts are one passage without words and get that passage's
    score. Without a model every score is 1: nothing speaks against a document.
    An input column named like the result is replaced.
    """
    keep = [c for c in docs.columns if c.lower() != column.lower()]
    if model is None:
        return docs.select(*keep, F.lit(1.0).alias(column))

    def score(texts_in: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column_in in texts_in:
            out = [model.score(*passages(texts)) for _, texts in slices(column_in)]
            yield pa.array(np.concatenate(out) if out else np.zeros(0), pa.float64())

    return docs.select(*keep, F.arrow_udf(score, "double")(F.col("text")).alias(column))
