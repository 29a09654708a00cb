"""Learns from labelled documents how good a text is, and scores every text.

Statistics of a text (shares of kinds of characters, repetition, lengths) pass through random
Fourier features, whose inner products approximate a Gaussian kernel.  Ridge regression on
them needs only sums over the labelled rows, which each partition adds up by itself.  Isotonic
regression turns the outcome into the share of good texts among those scored alike.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.columns import read_table, text_of
from tidemark.session import ensure_checkpoint_dir

FEATURES = 384
RIDGE = 1e-3
#: Kinds of characters by their UTF-8 bytes; the last kind holds what no other one has.
BYTE_KINDS = (b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\r", b"\n",
              b".", b",;:", b"!?", b"'\"()-", b"|", b"#$%&*+/<=>@[\\]^_`{}~", bytes(range(128, 192)))


def _byte_kind() -> np.ndarray:
    kinds = np.full(256, len(BYTE_KINDS))
    for kind, octets in enumerate(BYTE_KINDS):
        kinds[list(octets)] = kind
    return kinds


BYTE_KIND = _byte_kind()


def statistics(text: str) -> np.ndarray:
    """Numbers that describe a text's form: none depends on its subject."""
    octets = np.bincount(np.frombuffer(text.encode(), np.uint8), minlength=256)
    kinds = np.bincount(BYTE_KIND, weights=octets, minlength=len(BYTE_KINDS) + 1)
    words, lines = text.split(), text.split("\n")
    counts = Counter(words)
    n = max(len(words), 1)
    return np.array([
        *np.sqrt(kinds / max(len(text), 1)), np.log1p(len(text)), np.log1p(len(words)),
        len(text) / n, len(counts) / n, max(counts.values(), default=0) / n,
        len(set(lines)) / len(lines), np.log1p(len(text) / len(lines))])


N_STATISTICS = len(statistics(""))


class Model:
    """Random Fourier features of standardised statistics, weights, and a calibration curve."""

    def __init__(self, mean: np.ndarray, scale: np.ndarray, seed: int) -> None:
        chance = np.random.default_rng(seed)
        self.mean, self.scale = mean, scale
        self.directions = chance.normal(size=(N_STATISTICS, FEATURES)) / np.sqrt(N_STATISTICS)
        self.phases = chance.uniform(0, 2 * np.pi, FEATURES)
        self.weights = np.zeros(FEATURES + 1)
        self.curve = np.array([0.0, 1.0]), np.array([0.0, 1.0])

    def features(self, rows: np.ndarray) -> np.ndarray:
        clipped = np.clip((rows - self.mean) / self.scale, -8, 8)
        waves = np.cos(clipped @ self.directions + self.phases) * np.sqrt(2 / FEATURES)
        return np.hstack([waves, np.ones((len(rows), 1))])

    def raw(self, rows: np.ndarray) -> np.ndarray:
        return self.features(rows) @ self.weights

    def score(self, rows: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(rows), *self.curve)


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The non-decreasing sequence nearest to ``values``: neighbours out of order share their mean."""
    blocks: list[list[float]] = []  # mean, weight, number of values
    for value, weight in zip(values.tolist(), weights.tolist()):
        blocks.append([value, weight, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            mean, weight, n = blocks.pop()
            last = blocks[-1]
            last[0] = (last[0] * last[1] + mean * weight) / (last[1] + weight)
            last[1], last[2] = last[1] + weight, last[2] + n
    return np.repeat([b[0] for b in blocks], [int(b[2]) for b in blocks])


def _per_partition(rows: DataFrame, summed: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over partitions of what ``summed`` makes of their (statistics, labels)."""
    def partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = 0.0
        for batch in batches:
            if len(batch):
                total = total + summed(np.stack(batch["statistics"]), batch["label"].to_numpy(float))
        if isinstance(total, np.ndarray):
            yield pd.DataFrame({"total": [total.astype("<f8").tobytes()]})

    found = rows.mapInPandas(partition, "total binary").collect()
    return sum(np.frombuffer(row["total"], "<f8") for row in found)


def fit(df: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
        label_column: str = "quality", max_rows: int = 40_000, seed: int = 7) -> Model | None:
    """A model of the 0/1 label, from about ``max_rows`` labelled texts at most.

    Beyond that number the rows are drawn by a hash of their id, so the result repeats.
    Unlabelled rows and null ids are left out; without any labelled text there is no model.
    """
    labelled = labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label")).dropna()
    share = min(1.0, max_rows / max(labelled.count(), 1))
    drawn = labelled.where(F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(1_000_000)) < int(share * 1_000_000))

    @F.pandas_udf("array<double>")
    def described(texts: pd.Series) -> pd.Series:
        return pd.Series([statistics(text) for text in texts])

    texts = df.select(F.col(id_column).alias("id"), text_of(text_column).alias("text"))
    # At most max_rows ids and labels are broadcast, about half a megabyte.
    rows = (texts.join(F.broadcast(drawn), "id").select("id", described("text").alias("statistics"), "label")
            .checkpoint().coalesce(8))
    moments = _per_partition(rows, lambda x, y: np.concatenate([[len(x)], x.sum(0), (x * x).sum(0)]))
    if not isinstance(moments, np.ndarray):
        return None
    mean, square = np.split(moments[1:] / moments[0], 2)
    model = Model(mean, np.sqrt(np.maximum(square - mean**2, 0)) + 1e-3, seed)

    def equations(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        z = model.features(x)
        return np.hstack([z.T @ z, (z.T @ y)[:, None]]).ravel()

    sums = _per_partition(rows, equations).reshape(FEATURES + 1, FEATURES + 2)
    penalty = np.eye(FEATURES + 1) * RIDGE * moments[0] / FEATURES
    model.weights = np.linalg.solve(sums[:, :-1] + penalty, sums[:, -1])

    edges = np.linspace(-0.5, 1.5, 401)

    def binned(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        raw = np.clip(model.raw(x), edges[0], edges[-1])
        return np.concatenate([np.histogram(raw, edges, weights=w)[0] for w in (np.ones_like(y), y, raw)])

    n, good, raw = np.split(_per_partition(rows, binned), 3)
    used = n > 0
    model.curve = raw[used] / n[used], isotonic(good[used] / n[used], n[used])
    return model


def quality_scores(df: DataFrame, model: Model | None, text_column: str = "text",
                   threshold: float = 0.3) -> DataFrame:
    """``df`` with ``score`` (0 to 1, higher: more likely good) and ``predicted`` (1 from ``threshold`` on).

    Null and empty texts are scored as empty ones.  Columns of those names are replaced.
    Without a model every text scores 1, so that nothing is rejected unseen.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)  # about 100 kB

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            if shared.value is None or not len(texts):
                yield pd.Series(np.ones(len(texts)))
            else:
                yield pd.Series(shared.value.score(np.stack([statistics(text) for text in texts])))

    return df.withColumn("score", score(text_of(text_column))).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))


def is_held_out(id_column: str = "doc_id"):
    """A fifth of all ids, by checksum, whose labels are never learned from."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % 5 == 0


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality score of every document, learned from the labels that are not held out."""
    ensure_checkpoint_dir(spark)
    docs = read_table(spark, root, "documents")
    model = fit(docs, read_table(spark, root, "labels").where(~is_held_out()))
    return quality_scores(docs.select("doc_id", "text"), model).select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted")
