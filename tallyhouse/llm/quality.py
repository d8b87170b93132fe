"""A learned quality score for documents.

A document is described by statistics of its characters, words and lines.
Random Fourier features of them approximate a Gaussian kernel, a ridge
regression on the features is fitted from normal equations that every
partition sums on its own, and isotonic regression turns its output into the
share of good documents at that output.

The fit uses at most ``max_rows`` labelled documents, those with the lowest
hash of their key; scoring covers every document.  A quarter of the labelled
documents is kept from the ridge fit and calibrates it.

Defined results: a null text counts as empty, and an empty text has a score
like any other; repeated rows get equal scores; without labelled documents
every score is 0.5; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.hashing import few_texts
from tallyhouse.session import run_folder

_GROUPS = (
    b"abcdefghijklmnopqrstuvwxyz",
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b" \t\r\x0b\x0c",
    b"\n",
    b".,;:",
    b"!?",
    b"'\"()-",
    b"#*$%&",
    b"|<>[]{}",
    b"/\\=_+~^@`",
    bytes(range(128, 256)),
)
_CLASS = np.zeros((256, len(_GROUPS)))
for _k, _group in enumerate(_GROUPS):
    _CLASS[list(_group), _k] = 1
N_STATISTICS = len(_GROUPS) + 9
# Documents of this score or more count as good.
GOOD = 0.7
AT_ONCE = 1 << 20
ROWS = 512


def statistics(texts: list[str | None]) -> np.ndarray:
    """A row of ``N_STATISTICS`` numbers for each text."""
    out = np.zeros((len(texts), N_STATISTICS))
    for row, text in zip(out, texts, strict=True):
        if not text:
            continue
        raw = text.encode()
        count = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
        words, lines = text.split(), text.split("\n")
        distinct = set(words)
        n = max(1, len(words))
        row[: len(_GROUPS)] = np.sqrt(count @ _CLASS / len(raw))
        row[len(_GROUPS) :] = (
            np.log1p(len(words)),
            np.log1p(len(raw) / n),
            len(distinct) / n,
            (1 - len(distinct) / n) / np.log1p(n),
            len(set(lines)) / len(lines),
            np.log1p(n / len(lines)),
            text.count(" | ") / n,
            sum(map(len, distinct)) / max(1, len(distinct)) / 10,
            len(words) < 20,
        )
    return out


@dataclass(frozen=True)
class QualityModel:
    """A fitted score: scaling, random Fourier features, ridge weights and calibration steps."""

    centre: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    steps: np.ndarray
    shares: np.ndarray

    @property
    def learnt(self) -> bool:
        """Whether there were labels to learn from; if not, every score is 0.5."""
        return bool(self.weights.any())

    def features(self, rows: np.ndarray) -> np.ndarray:
        scaled = np.clip((rows - self.centre) / self.scale, -6, 6)
        waves = np.cos(scaled @ self.directions + self.phases) * np.sqrt(2 / len(self.phases))
        return np.hstack([waves, scaled / 10, np.ones((len(rows), 1))])

    def raw(self, rows: np.ndarray) -> np.ndarray:
        return self.features(rows) @ self.weights

    def score(self, rows: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(rows), self.steps, self.shares)


def isotonic(values: np.ndarray, good: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rising shares of ``good`` in ``count`` over ascending ``values``, by pooling adjacent violators."""
    blocks: list[list[float]] = []
    for value, g, n in zip(values, good, count, strict=True):
        blocks.append([value * n, g, n])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][2] >= blocks[-1][1] * blocks[-2][2]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last, strict=True)]
    pooled = np.array(blocks)
    return pooled[:, 0] / pooled[:, 2], pooled[:, 1] / pooled[:, 2]


def fit(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    n_features: int = 256,
    width: float = 3.0,
    ridge: float = 1e-3,
    parts: int = 16,
    seed: int = 7,
) -> QualityModel:
    """Fits the score on ``docs`` (``doc_id``, ``text``) with ``labels`` (``doc_id``, ``quality`` 0 or 1).

    ``width`` is the kernel's width in standard deviations.  The driver gets
    ``parts`` summed matrices, whatever the number of documents.
    """
    spark = docs.sparkSession
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(
        F.max("quality").cast("double").alias("quality")
    )
    # max_rows bounds this side, so it can be sent to every executor.
    chosen = F.broadcast(known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    sample = docs.select("doc_id", "text").join(chosen, "doc_id").select(F.col("doc_id").cast("long"), "quality", "text")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in few_texts(batches, AT_ONCE):
            described = pa.array(list(statistics(texts)), pa.list_(pa.float64()))
            yield rows.select(["doc_id", "quality"]).append_column("row", described)

    folder = run_folder(spark, "quality-sample")
    sample.mapInArrow(describe, "doc_id long, quality double, row array<double>").withColumn(
        "calibrates", F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(4)) == 0
    ).write.parquet(folder)
    rows = spark.read.schema("doc_id long, quality double, row array<double>, calibrates boolean").parquet(folder)

    moments = rows.select(
        *(F.avg(F.col("row")[i]).alias(f"m{i}") for i in range(N_STATISTICS)),
        *(F.stddev_pop(F.col("row")[i]).alias(f"s{i}") for i in range(N_STATISTICS)),
    ).first()
    centre = np.array([moments[i] or 0.0 for i in range(N_STATISTICS)])
    scale = np.maximum([moments[N_STATISTICS + i] or 0.0 for i in range(N_STATISTICS)], 1e-3)
    random = np.random.default_rng(seed)
    start = QualityModel(
        centre,
        scale,
        random.normal(size=(N_STATISTICS, n_features)) / (width * np.sqrt(N_STATISTICS / 4)),
        random.uniform(0, 2 * np.pi, n_features),
        np.zeros(0),
        np.array([0.0]),
        np.array([0.5]),
    )

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = 0
        for batch in batches:
            if len(batch):
                x = start.features(np.stack(batch["row"]))
                total = total + x.T @ np.column_stack([x, batch["quality"]])
        if not isinstance(total, int):
            yield pd.DataFrame({"total": [total.ravel()]})

    summed = rows.where("not calibrates").repartition(parts).mapInPandas(sums, "total array<double>").collect()
    if not summed:
        return QualityModel(
            start.centre, start.scale, start.directions, start.phases,
            np.zeros(n_features + N_STATISTICS + 1), start.steps, start.shares,
        )
    size = n_features + N_STATISTICS + 1
    total = sum(np.array(row["total"]) for row in summed).reshape(size, size + 1)
    weights = np.linalg.solve(total[:, :-1] + ridge * total[-1, -2] * np.eye(size) / size, total[:, -1])
    ridged = QualityModel(start.centre, start.scale, start.directions, start.phases, weights, start.steps, start.shares)

    def outputs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                raw = np.clip(ridged.raw(np.stack(batch["row"])), -1, 2)
                yield pd.DataFrame({"step": np.round(raw * 500) / 500, "quality": batch["quality"]})

    # At most 1501 steps reach the driver.
    steps = (
        rows.where("calibrates")
        .mapInPandas(outputs, "step double, quality double")
        .groupBy("step")
        .agg(F.sum("quality").alias("good"), F.count("*").alias("n"))
        .toPandas()
        .sort_values("step")
    )
    if steps.empty:
        values, shares = np.array([0.0, 1.0]), np.array([0.0, 1.0])
    else:
        values, shares = isotonic(steps["step"].to_numpy(), steps["good"].to_numpy(), steps["n"].to_numpy())
    return QualityModel(start.centre, start.scale, start.directions, start.phases, weights, values, shares)


def with_scores(docs: DataFrame, model: QualityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with the score of each whole text, 0 to 1; a column named ``score_col`` is replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        # Some hundred texts at a time, since each has hundreds of features.
        parts = (texts.slice(start, ROWS).to_pylist() for start in range(0, len(texts), ROWS))
        scores = [shared.value.score(statistics(part)) for part in parts]
        return pa.array(np.concatenate(scores) if scores else [], pa.float64())

    return docs.withColumn(score_col, score(F.col(f"`{text_col}`")))
