"""Scores text quality by how well good and bad examples help to compress it.

Two zstandard dictionaries are trained, one on good and one on bad labelled
texts. Each text is compressed with both, in blocks, so that a long text
cannot serve as its own dictionary. The difference of the two sizes over
their sum tells which examples a block resembles. The mean and the worst
block of a text are calibrated to a probability on labelled texts that did
not go into the dictionaries.

Defined results: a null or empty text has no blocks and scores like a text
that resembles both kinds alike. Without labels of both classes there are no
dictionaries and every text gets the same score. Repeated rows score alike.
An existing ``quality`` column is replaced.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refillwise.llm.labels import MAX_LABELLED, fit_logistic, labelled_texts, logistic

BLOCK = 2048
DICTIONARY_BYTES = 112_640
MAX_SAMPLES = 3_000
LEVEL = 3


def train_dictionary(samples: list[bytes], size: int = DICTIONARY_BYTES) -> bytes:
    """A zstandard dictionary; the samples themselves where there are too few."""
    total = sum(map(len, samples))
    try:
        return zstandard.train_dictionary(min(size, max(256, total // 8)), samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:size]


def blocks(text: str) -> list[bytes]:
    raw = text.encode("utf-8", "surrogatepass")
    return [raw[i:i + BLOCK] for i in range(0, len(raw), BLOCK)]


class Compressors:
    """Compressors for good and bad text, made once per task."""

    def __init__(self, good: bytes, bad: bytes):
        self.pair = [zstandard.ZstdCompressor(level=LEVEL, dict_data=zstandard.ZstdCompressionDict(d),
                                              write_content_size=False, write_dict_id=False)
                     for d in (good, bad)] if good and bad else None

    def features(self, text: str) -> list[float]:
        """Mean and largest normalised size difference; positive is like bad text."""
        if not self.pair or not text:
            return [0.0, 0.0]
        good, bad = self.pair
        parts = blocks(text)
        sizes = np.array([(len(good.compress(b)), len(bad.compress(b))) for b in parts], dtype=float)
        each = (sizes[:, 0] - sizes[:, 1]) / sizes.sum(axis=1)
        weight = np.array([len(b) for b in parts], dtype=float)
        return [float(100 * each @ weight / weight.sum()),
                float(100 * (each * np.minimum(1, weight / (BLOCK / 4))).max())]


class QualityModel:
    """The two dictionaries and the calibration of a text's features."""

    def __init__(self, good: bytes, bad: bytes, weights: np.ndarray):
        self.good, self.bad, self.weights = good, bad, weights

    @classmethod
    def fit(cls, docs: DataFrame, labels: DataFrame, usable: Column | None = None,
            label: str = "quality", max_rows: int = MAX_LABELLED, max_samples: int = MAX_SAMPLES,
            doc_id: str = "doc_id", text: str = "text") -> QualityModel:
        """Learn from at most ``max_rows`` labelled documents.

        Half of them give the dictionaries, at most ``max_samples`` blocks of
        text for each; the other half calibrates.
        """
        texts = labelled_texts(docs, labels, label, F.lit(True) if usable is None else usable,
                               max_rows, doc_id, text)
        half = F.pmod(F.xxhash64(F.lit("half"), "doc"), F.lit(2))
        starts = F.sequence(F.lit(1), F.greatest(F.length("text"), F.lit(1)), F.lit(BLOCK))
        pieces = (texts.where(half == 0).select("label", "text", F.explode(starts).alias("at"))
                  .select("label", F.substr("text", F.col("at"), F.lit(BLOCK)).alias("piece"))
                  .where(F.length("piece") > 0).distinct())
        dictionaries = []
        for kind in (1, 0):
            rows = (pieces.where(F.col("label") == kind)
                    .orderBy(F.xxhash64("piece"), "piece").limit(max_samples).collect())
            samples = [r["piece"].encode("utf-8", "surrogatepass") for r in rows]
            dictionaries.append(train_dictionary(samples) if samples else b"")
        model = cls(*dictionaries, np.zeros(3))
        rows = (texts.where(half == 1)
                .select("label", model._udf(lambda x: x, "array<double>", pa.list_(pa.float64()))("text")
                        .alias("x")).collect())
        x = np.array([r["x"] for r in rows], dtype=float).reshape(len(rows), 2)
        model.weights = fit_logistic(x, np.array([r["label"] for r in rows], dtype=float))
        return model

    def _udf(self, finish, spark_type: str, arrow_type: pa.DataType):
        good, bad = self.good, self.bad

        def compress(texts: pa.Array) -> pa.Array:
            sizes = Compressors(good, bad)
            return pa.array([finish(sizes.features(t.as_py() or "")) for t in texts], type=arrow_type)

        compress.__annotations__ = {"texts": pa.Array, "return": pa.Array}
        return F.arrow_udf(compress, spark_type)

    def score(self, text: Column | str) -> Column:
        """The chance that the text would be labelled 1."""
        weights = self.weights
        return self._udf(lambda x: float(logistic(np.array([x]), weights)[0]), "double",
                         pa.float64())(text)


def with_quality(docs: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """``docs`` with a ``quality`` column between 0 and 1."""
    return docs.withColumn("quality", model.score(text))
