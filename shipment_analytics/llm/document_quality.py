"""Document quality by co-training two views.

One classifier sees what a text contains, the other what the page says about
itself (language, source, length). Over several rounds each labels unlabelled
documents it is sure of for the other. Both are then calibrated on labelled
rows they were not trained on, combined, and used to score every document.

Training uses two bounded samples on the driver, one of the documents with
labels and one of those without. Scoring is one pass over the table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shipment_analytics.llm.groups import stored
from shipment_analytics.llm.words import PUNCTUATION, hash_words, slices, split_words, string_buffers
from shipment_analytics.sources.tables import read_table


@dataclass(frozen=True)
class CoTraining:
    """``sample_rows``: documents drawn for training from those with labels, and
    as many again from those without (a little less; all, if there are fewer).
    ``features``: most features of one view. ``sure``: confidence from which a
    view labels documents for the other."""

    sample_rows: int = 20_000
    rounds: int = 3
    features: int = 300
    sure: float = 0.98
    least_score: float = 0.5


def _token(*parts: object) -> int:
    return xxhash.xxh3_64_intdigest(":".join(map(str, parts))) >> 32


def _share(name: str, counts: np.ndarray, lengths: np.ndarray) -> list[int]:
    """A feature for each text by the share of its bytes in a class, in steps finer near zero."""
    steps = np.round(10 * np.sqrt(counts / np.maximum(lengths, 1))).astype(int)
    names = {step: _token(name, step) for step in np.unique(steps).tolist()}
    return [names[step] for step in steps.tolist()]


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text numbers and 32-bit features: the distinct words, and shares of capitals, digits and symbols."""
    bounds, codes, words = split_words(texts, PUNCTUATION)
    hashed = (hash_words(words) >> np.uint64(32)).astype(np.int64)
    owner = np.repeat(np.arange(len(texts)), np.diff(bounds))
    pairs = np.unique((owner << 32) | hashed[codes])
    offsets, data = string_buffers(texts)
    raw = np.frombuffer(data, np.uint8)
    lengths = np.diff(offsets)
    styles = []
    for name, table in _STYLES.items():
        total = np.append(0, np.cumsum(table[raw], dtype=np.int64))
        styles.append(_share(name, total[offsets[1:]] - total[offsets[:-1]], lengths))
    number = np.arange(len(texts))
    owners = np.concatenate([pairs >> 32, *[number] * len(styles)])
    return owners, np.concatenate([pairs & 0xFFFFFFFF, *[np.array(s, np.int64) for s in styles]])


_STYLES = {
    "capitals": np.array([65 <= b <= 90 for b in range(256)]),
    "digits": np.array([48 <= b <= 57 for b in range(256)]),
    "symbols": np.array([b in b"#$%&*+/<=>@\\^_`{|}~!" for b in range(256)]),
    "spaces": np.array([b in b" \t\n\r" for b in range(256)]),
}


def metadata_features(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Text numbers and features from language, source and length."""
    rows = zip(*(batch.column(c).to_pylist() for c in ("lang", "source", "n_chars")))
    tokens = [(_token("lang", a), _token("source", b), _token("chars", (n or 0).bit_length())) for a, b, n in rows]
    return np.repeat(np.arange(len(tokens)), 3), np.array(tokens, np.int64).reshape(-1)


@dataclass
class View:
    """A logistic regression on the presence of a few selected features."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    @staticmethod
    def fit(owners: np.ndarray, tokens: np.ndarray, rows: np.ndarray, good: np.ndarray, limit: int) -> View:
        """Fit on ``rows`` (text numbers) with labels ``good``.

        Features are those whose frequency differs most between the classes,
        by more than four standard errors.
        """
        place = np.full(owners.max(initial=0) + 1, -1, np.int32)
        place[rows] = np.arange(len(rows))
        inside = place[owners] >= 0
        at, encoded = place[owners[inside]], pa.array(tokens[inside]).dictionary_encode()
        names = encoded.dictionary.to_numpy()
        order = np.argsort(names)
        names, codes = names[order].astype(np.int64), np.argsort(order).astype(np.int32)[encoded.indices.to_numpy()]
        del encoded, inside
        n_good, n_bad = good.sum(), (~good).sum()
        prior = float(np.log((n_good + 1) / (n_bad + 1)))
        if not n_good or not n_bad:
            return View(np.zeros(0, np.int64), np.zeros(0), prior)
        with_good, total = np.bincount(codes[good[at]], minlength=len(names)), np.bincount(codes, minlength=len(names))
        rate = total / len(rows)
        error = np.sqrt(np.maximum(rate * (1 - rate), 1e-9) * (1 / n_good + 1 / n_bad))
        distance = np.abs(with_good / n_good - (total - with_good) / n_bad) / error
        chosen = np.sort(np.argsort(-distance, kind="stable")[:limit])
        chosen = chosen[(distance[chosen] > 4) & (total[chosen] >= 5)]
        x = np.zeros((len(rows), len(chosen) + 1))
        x[:, -1] = 1
        column = np.full(len(names), -1)
        column[chosen] = np.arange(len(chosen))
        used = column[codes] >= 0
        x[at[used], column[codes[used]]] = 1
        weights = _logistic(x, good.astype(float))
        return View(names[chosen], weights[:-1], float(weights[-1]))

    def logits(self, owners: np.ndarray, tokens: np.ndarray, count: int) -> np.ndarray:
        if not len(self.features):
            return np.full(count, self.bias)
        total = np.full(count, self.bias)
        for start in range(0, len(tokens), 1 << 20):
            part = slice(start, start + (1 << 20))
            at = np.minimum(np.searchsorted(self.features, tokens[part]), len(self.features) - 1)
            known = self.features[at] == tokens[part]
            total += np.bincount(owners[part][known], self.weights[at[known]], count)
        return total


def _probability(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logits, -50, 50)))


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.1, steps: int = 12) -> np.ndarray:
    """Weights of a ridge-penalised logistic regression, by Newton's method."""
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        p = _probability(x @ weights)
        hessian = (x * np.maximum(p * (1 - p), 1e-6)[:, None]).T @ x + ridge * np.eye(x.shape[1])
        step = np.linalg.solve(hessian, x.T @ (y - p) - ridge * weights)
        weights += step * min(1.0, 5 / max(1e-9, np.abs(step).max()))
        if np.abs(step).max() < 1e-4:
            break
    return weights


@dataclass
class QualityModel:
    """Both views and the weights that combine their calibrated logits."""

    text: View
    metadata: View
    combine: np.ndarray

    def scores(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Probabilities that each row is good: by text, by metadata and by both."""
        views = [self.text.logits(*text_features(batch.column("text")), len(batch)), self.metadata.logits(*metadata_features(batch), len(batch))]
        return _probability(views[0]), _probability(views[1]), _probability(np.stack([*views, np.ones(len(batch))], 1) @ self.combine)


def co_train(views: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, settings: CoTraining) -> QualityModel:
    """Train on features of sampled documents. ``labels``: 1 good, 0 bad, -1 unknown."""
    labelled = np.flatnonzero(labels >= 0)
    held, taught = labelled[::4], np.delete(labelled, np.s_[::4])
    unknown = np.flatnonzero(labels < 0)
    known = [(taught, labels[taught] == 1)] * 2
    models = []
    for turn in range(settings.rounds):
        models = [View.fit(*view, *rows, settings.features) for view, rows in zip(views, known)]
        if turn + 1 == settings.rounds or not len(unknown):
            break
        sure = [_probability(m.logits(*view, len(labels)))[unknown] for m, view in zip(models, views)]
        for own, other in ((0, 1), (1, 0)):
            picked = np.flatnonzero(np.maximum(sure[other], 1 - sure[other]) >= settings.sure)
            known[own] = (np.append(taught, unknown[picked]), np.append(labels[taught] == 1, sure[other][picked] > 0.5))
    combine = np.array([1.0, 0.0, 0.0])
    if len(np.unique(labels[held])) == 2:
        logits = np.stack([*[np.clip(m.logits(*view, len(labels)), -8, 8)[held] for m, view in zip(models, views)], np.ones(len(held))], 1)
        combine = _logistic(logits, (labels[held] == 1).astype(float), ridge=1.0)
    return QualityModel(*models, combine)


def _columns(documents: DataFrame) -> list:
    return [F.col("text"), F.col("lang").cast("string").alias("lang"), F.col("source").cast("string").alias("source"), F.col("n_chars").cast("long").alias("n_chars")]


def _sampled_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in slices(whole, "text"):
            packed = []
            for owners, tokens in (text_features(batch.column("text")), metadata_features(batch)):
                order = np.argsort(owners, kind="stable")
                ends = np.searchsorted(owners[order], np.arange(len(batch) + 1)).tolist()
                values = tokens[order].astype(np.uint32)
                packed.append(pa.array([values[a:z].tobytes() for a, z in zip(ends, ends[1:])], pa.binary()))
            yield pa.record_batch([*packed, batch.column("good")], ["text_features", "metadata_features", "good"])


def _draw(documents: DataFrame, labels: DataFrame, rows: int) -> DataFrame:
    """Up to ``rows`` documents with ``labels(doc_id, good)`` and as many without.

    Ids are drawn first. They are few, so the texts need no shuffle. An id on
    several rows, or a missing one, is drawn by its number of rows, and then
    only some of these rows are taken: every row has the same chance.
    """
    ids = stored(documents.groupBy("doc_id").agg(F.count("*").alias("copies")).join(labels, "doc_id", "left"), "document-labels")
    labelled = F.col("good").isNotNull()
    counts = ids.agg(F.sum(F.when(labelled, F.col("copies"))), F.sum(F.when(~labelled, F.col("copies")))).first()
    # Four standard deviations below the bound, so that chance does not exceed it.
    aim = max(1.0, rows - 4 * rows**0.5)
    shares = [1.0 if (count or 0) <= rows else aim / count for count in counts]
    share = F.when(labelled, shares[0]).otherwise(shares[1])
    drawn = ids.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share * F.col("copies") * (1 << 30))
    drawn = drawn.select(F.col("doc_id").alias("drawn_id"), "good", F.greatest(share, 1 / F.col("copies")).alias("part"))
    found = documents.select("doc_id", *_columns(documents)).join(F.broadcast(drawn), F.col("doc_id").eqNullSafe(F.col("drawn_id")))
    return found.filter(F.rand(0) < F.col("part")).select("text", "lang", "source", "n_chars", "good")


def fit_quality_model(documents: DataFrame, labels: DataFrame, settings: CoTraining = CoTraining()) -> QualityModel:
    """Co-train on samples of ``documents`` with and without ``labels(doc_id, quality, toxic)``.

    A document is good if its quality is 1 and it is not toxic; labels without
    quality are ignored, and repeated ones count by their worst. With labels
    of one class only, or none, every document gets that class's share.
    """
    good = ((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) != 1)).cast("int")
    worst = labels.filter("quality is not null").groupBy("doc_id").agg(F.min(good).alias("good"))
    sample = _draw(documents, worst, settings.sample_rows).mapInArrow(_sampled_features, "text_features binary, metadata_features binary, good int").toArrow()
    views = []
    for name in ("text_features", "metadata_features"):
        offsets, data = string_buffers(sample.column(name).combine_chunks())
        views.append((np.repeat(np.arange(len(sample), dtype=np.int32), np.diff(offsets) // 4), np.frombuffer(data, np.uint32)))
    known = pc.fill_null(sample.column("good"), -1).to_numpy()
    del sample, data
    return co_train(views, known, settings)


def score_documents(documents: DataFrame, model: QualityModel, least_score: float | None = None) -> DataFrame:
    """``documents(text, lang, source, n_chars, ...)`` with the probabilities of being good.

    Adds ``text_score``, ``metadata_score`` and ``score``; input columns with
    these names are replaced. Nulls are values of their own, and an empty or
    null text is judged by its missing words. With ``least_score``, rows that
    score less are left out in the same pass.
    """
    added = ["text_score", "metadata_score", "score"]
    names = [c for c in documents.columns if c not in added]
    # The text goes to the Python workers once, as a field of its row.
    _, *metadata = _columns(documents)
    packed = documents.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("row"), *metadata)
    schema = T.StructType([packed.schema["row"], *[T.StructField(a, T.DoubleType()) for a in added]])
    text = names.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole.append_column("text", whole.column("row").field(text)), "text"):
                scores = model.scores(batch)
                scored = pa.record_batch([batch.column("row"), *map(pa.array, scores)], ["row", *added])
                yield scored if least_score is None else scored.filter(pa.array(scores[-1] >= least_score))

    return packed.mapInArrow(run, schema).select(*[F.col(f"row.`{c}`").alias(c) for c in names], *added)


def keep_good(documents: DataFrame, labels: DataFrame, settings: CoTraining = CoTraining()) -> DataFrame:
    """The rows of ``documents`` that score at least ``least_score``, with their own columns only."""
    names = {c: f"column_{i}" for i, c in enumerate(documents.columns) if c in ("text_score", "metadata_score", "score")}
    scored = score_documents(documents.withColumnsRenamed(names), fit_quality_model(documents, labels, settings), settings.least_score)
    return scored.select(*[F.col(f"`{names.get(c, c)}`").alias(c) for c in documents.columns])


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of every document and whether it is kept."""
    documents, settings = read_table(spark, data_dir, "documents"), CoTraining()
    scored = score_documents(documents, fit_quality_model(documents, read_table(spark, data_dir, "labels"), settings))
    return scored.select("doc_id", "text_score", "metadata_score", "score", (F.col("score") >= settings.least_score).alias("kept"))
