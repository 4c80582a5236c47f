"""Toxic passages by maximum-scoring segment search.

Every word has a score: the log-odds of its use in toxic against clean documents,
smoothed by a Dirichlet prior with the word's share of the whole corpus. A text
becomes a walk over these scores. A linear scan finds all its maximal segments, also
those that follow a higher one before the walk has fallen back. Long clean texts reach high scores
by chance more often, so segment scores are judged by the extreme-value distribution
of the best segment in clean text of that length. A document's score combines the
evidence of all its significant segments and is calibrated on labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forgeline.llm.tables import id_and_text, read_table
from forgeline.llm.words import Words, find_words, slices

# Words are counted in so many hashed classes, which bounds the model's size whatever the corpus.
CLASSES = 1 << 18
# The prior counts each word as if so many more documents, and this share of all that hold it, used it as the corpus does.
PRIOR_DOCUMENTS, PRIOR_SHARE = 5.0, 0.05
# Ordinary words cost a little, so that a segment ends where toxic words end.
DRIFT = 0.5
LARGEST_SCORE = 6.0
# At most about so many labels are used. They are sent to every task, so that no text has to move to its label.
LABELS = 50_000
# At most about so many labelled documents fit the null distribution and the calibration.
CALIBRATION_DOCUMENTS = 20_000


def word_classes(words: Words) -> np.ndarray:
    return (words.hashes >> np.uint64(64 - 18)).astype(np.int64)


def later_segments(climb: np.ndarray, word: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, end word and score of the maximal segments in each climb, by Ruzzo and Tompa's scan.

    Takes the words with a positive score in order, with the walk's height before and after each.
    """
    found: list[tuple[int, int, float, float, int]] = []
    current, base = -1, 0
    for c, i, bottom, top in zip(climb.tolist(), word.tolist(), low.tolist(), high.tolist()):
        if c != current:
            current, base = c, len(found)
        start, at = i, len(found) - 1
        # A segment's last field is the nearest earlier one that starts lower; those between can't be joined.
        while at >= base:
            first, _, its_bottom, its_top, lower = found[at]
            if its_bottom < bottom:
                if its_top >= top:
                    break
                start, bottom = first, its_bottom
                del found[at:]
            at = lower
        found.append((start, i + 1, bottom, top, at))
    start, end, bottom, top, _ = zip(*found) if found else [()] * 5
    return np.array(start, np.int64), np.array(end, np.int64), np.array(top, float) - np.array(bottom, float)


def text_segments(scores: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All maximal scoring segments of each text, in order: text, first word, end word and score.

    These are the best segment of the text, the best ones of what is left on both sides, and so
    on, while scores are positive. One goes from each new minimum of the walk to the highest point
    before the next; the words from there to the next minimum can hold more. ``first`` bounds the
    words of each text.
    """
    n = len(scores)
    nothing = np.zeros(0, np.int64)
    if not n:
        return nothing, nothing, nothing, np.zeros(0)
    rows = np.repeat(np.arange(len(first) - 1), np.diff(first))
    # Between texts the walk drops below all earlier values, so no climb crosses a border.
    fall = np.abs(scores).sum() + 1.0
    walk = np.cumsum(scores) - rows * fall
    before = np.concatenate([[0.0], walk[:-1]])
    starts_text = np.zeros(n, bool)
    starts_text[first[:-1][np.diff(first) > 0]] = True
    before[starts_text] -= np.diff(rows, prepend=0)[starts_text] * fall
    lowest = np.minimum.accumulate(before)
    begins = np.flatnonzero((before == lowest) & (scores > 0) | starts_text)
    height = walk - before[begins][np.searchsorted(begins, np.arange(n), "right") - 1]
    best = np.maximum.reduceat(height, begins)
    climb = np.repeat(np.arange(len(begins)), np.diff(np.append(begins, n)))
    at_top = np.flatnonzero(height == best[climb])
    top = at_top[np.searchsorted(climb[at_top], np.arange(len(begins)))]
    after = np.flatnonzero((scores > 0) & (np.arange(n) > top[climb]))
    later = later_segments(climb[after], after, height[after] - scores[after], height[after])
    start, end, score = (np.concatenate(x) for x in zip((begins, top + 1, best), later))
    good = np.flatnonzero(score > 1e-9)
    good = good[np.argsort(start[good])]
    return rows[start[good]], start[good], end[good], score[good]


@dataclass
class ToxicityModel:
    """Word scores, the null distribution of segment scores, and the calibration."""

    scores: np.ndarray
    decay: float = 1.0
    scale: float = 1.0
    slope: float = 1.0
    intercept: float = 0.0

    def surprise(self, score: np.ndarray, n_words: np.ndarray) -> np.ndarray:
        """-log of the chance that clean text of ``n_words`` has a segment of at least ``score``."""
        expected = self.scale * np.maximum(n_words, 1) * np.exp(-self.decay * score)
        return -np.log(np.maximum(-np.expm1(-expected), 1e-300))

    def evidence(self, words: Words) -> tuple[np.ndarray, tuple[np.ndarray, ...]]:
        """The summed surprise of each text's significant segments, and all segments with theirs."""
        text, start, end, score = text_segments(self.scores[word_classes(words)], words.first)
        lengths = np.diff(words.first)
        surprise = self.surprise(score, lengths[text])
        significant = surprise > 3.0
        total = np.bincount(text[significant], surprise[significant], len(lengths))
        weak = np.zeros(len(lengths))
        np.maximum.at(weak, text, np.minimum(surprise, 3.0))
        return np.maximum(total, weak), (text, start, end, score, surprise)

    def probability(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * np.log1p(evidence) + self.intercept, -30, 30)))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((3, CLASSES), np.int64)
    for batch in batches:
        for part in slices(batch):
            words = find_words(part.column("text"), lower_case=True)
            label = part.column("toxic").fill_null(2).to_numpy(zero_copy_only=False)
            row, word = np.divmod(np.unique(words.rows() * CLASSES + word_classes(words)), CLASSES)
            counts += np.bincount(label[row] * CLASSES + word, minlength=3 * CLASSES).reshape(3, CLASSES)
    used = np.flatnonzero(counts.any(axis=0))
    yield pa.RecordBatch.from_arrays([pa.array(used), *[pa.array(c[used]) for c in counts]], ["word", "clean", "toxic", "other"])


def word_scores(docs: DataFrame) -> np.ndarray:
    """Smoothed log-odds per word class from ``docs`` (``text``, and ``toxic``: 1, 0 or null where unlabelled).

    Counts are of documents that hold a word, so one document can't make a word toxic by repeating it.
    """
    counted = docs.select("text", F.col("toxic").cast("int").alias("toxic")).mapInArrow(
        _count_words, "word long, clean long, toxic long, other long"
    ).groupBy("word").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    table = counted.toArrow()
    clean, toxic, everything = np.zeros(CLASSES), np.zeros(CLASSES), np.zeros(CLASSES)
    at = table["word"].to_numpy()
    clean[at], toxic[at] = table["clean"].to_numpy(), table["toxic"].to_numpy()
    everything[at] = clean[at] + toxic[at] + table["other"].to_numpy()
    n_clean, n_toxic = max(clean.sum(), 1.0), max(toxic.sum(), 1.0)
    # Each class gets its part of the prior, so that a word without labelled uses has odds of one.
    prior = (PRIOR_DOCUMENTS + PRIOR_SHARE * everything * (n_clean + n_toxic) / max(everything.sum(), 1.0)) / (n_clean + n_toxic)
    odds = np.log((toxic + prior * n_toxic) / n_toxic) - np.log((clean + prior * n_clean) / n_clean)
    return np.clip(odds, -LARGEST_SCORE, LARGEST_SCORE) - DRIFT


def fit_toxicity_model(docs: DataFrame, sample: int = CALIBRATION_DOCUMENTS) -> ToxicityModel:
    """Fit on ``docs``: ``id``, ``text`` and ``toxic`` (1, 0, or null for documents without a label).

    All texts are counted. A fifth of the labelled documents, chosen by a hash of their id, keep
    their labels from the word scores; about ``sample`` of them at most fit the null distribution
    and the calibration, which so see words as new texts bring them.
    """
    draw = F.pmod(F.xxhash64(F.coalesce(F.col("id").cast("string"), F.lit("")), F.lit("toxicity")), F.lit(1_000_000))
    spared = draw % 5 == 0
    model = ToxicityModel(word_scores(docs.select("text", F.when(~spared, F.col("toxic")).alias("toxic"))))
    labelled = docs.where(F.col("toxic").isNotNull() & spared)
    share = sample / max(1, labelled.count())

    def best_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = find_words(part.column("text"), lower_case=True)
                text, _, _, score = text_segments(model.scores[word_classes(words)], words.first)
                best = np.zeros(part.num_rows)
                np.maximum.at(best, text, score)
                yield pa.RecordBatch.from_arrays(
                    [part.column("toxic"), pa.array(np.diff(words.first)), pa.array(best)], ["toxic", "n_words", "best"]
                )

    rows = labelled.where(draw < share * 1_000_000).select("text", F.col("toxic").cast("int").alias("toxic"))
    seen = rows.mapInArrow(best_segments, "toxic int, n_words long, best double").toPandas().sort_values(["toxic", "n_words", "best"])
    clean = seen[(seen.toxic == 0) & (seen.n_words > 0)]
    if len(clean) > 10 and clean.best.std() > 0:
        # Gumbel by moments on scores without the part that grows with the log of the length. The most
        # extreme twentieth is left out, as mislabelled documents would stretch the tail.
        kept = clean[clean.best <= clean.best.quantile(0.95)]
        model.decay = float(np.pi / np.sqrt(6) / max(kept.best.std(), 1e-3))
        level = model.decay * kept.best - np.log(kept.n_words)
        model.scale = float(np.exp(level.mean() - np.euler_gamma))
    if seen.toxic.nunique() == 2:
        surprise = model.surprise(seen.best.to_numpy(), seen.n_words.to_numpy())
        model.slope, model.intercept = fit_logistic(np.log1p(surprise), seen.toxic.to_numpy())
    else:
        model.intercept = -5.0
    return model


def fit_logistic(x: np.ndarray, y: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and intercept of a logistic regression on one feature, by Newton's method with a small ridge."""
    design = np.stack([x, np.ones_like(x)], axis=1)
    weights = np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        gradient = design.T @ (p - y) + 1e-2 * weights
        curvature = (design * (p * (1 - p))[:, None]).T @ design + 1e-2 * np.eye(2)
        weights -= np.linalg.solve(curvature, gradient)
    return float(weights[0]), float(weights[1])


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``score`` (0 to 1) and ``passages`` of every row.

    ``passages`` are the significant segments as structs of ``first_word``, ``end_word`` and
    ``score``. Null and empty texts have no passages and get the lowest score.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = find_words(part.column("text"), lower_case=True)
                evidence, (text, start, end, score, surprise) = model.evidence(words)
                keep = surprise > 3.0
                text, start, end, score = text[keep], start[keep], end[keep], score[keep]
                spans = pa.StructArray.from_arrays(
                    [pa.array(start - words.first[text]), pa.array(end - words.first[text]), pa.array(score)],
                    ["first_word", "end_word", "score"],
                )
                bounds = np.searchsorted(text, np.arange(part.num_rows + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(model.probability(evidence)), pa.ListArray.from_arrays(pa.array(bounds), spans)],
                    ["id", "score", "passages"],
                )

    return id_and_text(docs, id_col, text_col).mapInArrow(
        judge, "id long, score double, passages array<struct<first_word: long, end_word: long, score: double>>"
    )


def held_out(doc_id: Column) -> Column:
    """A fifth of the documents, by id, whose labels never teach the model."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic, and where."""
    docs = id_and_text(read_table(spark, data_dir, "documents"))
    labels = read_table(spark, data_dir, "labels").where(~held_out(F.col("doc_id")) & F.col("toxic").isNotNull())
    share = LABELS / max(1, labels.count())
    labels = labels.where(F.pmod(F.xxhash64("doc_id", F.lit("labels")), F.lit(1_000_000)) < share * 1_000_000)
    labels = labels.groupBy(F.col("doc_id").alias("id")).agg(F.max("toxic").alias("toxic"))
    model = fit_toxicity_model(docs.join(F.broadcast(labels), "id", "left"))
    return score_toxicity(docs, model, "id").select(
        F.col("id").alias("doc_id"), held_out(F.col("id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "passages"
    )
