"""Language identification by sparse logistic regression on character n-grams.

Texts become log counts of hashed n-grams of one to three characters, weighted by
their inverse document frequency in the whole corpus. A multinomial logistic
regression is trained on them by follow-the-regularised-leader with elastic-net
penalties, and a temperature fitted on other labelled documents calibrates its
probabilities. Training uses a bounded random sample of each language's labelled
documents; document frequencies and predictions cover every document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forgeline.llm.tables import read_table

FEATURES = 1 << 14
UNKNOWN = "und"
# About so many labelled documents of each language are sampled; every fifth calibrates, the others train.
DOCUMENTS_PER_LANGUAGE = 800
PASSES = 3
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.02, 0.5

_HASH = np.array([[2654435761, 0, 0], [2246822519, 3266489917, 0], [668265263, 374761393, 2654435769]], np.uint32)


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The hashed n-grams of a whole lower-cased text, and how often each occurs."""
    codes = np.frombuffer((text.lower() + "  ").encode("utf-32-le", "surrogatepass"), np.uint32)
    n = len(codes) - 2
    first, second, third = codes[:n], codes[1 : n + 1], codes[2:]
    counts = np.zeros(FEATURES, np.int64)
    for a, b, c in _HASH:
        mixed = first * a
        if b:
            mixed += second * b
        if c:
            mixed += third * c
        mixed ^= mixed >> np.uint32(15)
        mixed *= np.uint32(2246822519)
        counts += np.bincount(mixed >> np.uint32(18), minlength=FEATURES)
    found = np.flatnonzero(counts)
    return found, counts[found]


def document_frequencies(texts: DataFrame) -> tuple[np.ndarray, int]:
    """In how many texts of the one-column frame each hashed n-gram occurs, and the number of texts."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros(FEATURES + 1, np.int64)
        for frame in frames:
            for text in frame.iloc[:, 0]:
                if text:
                    seen[ngram_counts(text)[0]] += 1
                    seen[FEATURES] += 1
        found = np.flatnonzero(seen)
        yield pd.DataFrame({"feature": found, "n": seen[found]})

    total = np.zeros(FEATURES + 1, np.int64)
    for feature, n in texts.mapInPandas(count, "feature long, n long").groupBy("feature").agg(F.sum("n")).collect():
        total[feature] = n
    return total[:FEATURES], int(total[FEATURES])


@dataclass
class LanguageModel:
    """Weights per n-gram and language; ``probabilities`` is the calibrated prediction."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def features(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        found, counts = ngram_counts(text)
        values = np.log1p(counts) * self.idf[found]
        return found, values / max(np.linalg.norm(values), 1e-12)

    def logits(self, text: str) -> np.ndarray:
        found, values = self.features(text)
        return values @ self.weights[found]

    def predict(self, text: str | None) -> tuple[str, float]:
        if not self.languages or not text or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        p = softmax(self.logits(text) / self.temperature)
        return self.languages[int(p.argmax())], float(p.max())


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train(samples: list[tuple[int, np.ndarray, np.ndarray]], classes: int) -> np.ndarray:
    """Follow the regularised leader over (class, features, values) rows."""
    z, squares = np.zeros((FEATURES, classes)), np.zeros((FEATURES, classes))

    def leader(at) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - L1, 0)
        return -shrunk / ((BETA + np.sqrt(squares[at])) / ALPHA + L2)

    order = np.random.default_rng(5)
    for _ in range(PASSES):
        for i in order.permutation(len(samples)):
            label, found, values = samples[i]
            weights = leader(found)
            error = softmax(values @ weights)
            error[label] -= 1
            gradient = values[:, None] * error
            grown = squares[found] + gradient**2
            z[found] += gradient - (np.sqrt(grown) - np.sqrt(squares[found])) / ALPHA * weights
            squares[found] = grown
    return leader(slice(None))


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The temperature with the smallest log loss."""
    if not len(labels):
        return 1.0
    grid = np.geomspace(0.02, 20, 200)
    losses = [-np.log(softmax(logits / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in grid]
    return float(grid[int(np.argmin(losses))])


def fit_language_model(labelled: DataFrame, corpus: DataFrame, per_language: int = DOCUMENTS_PER_LANGUAGE) -> LanguageModel:
    """Train on ``labelled`` (``id``, ``text``, ``lang``) with document frequencies from all ``corpus`` texts.

    About ``per_language`` documents of each language are chosen by a hash of their id.
    Null texts and null languages teach nothing.
    """
    labelled = labelled.where("text IS NOT NULL AND lang IS NOT NULL")
    counts = {r.lang: r.n for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(counts)
    seen, documents = document_frequencies(corpus.select("text"))
    idf = np.log((1 + documents) / (1 + seen)) + 1
    model = LanguageModel(languages, idf, np.zeros((FEATURES, len(languages))))
    if not languages:
        return model
    draw = F.pmod(F.xxhash64(F.coalesce(F.col("id").cast("string"), F.lit("")), F.lit("language")), F.lit(1_000_000))
    share = F.element_at(F.create_map(*[F.lit(x) for l in languages for x in (l, per_language * 1_000_000 / counts[l])]), F.col("lang"))
    rows = labelled.where(draw < share).select("lang", "text", (draw % 5 == 0).alias("calibrates"), draw.alias("draw"))

    def prepare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            features = [model.features(t) for t in frame["text"]]
            yield pd.DataFrame({
                "label": [languages.index(x) for x in frame["lang"]], "calibrates": frame["calibrates"], "draw": frame["draw"],
                "found": [f.astype(np.int16).tobytes() for f, _ in features], "value": [v.astype(np.float32).tobytes() for _, v in features],
            })

    sampled = rows.mapInPandas(prepare, "label int, calibrates boolean, draw long, found binary, value binary").collect()
    sampled.sort(key=lambda r: (r.draw, r.label, r.found))
    rows = [(r.calibrates, (r.label, np.frombuffer(r.found, np.int16), np.frombuffer(r.value, np.float32).astype(float))) for r in sampled]
    model.weights = train([x for calibrates, x in rows if not calibrates], len(languages))
    held = [x for calibrates, x in rows if calibrates]
    logits = np.array([v @ model.weights[f] for _, f, v in held]).reshape(-1, len(languages))
    model.temperature = fit_temperature(logits, np.array([label for label, _, _ in held], int))
    return model


def language_of(text: Column, model: LanguageModel) -> Column:
    """The predicted language and its probability, as a struct of ``lang`` and ``score``.

    A null text, or one without a letter, is ``und`` with score 0.
    """

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(t) for t in texts], columns=["lang", "score"])

    return predict(text)


def drop_unidentified(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` without the rows that are in no language: null texts and texts without a letter.

    A model that learned no language can't name one, so then every text with a letter stays.
    """
    if not model.languages:
        return docs.where(docs[f"`{text_col}`"].rlike(r"\p{L}"))
    judged = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"), language_of(docs[f"`{text_col}`"], model).alias("found"))
    return judged.where(F.col("found.lang") != UNKNOWN).select("row.*")


def held_out(doc_id: Column) -> Column:
    """A quarter of the documents, by id, that never teach the model."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def fit_on_documents(docs: DataFrame) -> LanguageModel:
    """The model for a table with ``doc_id``, ``text`` and ``lang``."""
    labelled = docs.where(~held_out(F.col("doc_id"))).select(F.col("doc_id").alias("id"), "text", "lang")
    return fit_language_model(labelled, labelled)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document as its text shows it, whatever its stored label says."""
    docs = read_table(spark, data_dir, "documents")
    return docs.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), language_of(F.col("text"), fit_on_documents(docs)).alias("found")
    ).select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
