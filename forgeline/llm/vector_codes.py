"""Vector compression: a code of one byte per part of a vector (product quantisation).

Each part of the vectors has a codebook, found by rounds of k-means on whole numbers. A
part keeps a lower bound of its distance from all entries but its own, and the round that
the bound is from. The codebooks of all rounds are kept too. So in a later round the bound
shrinks by how far entries have really moved since then, from start to end; what they moved
in each round adds up to more. A part still nearer to its own entry keeps it; all others are
compared with the whole codebook again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgeline.llm.tables import read_table
from forgeline.llm.vectors import finite_vectors, squared_distances, whole_numbers
from forgeline.operators.joins import bounded_broadcast
from forgeline.sources.scratch import materialize

STATE = "id long, grouping string, cells binary, codes binary, bounds binary, stamps binary, error long"


def net_moves(history: list[np.ndarray]) -> np.ndarray:
    """How far any other entry has moved since a round: indexed by round, part and own entry."""
    moves = np.stack([np.sqrt(((history[-1] - book) ** 2).sum(axis=2)) for book in history])
    others = np.repeat(moves[:, :, None, :], moves.shape[2], axis=2)
    own = np.arange(moves.shape[2])
    others[:, :, own, own] = 0
    return others.max(axis=3)


def assign_parts(
    cells: np.ndarray, codes: np.ndarray, bounds: np.ndarray, stamps: np.ndarray, history: list[np.ndarray]
) -> tuple[np.ndarray, int]:
    """Update ``codes``, ``bounds`` and ``stamps`` for the newest codebooks, in place.

    ``cells`` is indexed by vector, part and position. Returns the squared distances from the
    entries assigned, and how many parts were compared with a whole codebook.
    """
    moves, now, scanned = net_moves(history), len(history) - 1, 0
    distance = np.empty(codes.shape, np.int64)
    for part, book in enumerate(history[-1]):
        x, code = cells[:, part], codes[:, part]
        own = ((x - book[code]) ** 2).sum(axis=1)
        # The margin covers rounding, so that a tie always leads to a comparison.
        again = np.flatnonzero(np.sqrt(own) * (1 + 1e-9) + 1e-6 >= bounds[:, part] - moves[stamps[:, part], part, code])
        if len(again):
            found = squared_distances(x[again], book)
            nearest = found.argmin(axis=1)
            own[again] = found[np.arange(len(again)), nearest]
            found[np.arange(len(again)), nearest] = np.iinfo(np.int64).max
            codes[again, part], stamps[again, part], bounds[again, part] = nearest, now, np.sqrt(found.min(axis=1))
            scanned += len(again)
        distance[:, part] = own
    return distance, scanned


def _joined(column: pd.Series, kind: type, *shape: int) -> np.ndarray:
    return np.frombuffer(b"".join(column), kind).reshape(len(column), *shape)


def _rows(matrix: np.ndarray) -> list[bytes]:
    return [row.tobytes() for row in matrix]


def _start(parts: int):
    """The state of vectors that have no codes yet: no bound holds."""

    def start(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                none = bytes(parts)
                yield pd.DataFrame({
                    "id": frame["id"], "grouping": frame["grouping"], "cells": _rows(whole_numbers(frame["vector"]).astype(np.int32)),
                    "codes": none, "bounds": np.full(parts, -np.inf).tobytes(), "stamps": none, "error": 0,
                })

    return start


def _assign(history: list[np.ndarray]):
    parts, _, width = history[-1].shape

    def assign(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                codes, stamps = (_joined(frame[c], np.uint8, parts).copy() for c in ("codes", "stamps"))
                bounds = _joined(frame["bounds"], np.float64, parts).copy()
                cells = _joined(frame["cells"], np.int32, parts, width).astype(np.int64)
                distance, _ = assign_parts(cells, codes, bounds, stamps, history)
                yield frame.assign(codes=_rows(codes), bounds=_rows(bounds), stamps=_rows(stamps), error=distance.sum(axis=1))

    return assign


def _next_codebooks(state: DataFrame, books: np.ndarray) -> np.ndarray:
    """Every entry moved to the mean of its parts, rounded down; entries without parts stay."""
    parts, entries, width = books.shape

    def add(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals, counts = np.zeros(books.shape, np.int64), np.zeros(books.shape[:2], np.int64)
        for frame in frames:
            codes = _joined(frame["codes"], np.uint8, parts)
            cells = _joined(frame["cells"], np.int32, parts, width)
            for part in range(parts):
                counts[part] += np.bincount(codes[:, part], minlength=entries)
                for i in range(width):
                    # Exact, as a batch's totals stay far below 2^53.
                    totals[part, :, i] += np.bincount(codes[:, part], cells[:, part, i], entries).astype(np.int64)
        yield pd.DataFrame({"cell": np.arange(totals.size), "total": totals.ravel(), "n": np.repeat(counts.ravel(), width)})

    sums = state.select("codes", "cells").mapInPandas(add, "cell int, total long, n long")
    # One row per component of the codebooks.
    cells = sums.groupBy("cell").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).where("n > 0").toPandas()
    moved = books.copy().ravel()
    moved[cells["cell"]] = cells["total"] // cells["n"]
    return moved.reshape(books.shape)


def compress_vectors(
    vectors: DataFrame, id_col: str, vector_col: str, group_col: str | None = None, parts: int = 16, entries: int = 64, rounds: int = 2
) -> tuple[DataFrame, np.ndarray]:
    """Encode vectors as ``parts`` bytes each, every byte the number of an entry in that part's codebook.

    Returns ``id``, ``grouping`` (the text of ``group_col``), ``codes`` and ``error`` (squared
    distances from the entries, summed) per vector, and the codebooks, indexed by part, entry and
    position. All arithmetic is on components times 256, rounded down. Codebooks start as the
    parts of the vectors with the smallest ids.

    Vectors that are null or hold a null or a non-finite component are left out, as are rows without
    an id and vectors of another length than most; that length must divide into ``parts``. Repeated
    rows count each time. With fewer vectors than ``entries``, codebooks have an entry per vector. An
    empty table gives an empty result and empty codebooks.
    """
    if not 0 < entries <= 256 or not 0 <= rounds < 256:
        raise ValueError("a code has one byte: at most 256 entries and 255 rounds")
    grouping = F.col(group_col).cast("string") if group_col else F.lit(None).cast("string")
    rows = finite_vectors(vectors, id_col, vector_col, grouping=grouping)
    first = rows.orderBy("id", "vector").limit(entries).toPandas()
    if first.empty:
        return vectors.sparkSession.createDataFrame([], "id long, grouping string, codes binary, error long"), np.zeros((parts, 0, 0), np.int64)
    start = whole_numbers(first["vector"])
    if start.shape[1] % parts:
        raise ValueError(f"vectors of {start.shape[1]} components can't be cut into {parts} equal parts")
    history = [start.reshape(len(start), parts, -1).transpose(1, 0, 2)]
    state = rows.mapInPandas(_start(parts), STATE)
    for _ in range(rounds):
        state = materialize(state.mapInPandas(_assign(history), STATE), "vector-codes")
        history.append(_next_codebooks(state, history[-1]))
    coded = materialize(state.mapInPandas(_assign(history), STATE).select("id", "grouping", "codes", "error"), "vector-codes")
    return coded, history[-1]


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's code in hexadecimal digits and its error, with the error summed over equal labels.

    ``codebooks_sha256`` identifies the codebooks: the digest of all their whole-number components.
    """
    coded, books = compress_vectors(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding", "label")
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    labels = coded.groupBy(F.col("grouping").alias("label")).agg(F.sum("error").alias("label_error"))
    return coded.join(bounded_broadcast(labels), F.col("grouping").eqNullSafe(F.col("label"))).select(
        F.col("id").alias("vec_id"), F.lower(F.hex("codes")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
