"""Removing long passages that occur more than once, by difference-cover anchors.

Positions are taken modulo a period of 21. The residues 0, 1, 4, 14 and 16 cover every
difference: for any two positions some shift below 21 moves both onto these residues.
So if two runs of 35 words are equal, they also share a run of 15 words that starts on
such a residue in both places. Only these anchors, a quarter of all positions, are
hashed and compared in the whole corpus. Around anchors that repeat, matches are
extended to full runs of 35 words, which are compared again, by 128 bits.

Texts with equal words are found along with the anchors. They lose everything, and one
of them stands for all in the second comparison.

Copies inside one task are found there, and the task sends a single row for them. A
passage in a third of all documents therefore costs one row per task, not per document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forgeline.llm.tables import id_and_text, read_table
from forgeline.llm.words import Words, as_long, find_words, mix, run_hashes, slices
from forgeline.sources.scratch import materialize

WINDOW = 35
PERIOD = 21
COVER = (0, 1, 4, 14, 16)
ANCHOR = WINDOW - PERIOD + 1
# Rows whose copies a task looks for at once.
COMBINED_ROWS = 2_000_000
# Marks among the places of a text: all its words stand elsewhere too, and whether it stands for these copies.
COPY, SPEAKING_COPY = -1, -2


@dataclass
class Runs:
    """Runs of words from ``starts`` up to ``ends``, the places to report for them, and a second hash where one is needed."""

    starts: np.ndarray
    ends: np.ndarray
    places: np.ndarray
    checks: np.ndarray


def places_in_text(words: Words) -> np.ndarray:
    """The position of each word in its text."""
    return np.arange(len(words.hashes)) - np.repeat(words.first[:-1], np.diff(words.first))


def room(words: Words) -> np.ndarray:
    """How many words of its text follow from each word on, itself included."""
    return np.repeat(words.first[1:], np.diff(words.first)) - np.arange(len(words.hashes))


def second_hashes(words: Words, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes that are unrelated to the first ones."""
    return run_hashes(mix(words.hashes), starts, ends)


def anchors_and_texts(words: Words, found: pa.RecordBatch) -> Runs:
    """All anchors, and every whole text that is long enough to lose words."""
    at = np.flatnonzero(np.isin(places_in_text(words) % PERIOD, COVER) & (room(words) >= ANCHOR))
    long = np.diff(words.first) >= WINDOW
    starts, ends = words.first[:-1][long], words.first[1:][long]
    return Runs(
        np.concatenate([at, starts]),
        np.concatenate([at + ANCHOR, ends]),
        np.concatenate([places_in_text(words)[at], np.full(len(starts), COPY)]),
        np.concatenate([np.zeros(len(at), np.uint64), second_hashes(words, starts, ends)]),
    )


def windows_at_anchors(words: Words, found: pa.RecordBatch) -> Runs:
    """The full windows that hold one of the repeated anchors of column ``places``."""
    held = marked(words, found) > 0
    sums = np.concatenate([[0], np.cumsum(held), np.full(PERIOD, held.sum())])
    n = len(held)
    near = sums[np.arange(n) + PERIOD] - sums[np.arange(n)] > 0
    at = np.flatnonzero(near & (room(words) >= WINDOW))
    return Runs(at, at + WINDOW, places_in_text(words)[at], second_hashes(words, at, at + WINDOW))


def marked(words: Words, found: pa.RecordBatch) -> np.ndarray:
    """1 at every place listed for its text in column ``places``, else 0."""
    places = found.column("places")
    counts = places.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    marks = np.zeros(len(words.hashes), np.int64)
    places = places.flatten().to_numpy()
    marks[(np.repeat(words.first[:-1], counts) + places)[places >= 0]] = 1
    return marks


def _run_rows(find_runs: Callable[[Words, pa.RecordBatch], Runs]):
    """A task function that hashes the runs found in each text and emits a row for each.

    Of a run that the task holds several times, only one row keeps the hash. All its rows are
    ``known`` to repeat, and those without the hash get random numbers instead, to spread out.
    """

    def combine(parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        hashes, checks, keys, places = (np.concatenate(x) for x in zip(*parts))
        order = np.lexsort((checks, hashes))
        hashes, checks, keys, places = hashes[order], checks[order], keys[order], places[order]
        new = np.concatenate([[True], (hashes[1:] != hashes[:-1]) | (checks[1:] != checks[:-1])])
        run = np.cumsum(new) - 1
        known = np.bincount(run)[run] > 1
        hashes = np.where(new, hashes, mix(hashes + keys.view(np.uint64) + places.astype(np.uint64)))
        # One number holds the place, whether the row speaks for its hash, and whether it is known to repeat.
        return pa.RecordBatch.from_arrays(
            [as_long(hashes), as_long(checks), pa.array(keys), pa.array(places * 4 + new * 2 + known)],
            ["hash", "second_hash", "row_key", "place"],
        )

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, waiting = [], 0
        for batch in batches:
            for part in slices(batch):
                words = find_words(part.column("text"))
                runs = find_runs(words, part)
                if len(runs.starts):
                    keys = part.column("row_key").to_numpy()[words.rows()[runs.starts]]
                    parts.append((run_hashes(words.hashes, runs.starts, runs.ends), runs.checks, keys, runs.places))
                    waiting += len(keys)
                if waiting >= COMBINED_ROWS:
                    yield combine(parts)
                    parts, waiting = [], 0
        if parts:
            yield combine(parts)

    return rows


def _repeated_places(texts: DataFrame, find_runs: Callable) -> DataFrame:
    """``row_key`` and the ``places`` of those of its runs that start anywhere else too."""
    runs = texts.mapInArrow(_run_rows(find_runs), "hash long, second_hash long, row_key long, place long")
    equal_runs = Window.partitionBy("hash", "second_hash")
    speaks = F.col("place").bitwiseAND(F.lit(2)) == 2
    place = F.shiftright("place", 2)
    return (
        runs.withColumn("speakers", F.count(F.when(speaks, 1)).over(equal_runs))
        .withColumn("first_speaker", F.min(F.when(speaks, F.col("row_key"))).over(equal_runs))
        .where((F.col("speakers") > 1) | (F.col("place").bitwiseAND(F.lit(1)) == 1))
        .withColumn("place", F.when((place == COPY) & (F.col("row_key") == F.col("first_speaker")), SPEAKING_COPY).otherwise(place))
        .groupBy("row_key").agg(F.collect_list("place").alias("places"))
    )


def _kept(text: str | None, places: np.ndarray | None) -> tuple[int, int, bytes]:
    """Number of words, number removed, and what stays when full windows at ``places`` go; a copy loses everything."""
    words = (text or "").encode().split()
    if places is None or not len(places):
        return len(words), 0, b" ".join(words)
    if places[0] == COPY:
        return len(words), len(words), b""
    change = np.zeros(len(words) + 1, np.int64)
    change[np.unique(places)] += 1
    np.subtract.at(change, np.unique(places) + WINDOW, 1)
    keep = np.cumsum(change[:-1]) == 0
    return len(words), int((~keep).sum()), b" ".join(compress(words, keep))


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", with_text: bool = True) -> DataFrame:
    """Remove every word covered by a run of 35 words that also starts anywhere else.

    Returns one row per input row: ``id``, ``n_words``, ``n_removed``, ``kept_sha256`` and,
    if ``with_text``, ``kept_text``: the words that stay, joined by one space. All places
    of a repeated run lose it, the first one too, also within one document.

    Null and empty texts have no words. Rows repeated with one id are texts of their own,
    so long ones remove each other. An empty table gives an empty result.
    """

    def finish(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = [_kept(text, places) for text, places in zip(frame["text"], frame["windows"])]
            yield pd.DataFrame({
                "id": frame["id"].astype("Int64"), "row_key": frame["row_key"], "text": frame["text"].where(frame["places"].notna(), None),
                "places": frame["places"], "n_words": [r[0] for r in rows], "n_removed": [r[1] for r in rows],
                "kept_sha256": [hashlib.sha256(r[2]).hexdigest() for r in rows], "kept_text": [r[2].decode() if with_text else None for r in rows],
            })

    result = "n_words long, n_removed long, kept_sha256 string, kept_text string"
    schema = f"id long, row_key long, text string, places array<long>, {result}"
    texts = id_and_text(docs, id_col, text_col).withColumn("row_key", F.xxhash64("id", "text"))
    # Written on its own, so that the hashes of all anchors are gone before the texts move.
    repeated = materialize(_repeated_places(texts, anchors_and_texts), "repeated-anchors")
    everything = F.array(F.lit(COPY).cast("long"))
    silent_copy = F.array_contains("places", COPY) & ~F.array_contains("places", SPEAKING_COPY)
    anchored = (
        texts.join(repeated, "row_key", "left")
        .withColumn("windows", F.when(silent_copy, everything))
        .withColumn("places", F.when(F.col("windows").isNull(), F.col("places")))
    )
    # Most texts hold no repeated anchor or are copies, and are finished here; only the others keep their text for the second comparison.
    first = materialize(anchored.mapInPandas(finish, schema), "anchored-texts")
    suspects = first.where("places IS NOT NULL").select("id", "row_key", "text", "places")
    windows = _repeated_places(suspects, windows_at_anchors).withColumnRenamed("places", "windows")
    speaking_copy = F.array_contains("places", SPEAKING_COPY)
    second = (
        suspects.join(windows, "row_key", "left")
        .withColumn("windows", F.when(speaking_copy, everything).otherwise(F.col("windows")))
        .mapInPandas(finish, schema)
    )
    columns = ["id", "n_words", "n_removed", "kept_sha256", *(["kept_text"] if with_text else [])]
    return first.where("places IS NULL").select(columns).unionByName(second.select(columns))


def document_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the passages that repeat anywhere in the corpus."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents"), with_text=False).withColumnRenamed("id", "doc_id")
