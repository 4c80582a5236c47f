"""Near-duplicate documents by b-bit MinHash, with exact confirmation.

A document is the set of its distinct runs of five words. 128 minima of random
hashes sketch the set. Documents that agree on all four minima of one of 32 bands
become candidates. These get a signature of two mixed bits of each of 1,024 minima, which
estimates the similarity of each candidate pair, and pairs that may reach the
threshold are confirmed on full sets.

A pair at the threshold of 0.75 shares no band with probability 5e-6, and its
estimate falls below the cut with probability under 1e-5; more similar pairs are
safer still.

Documents with equal sets count as one node. In a band's bucket, a few pivots are
compared with all other members, which joins most of a large group of near copies
and closes most buckets. In the buckets left, members that aren't joined yet are
compared in blocks, each pair in the first band that it shares. So every link between
candidates takes effect, without listing the pairs inside a large group.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forgeline.llm.components import connected_components
from forgeline.llm.tables import id_and_text, read_table
from forgeline.llm.words import as_long, find_words, mix, slices
from forgeline.sources.scratch import materialize

SHINGLE = 5
BANDS, ROWS = 32, 4
MINIMA = BANDS * ROWS
BITS = 2
SIGNATURE_MINIMA = 1024
SIGNATURE_LONGS = SIGNATURE_MINIMA * BITS // 64
THRESHOLD_PERCENT = 75
# Standard deviations of the estimate that a pair may lie below the threshold and still be confirmed exactly.
SAFETY = 4.5
# Buckets up to this size compare all their members at once; larger ones start with a single pivot.
SMALL_BUCKET = 16
# Pivots of a larger bucket in each round before its members are compared with each other.
PIVOTS = (1, 8)
# Members of a bucket that one task compares with as many others.
BLOCK = 512

_RANDOM = np.random.default_rng(7)
_FACTORS = _RANDOM.integers(0, 1 << 31, SIGNATURE_MINIMA, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _RANDOM.integers(0, 1 << 32, SIGNATURE_MINIMA, dtype=np.uint32)
_PLACE = _RANDOM.integers(0, 1 << 63, SHINGLE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BAND_ROW = _RANDOM.integers(0, 1 << 63, (BANDS, ROWS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; A-Z count as a-z, and a short text is one shingle."""
    words = find_words(texts, lower_case=True)
    hashes, first = words.hashes, words.first
    runs = np.zeros(max(0, len(hashes) - SHINGLE + 1), np.uint64)
    for j in range(SHINGLE):
        runs += hashes[j : j + len(runs)] * _PLACE[j]
    runs = mix(runs)
    for start, end in zip(first[:-1], first[1:]):
        if end - start >= SHINGLE:
            yield np.unique(runs[start : end - SHINGLE + 1])
        elif end > start:
            whole = (hashes[start:end] * _PLACE[: end - start]).sum(dtype=np.uint64) + np.uint64(end - start)
            yield mix(np.array([whole], np.uint64))
        else:
            yield np.zeros(0, np.uint64)


def set_key(shingles: np.ndarray) -> np.uint64:
    """One hash for a whole set."""
    return mix(np.array([mix(shingles + np.uint64(1)).sum(dtype=np.uint64) + np.uint64(len(shingles))], np.uint64))[0]


def minima(shingles: np.ndarray, n: int) -> np.ndarray:
    """The smallest value of the set under each of ``n`` random hashes."""
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    best = np.full(n, 0xFFFFFFFF, np.uint32)
    step = 65_536 // n
    for i in range(0, len(low), step):
        values = np.multiply.outer(_FACTORS[:n], low[i : i + step])
        values += _SHIFTS[:n, None]
        np.minimum(best, values.min(axis=1), out=best)
    return best


def spread(lowest: np.ndarray) -> np.ndarray:
    """A bijection that lets the low bits depend on all bits.

    Odd factors keep the low bits of two shingles equal or different under every hash, so bits
    taken from the minima themselves wouldn't agree by chance as often as expected.
    """
    x = lowest ^ (lowest >> np.uint32(16))
    x *= np.uint32(0x7FEB352D)
    x ^= x >> np.uint32(15)
    x *= np.uint32(0x846CA68B)
    x ^= x >> np.uint32(16)
    return x


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            sets = list(shingle_sets(part.column("text")))
            rows = np.stack([minima(s, MINIMA) for s in sets]).reshape(-1, BANDS, ROWS).astype(np.uint64)
            keys = mix((rows * _BAND_ROW).sum(axis=2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))
            offsets = pa.array(np.arange(0, len(sets) * BANDS + 1, BANDS, dtype=np.int32))
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array([len(s) for s in sets], pa.int64()),
                 as_long(np.array([set_key(s) for s in sets], np.uint64)), pa.ListArray.from_arrays(offsets, as_long(keys.ravel()))],
                ["id", "n_shingles", "node", "bands"],
            )


def _set_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            sets = list(shingle_sets(part.column("text")))
            offsets = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
            lowest = spread(np.stack([minima(s, SIGNATURE_MINIMA) for s in sets]))
            bits = (lowest[:, :, None] >> np.arange(BITS, dtype=np.uint32) & np.uint32(1)).astype(np.uint8)
            packed = np.packbits(bits.reshape(len(sets), -1), axis=1, bitorder="little").view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [part.column("node"), as_long(np.array([set_key(s) for s in sets], np.uint64)),
                 pa.ListArray.from_arrays(pa.array(offsets), as_long(np.concatenate(sets))),
                 *[pa.array(np.ascontiguousarray(packed[:, i])) for i in range(SIGNATURE_LONGS)]],
                ["node", "key", "shingles", *[f"s{i}" for i in range(SIGNATURE_LONGS)]],
            )


def may_reach(left: str, right: str, percent: int, longs: int) -> Column:
    """Whether the first ``longs`` numbers of two signatures leave it possible that a pair reaches the threshold."""
    return estimated_similarity(left, right, longs) >= lowest_estimate(percent, longs * 64 // BITS)


def estimated_similarity(left: str, right: str, longs: int = SIGNATURE_LONGS) -> Column:
    """Jaccard similarity from the packed low bits, corrected for minima that agree by chance."""
    pairs_of_bits = int("01" * 32, 2)

    def differing(i: int) -> Column:
        x = F.col(f"{left}.s{i}").bitwiseXOR(F.col(f"{right}.s{i}"))
        return F.bit_count(x.bitwiseOR(F.shiftrightunsigned(x, 1)).bitwiseAND(F.lit(pairs_of_bits)))

    agreeing = 1 - reduce(Column.__add__, [differing(i) for i in range(longs)]) / (longs * 64 // BITS)
    chance = 2.0**-BITS
    return (agreeing - chance) / (1 - chance)


def lowest_estimate(percent: int, minima_used: int = SIGNATURE_MINIMA) -> float:
    """The estimate below which a pair at the threshold practically never falls."""
    chance = 2.0**-BITS
    agreeing = percent / 100 + (1 - percent / 100) * chance
    return percent / 100 - SAFETY * (agreeing * (1 - agreeing) / minima_used) ** 0.5 / (1 - chance)


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose full sets reach the threshold."""
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("set_a"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("set_b"))
    common = F.size(F.array_intersect("set_a", "set_b"))
    return (
        pairs.join(left, "a").join(right, "b")
        .withColumn("common", common)
        .where(100 * F.col("common") >= percent * (F.size("set_a") + F.size("set_b") - F.col("common")))
        .select("a", "b")
    )


def _pairs_with_pivots(members: DataFrame, pivots: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a``, ``b`` of a member and a pivot of its bucket that aren't joined and may reach the threshold."""
    n, m = F.col("pivot.sketch.n_shingles"), F.col("sketch.n_shingles")
    return (
        members.join(pivots, "key")
        .where(F.col("label") != F.col("pivot.label"))
        .where((100 * n >= percent * m) & (100 * m >= percent * n))
        .where(may_reach("sketch", "pivot.sketch", percent, 4) & may_reach("sketch", "pivot.sketch", percent, SIGNATURE_LONGS))
        .select(F.least("node", "pivot.node").alias("a"), F.greatest("node", "pivot.node").alias("b")).distinct()
    )


def block_pairs(first: pd.DataFrame, second: pd.DataFrame, same: bool, percent: int) -> np.ndarray:
    """Row numbers of the pairs between two parts of a bucket that may reach the threshold.

    Leaves out pairs with one label and pairs that share an earlier band, as that one's bucket has them.
    With ``same`` both parts are one, and each pair counts once.
    """
    band, differing = int(first["band"].iloc[0]), np.uint64(int("01" * 32, 2))
    (bands, signs), (other_bands, other_signs) = (
        [np.stack(part[c]).astype(np.int64) for c in ("bands", "signature")] for part in (first, second)
    )
    label, size = (second[c].to_numpy() for c in ("label", "n_shingles"))
    least = lowest_estimate(percent)
    # The estimate turned into the number of minima that may differ.
    most = np.floor((1 - least) * (1 - 2.0**-BITS) * SIGNATURE_MINIMA + 1e-6)
    found = [np.zeros((0, 2), np.int64)]
    for i in range(len(first)):
        row = first.iloc[i]
        open_ = (label != row["label"]) & (100 * size >= percent * row["n_shingles"]) & (100 * row["n_shingles"] >= percent * size)
        if same:
            open_[: i + 1] = False
        near = np.flatnonzero(open_)
        near = near[~(other_bands[near, :band] == bands[i, :band]).any(axis=1)]
        x = (other_signs[near] ^ signs[i]).view(np.uint64)
        near = near[np.bitwise_count((x | x >> np.uint64(1)) & differing).sum(axis=1) <= most]
        found.append(np.column_stack([np.full(len(near), i), near]))
    return np.concatenate(found)


def _pairs_in_blocks(members: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """All pairs ``a``, ``b`` of members of one bucket that aren't joined and may reach the threshold, each once."""
    sizes = members.groupBy("key").agg(F.ceil(F.count("*") / BLOCK).alias("parts"))
    tasks = -(-max(1, members.count()) // BLOCK)
    part = F.pmod(F.xxhash64("node"), F.col("parts"))
    blocks = F.transform(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1), lambda o: F.struct(F.least("part", o).alias("p"), F.greatest("part", o).alias("q")))
    # Buckets of one part share a task.
    home = F.when(F.col("parts") == 1, F.pmod(F.xxhash64("key"), F.lit(tasks))).otherwise(F.col("key"))
    met = (
        members.join(sizes, "key").join(nodes.select("node", "bands"), "node")
        .withColumn("part", part).withColumn("home", home).withColumn("block", F.explode(blocks))
        .select("key", "node", "label", "part", "parts", "home", "block.p", "block.q", "bands", "sketch.n_shingles",
                (F.array_position("bands", F.col("key")) - 1).alias("band"), F.array(*[f"sketch.s{i}" for i in range(SIGNATURE_LONGS)]).alias("signature"))
    )

    def compare(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        p, q, found = key[2], key[3], [np.zeros((0, 2), np.int64)]
        for _, bucket in frame.groupby("key"):
            first, second = bucket[bucket["part"] == p], bucket[bucket["part"] == q]
            if len(first) and len(second):
                i, j = block_pairs(first, second, p == q, percent).T
                found.append(np.column_stack([first["node"].to_numpy()[i], second["node"].to_numpy()[j]]))
        pairs = np.concatenate(found)
        return pd.DataFrame({"a": pairs.min(axis=1, initial=np.iinfo(np.int64).max), "b": pairs.max(axis=1, initial=np.iinfo(np.int64).min)})

    return met.groupBy("parts", "home", "p", "q").applyInPandas(compare, "a long, b long")


def _labels(members: DataFrame, nodes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Component labels (``node``, ``label``) of the linked nodes.

    ``members`` holds a row per bucket and node: ``key``, ``size`` of the bucket, ``node``,
    ``label`` (the node itself at first) and ``sketch``; ``nodes`` each node's ``bands``.
    """
    links = None
    for number, count in enumerate(PIVOTS):
        slots = F.when(F.col("size") <= SMALL_BUCKET, 4 * SMALL_BUCKET).otherwise(count)
        slot = F.pmod(F.xxhash64("node", F.lit(number)), slots)
        pivots = materialize(
            members.groupBy("key", slot.alias("slot")).agg(F.min(F.struct("node", "label", "sketch")).alias("pivot")).select("key", "pivot"),
            "pivots",
        )
        found = materialize(_confirmed(_pairs_with_pivots(members, pivots, percent), sets, percent), "near-links")
        links = found if links is None else links.unionByName(found)
        labels = connected_components(links)
        # A pivot has met every member of its bucket, so it leaves; buckets that are one component are done.
        rest = members.drop("label").join(
            pivots.select("key", F.col("pivot.node").alias("node")), ["key", "node"], "left_anti"
        ).join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
        open_keys = rest.groupBy("key").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low <> high").select("key")
        members = materialize(rest.join(open_keys, "key", "left_semi"), "near-members")
    if members.isEmpty():
        return labels
    pairs = materialize(_pairs_in_blocks(members, nodes, percent), "near-pairs")
    return connected_components(links.unionByName(materialize(_confirmed(pairs, sets, percent), "near-links")))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    percent: int = THRESHOLD_PERCENT) -> DataFrame:
    """Group documents whose sets of five-word shingles have a Jaccard similarity of ``percent`` / 100 or more.

    Returns one row per input row: ``id``, ``n_shingles``, ``component_id`` (the smallest
    id that links lead to, itself included) and ``kept`` (the id is its component's id).

    Null and empty texts, and texts of white space, have no shingles and link with
    nothing. Equal sets are linked. Rows with a null id link with nothing and are kept.
    Rows repeated with one id share its fate. An empty table gives an empty result.
    """
    docs = id_and_text(docs, id_col, text_col)
    sketches = materialize(docs.mapInArrow(_sketch, "id long, n_shingles long, node long, bands array<long>"), "sketches")
    nodes = materialize(
        sketches.where("n_shingles > 0 AND id IS NOT NULL").groupBy("node")
        .agg(F.min("id").alias("first_id"), F.first("bands").alias("bands")), "nodes",
    )
    entries = nodes.select(F.explode("bands").alias("key"), "node", "first_id")
    shared = entries.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    candidates = materialize(entries.join(shared, "key"), "candidates")
    signature = [f"s{i}" for i in range(SIGNATURE_LONGS)]
    wanted = candidates.select("node", F.col("first_id").alias("id")).distinct()
    sets = materialize(
        docs.join(wanted, "id").select("node", "text")
        .mapInArrow(_set_rows, f"node long, key long, shingles array<long>, {', '.join(f'{s} long' for s in signature)}").where("node = key")
        .select("node", "shingles", F.struct(F.size("shingles").alias("n_shingles"), *signature).alias("sketch")), "shingle-sets",
    )
    members = materialize(
        candidates.join(sets.select("node", "sketch").dropDuplicates(["node"]), "node")
        .select("key", "size", "node", F.col("node").alias("label"), "sketch"), "near-members",
    )
    labels = _labels(members, nodes, sets, percent)
    labelled = nodes.select("node", "first_id").join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    groups = labelled.groupBy("label").agg(F.min("first_id").alias("component_id"))
    component = materialize(labelled.join(groups, "label").select("node", "component_id"), "near-groups")
    return (
        sketches.select("id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("node")).alias("node"))
        .join(component, "node", "left")
        .select("id", "n_shingles", F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)))
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         percent: int = THRESHOLD_PERCENT) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, that with the smallest id; all columns stay."""
    dropped = (
        near_duplicates(docs, id_col, text_col, percent).groupBy("id").agg(F.max("kept").alias("kept")).where("NOT kept").select("id")
    )
    return docs.join(dropped, docs[f"`{id_col}`"] == dropped["id"], "left_anti")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return near_duplicates(read_table(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")
