"""Best-fit packing of tokenised documents into training sequences.

Documents end with a separator and are cut only if they are longer than a sequence.
Best-two-fit fills one sequence at a time: the longest unpacked piece that fits goes
in until none does. Then the sequence's shortest piece is exchanged for two unpacked
pieces if those fill the gap more tightly.

Pieces are dealt at random into groups of a few thousand sequences, each packed by
one task. A group has pieces of every length, so it packs about as tightly as the
whole corpus would, and only its last sequences may stay part empty.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgeline.llm.tables import id_and_text, read_table
from forgeline.sources.scratch import materialize

SEQUENCE_TOKENS = 2048
SEPARATOR = 0
GROUP_TOKENS = 8_000_000
RANKS_FILE = "byte_bpe_50k.tiktoken"
# How the byte-level vocabulary splits text before merging bytes, and its one special token.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}


@lru_cache(maxsize=2)
def encoder(ranks_path: str) -> tiktoken.Encoding:
    """A byte-level BPE encoder from a file with one base64 token and its rank per line."""
    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL)


def cut(tokens: int, limit: int = SEQUENCE_TOKENS) -> list[tuple[int, int]]:
    """Start and length of the pieces of a document; only the first may be shorter than ``limit``."""
    first = tokens % limit or min(tokens, limit)
    return [(0, first), *((start, limit) for start in range(first, tokens, limit))]


def pack(lengths: list[int], limit: int = SEQUENCE_TOKENS) -> list[list[int]]:
    """Best-two-fit: indexes of the pieces in each sequence."""
    stock: dict[int, list[int]] = defaultdict(list)
    for i, n in enumerate(lengths):
        stock[n].append(i)
    # Bit n of ``have``, and bit limit - n of ``mirror``, tell whether a piece of length n is left.
    have = sum(1 << n for n in stock)
    mirror = sum(1 << (limit - n) for n in stock)

    def take(n: int) -> int:
        nonlocal have, mirror
        i = stock[n].pop()
        if not stock[n]:
            have ^= 1 << n
            mirror ^= 1 << (limit - n)
        return i

    def put_back(i: int) -> None:
        nonlocal have, mirror
        stock[lengths[i]].append(i)
        have |= 1 << lengths[i]
        mirror |= 1 << (limit - lengths[i])

    def two_that_add_up(total: int) -> int | None:
        both = have & (mirror >> (limit - total))
        while both:
            n = both.bit_length() - 1
            if 2 * n != total or len(stock[n]) > 1:
                return n
            both ^= 1 << n
        return None

    sequences = []
    while have:
        sequence, gap = [], limit
        while fitting := have & ((1 << (gap + 1)) - 1):
            sequence.append(take(fitting.bit_length() - 1))
            gap -= lengths[sequence[-1]]
        if gap and have:
            shortest = lengths[sequence[-1]]
            for total in range(shortest + gap, shortest, -1):
                n = two_that_add_up(total)
                if n is not None:
                    removed = sequence.pop()
                    sequence += [take(n), take(total - n)]
                    put_back(removed)
                    break
        sequences.append(sequence)
    return sequences


def token_pieces(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenise every text, add the separator and cut it: ``id``, ``piece``, ``start``, ``length`` and ``ids``.

    ``ids`` holds the piece's token ids as little-endian 32-bit numbers.
    """

    def tokenise(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(ranks_path).encode_to_numpy
        for frame in frames:
            for i in range(0, len(frame), 256):
                some, rows = frame.iloc[i : i + 256], []
                for doc_id, text in zip(some["id"], some["text"]):
                    ids = np.append(encode(text or "", allowed_special="all"), SEPARATOR).astype("<u4")
                    rows += [(doc_id, p, start, n, ids[start : start + n].tobytes()) for p, (start, n) in enumerate(cut(len(ids)))]
                yield pd.DataFrame(rows, columns=["id", "piece", "start", "length", "ids"]).astype({"id": "Int64"})

    return id_and_text(docs, id_col, text_col).mapInPandas(tokenise, "id long, piece int, start long, length long, ids binary")


def pack_pieces(pieces: DataFrame) -> DataFrame:
    """Place every row of ``pieces``, which has a ``length`` and a unique ``piece_key``, in a sequence.

    Returns ``piece_key``, ``sequence_id`` and ``offset``. ``pieces`` is read several times.
    """
    short = pieces.where(F.col("length") < SEQUENCE_TOKENS).select("piece_key", "length")
    total = short.agg(F.sum("length")).first()[0] or 0
    groups = -(-total // GROUP_TOKENS) or 1

    def pack_group(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("piece_key", ignore_index=True)
        lengths, keys = frame["length"].tolist(), frame["piece_key"].tolist()
        rows = []
        for number, sequence in enumerate(pack(lengths)):
            offset = 0
            for i in sequence:
                rows.append((keys[i], 2 * ((key[0] << 32) + number), offset))
                offset += lengths[i]
        return pd.DataFrame(rows, columns=["piece_key", "sequence_id", "offset"])

    grouped = short.withColumn("group", F.pmod(F.xxhash64("piece_key"), F.lit(groups)))
    packed = grouped.groupBy("group").applyInPandas(pack_group, "piece_key long, sequence_id long, offset long")
    full = pieces.where(F.col("length") == SEQUENCE_TOKENS)
    return packed.unionByName(full.select("piece_key", (2 * F.col("piece_key") + 1).alias("sequence_id"), F.lit(0).cast("long").alias("offset")))


def pack_documents(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Where each piece of each document goes: ``id``, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id``, ``offset``.

    A null or empty text is one piece, the separator. Every row counts, repeated ones and
    those with a null id too. An empty table gives an empty result.
    """
    checksum = F.crc32("ids")
    pieces = materialize(
        token_pieces(docs, ranks_path, id_col, text_col)
        .select("id", "piece", "start", "length", checksum.alias("ids_crc32"), F.monotonically_increasing_id().alias("piece_key")), "pieces",
    )
    return pieces.join(pack_pieces(pieces), "piece_key").drop("piece_key")


def packed_sequences(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The training sequences themselves: ``sequence_id``, ``n_tokens`` and ``ids`` (little-endian 32-bit numbers)."""
    pieces = materialize(token_pieces(docs, ranks_path, id_col, text_col).withColumn("piece_key", F.monotonically_increasing_id()), "pieces")
    parts = F.sort_array(F.collect_list(F.struct("offset", F.hex("ids").alias("ids"))))
    return (
        pieces.join(pack_pieces(pieces), "piece_key").groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), F.unhex(F.array_join(parts["ids"], "")).alias("ids"))
    )


def document_packing(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The place of every document's tokens in training sequences of 2,048."""
    ranks_path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE)
    return pack_documents(read_table(spark, data_dir, "documents"), ranks_path).withColumnRenamed("id", "doc_id")
