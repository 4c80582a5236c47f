import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from forgeline.llm.packing import RANKS_FILE, cut, document_packing, pack, pack_documents, packed_sequences

TOKENIZERS = os.environ["TOKENIZER_DIR"]
SCHEMA = "doc_id long, text string, piece int, length string"


def reference_ids(texts):
    tokenizer = Tokenizer.from_file(os.path.join(TOKENIZERS, "byte_bpe_50k.json"))
    return [e.ids + [0] for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def check(rows, texts):
    """Every document's pieces join up to its ids, and sequences are gapless and within the limit."""
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.id].append(r)
        by_sequence[r.sequence_id].append((r.offset, r.length))
    assert set(by_doc) == set(texts)
    for doc_id, ids in zip(texts, reference_ids(texts.values())):
        pieces = sorted(by_doc[doc_id], key=lambda r: r.piece)
        assert [(r.start, r.length) for r in pieces] == cut(len(ids))
        for r in pieces:
            assert r.ids_crc32 == zlib.crc32(np.array(ids[r.start : r.start + r.length], "<u4").tobytes())
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048
    total = sum(r.length for r in rows)
    assert len(by_sequence) <= total / 2048 * 1.02 + 2


def test_documents_match_the_tokenizer(spark, medium_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{medium_dir}/documents.parquet").collect()}
    check(document_packing(spark, medium_dir).withColumnRenamed("doc_id", "id").collect(), texts)


def test_odd_texts(spark):
    texts = [None, "", " ", "\n\n  a", "<|endoftext|> b", "x" * 5000, "word " * 2047, "word " * 2048, "日本語 é 𝒳 \x00", "it's  we'll"]
    texts += [" ".join(random.Random(i).choices(["a", "the", "Zug", "1234", "--"], k=i)) for i in range(0, 900, 9)]
    rows = [(i, t, 1, "clash") for i, t in enumerate(texts)]
    check(pack_documents(spark.createDataFrame(rows, SCHEMA), os.path.join(TOKENIZERS, RANKS_FILE)).collect(), dict(enumerate(texts)))


def test_repeated_rows_and_empty_table(spark):
    path = os.path.join(TOKENIZERS, RANKS_FILE)
    rows = [(1, "a b c", None, None)] * 3 + [(None, "d", None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert sorted(str(r.id) for r in pack_documents(docs, path).collect()) == ["1", "1", "1", "None"]
    (sequence,) = packed_sequences(docs, path).collect()
    ids = np.frombuffer(sequence.ids, "<u4").tolist()
    assert sequence.n_tokens == len(ids) == 14 and ids.count(0) == 4
    assert pack_documents(spark.createDataFrame([], SCHEMA), path).count() == 0


def test_pack_uses_every_piece_once_and_exchanges_for_two():
    rng = random.Random(1)
    lengths = [min(2048, int(rng.expovariate(1 / 700)) + 1) for _ in range(5000)]
    packed = pack(lengths)
    assert sorted(i for s in packed for i in s) == list(range(5000))
    assert all(sum(lengths[i] for i in s) <= 2048 for s in packed)
    assert len(packed) <= sum(lengths) / 2048 * 1.01 + 1
    # Greedy filling takes 6 and 3; exchanging the 3 for 2 and 2 leaves no gap.
    assert [sorted([6, 3, 2, 2][i] for i in s) for s in pack([6, 3, 2, 2], limit=10)] == [[2, 2, 6], [3]]
