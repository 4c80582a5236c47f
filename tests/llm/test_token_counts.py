import os
import random

from tokenizers import Tokenizer, models, pre_tokenizers

from forgeline.llm.token_counts import MODEL_FILE, TokenCounter, count_tokens, document_token_counts, unigram_vocabulary

VOCABULARY = unigram_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))


def reference(vocabulary):
    tokenizer = Tokenizer(models.Unigram(vocabulary, unk_id=0, byte_fallback=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace()
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False).ids)


def test_counts_match_the_tokenizer(spark, small_dir):
    expected = reference(VOCABULARY)
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    assert {r.doc_id: r.n_tokens for r in document_token_counts(spark, small_dir).collect()} == {i: expected(t) for i, t in texts.items()}


def test_odd_texts(spark):
    texts = [None, "", " ", "   a  b ", "\n\n", "▁x▁", "𝒳𝒴 é 日本", "x" * 30_000, "<0x0A> <s>", "a\x00b"]
    rows = [(i, t, None) for i, t in enumerate(texts)] + [(None, "a", 1), (None, "a", 1)]
    found = count_tokens(spark.createDataFrame(rows, "doc_id long, text string, n_tokens int"), VOCABULARY).collect()
    expected = reference(VOCABULARY)
    assert [(r.id, r.n_tokens) for r in found] == [(i, expected(t)) for i, t, _ in rows]


def test_ties_go_the_tokenizers_way():
    rng = random.Random(8)
    for _ in range(30):
        pieces = {"<unk>", *(f"<0x{b:02X}>" for b in range(256)), "▁"}
        pieces |= {"".join(rng.choices("abc", k=rng.randrange(1, 5))) for _ in range(12)}
        vocabulary = [(p, -float(rng.randrange(1, 4))) for p in sorted(pieces, key=lambda p: (p != "<unk>", p))]
        counter, expected = TokenCounter(vocabulary), reference(vocabulary)
        for _ in range(40):
            text = "".join(rng.choices("abcd ", k=rng.randrange(15)))
            assert counter.count(text) == expected(text), text
