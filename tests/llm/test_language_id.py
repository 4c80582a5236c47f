import zlib

import pytest

from forgeline.llm.language_id import document_languages, drop_unidentified, fit_on_documents, language_of

SCHEMA = "doc_id long, text string, lang string, found string"


def test_held_out_accuracy(spark, medium_dir):
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{medium_dir}/documents.parquet").collect()}
    found = document_languages(spark, medium_dir).collect()
    assert sorted(r.doc_id for r in found) == sorted(truth)
    judged = [r for r in found if r.held_out and truth[r.doc_id] and r.lang_pred != "und"]
    assert sum(r.lang_pred == truth[r.doc_id] for r in judged) > 0.95 * len(judged)
    assert all(0 <= r.score <= 1 for r in found)
    mean_score = sum(r.score for r in judged) / len(judged)
    assert mean_score == pytest.approx(sum(r.lang_pred == truth[r.doc_id] for r in judged) / len(judged), abs=0.05)


def test_odd_texts(spark):
    rows = [(i, ["the cat and the dog " * 3, "der hund und die katze " * 3][i % 2], ["en", "de"][i % 2], "x") for i in range(60)]
    rows += [(100, None, "en", None), (101, "", None, None), (102, "123 !?", "de", None), (None, "the dog", None, None),
             (103, "und die katze " * 30_000, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    model = fit_on_documents(docs)
    found = {r.doc_id: r.p for r in docs.select("doc_id", language_of(docs["text"], model).alias("p")).collect()}
    assert [found[i].lang for i in (100, 101, 102, None, 103, 0, 1)] == ["und", "und", "und", "en", "de", "en", "de"]
    kept = drop_unidentified(docs, model)
    assert kept.columns == ["doc_id", "text", "lang", "found"] and kept.count() == 62


def test_held_out_texts_teach_nothing(spark):
    rows = [(i, ["the cat and the dog", "der hund und die katze"][i % 2], ["en", "de"][i % 2]) for i in range(80)]
    other = [(i, "zzz qqq" if zlib.crc32(str(i).encode()) % 4 == 2 else text, lang) for i, text, lang in rows]
    one, two = (fit_on_documents(spark.createDataFrame(r, "doc_id long, text string, lang string")) for r in (rows, other))
    assert rows != other and (one.idf == two.idf).all() and (one.weights == two.weights).all() and one.temperature == two.temperature


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert drop_unidentified(docs, fit_on_documents(docs)).count() == 0


def test_texts_stay_when_no_language_was_learned(spark):
    rows = [(1, "some words", None), (2, "été", None), (3, "12 !?", None), (4, None, None), (5, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in drop_unidentified(docs, fit_on_documents(docs)).collect()) == [1, 2]
