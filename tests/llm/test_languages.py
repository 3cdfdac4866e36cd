"""Language identification: held-out accuracy, the backoff by hand, and odd texts."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from lakescope.llm.language_id import UNKNOWN, learn_languages, predict_languages

from .corpus import SCHEMA, odd_texts

ROWS = [(1, "the cat and the dog", "en"), (2, "die Katze und der Hund", "de"), (3, None, "fr"), (4, "the und", None), (5, "", "en")]


def labelled(spark, rows=ROWS):
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


def predicted(spark, texts, model):
    rows = spark.createDataFrame([(i, text, "x", None, 7) for i, text in enumerate(texts)], SCHEMA)
    found = {r.doc_id: r for r in predict_languages(rows, model).collect()}
    assert len(found) == len(texts) and all(0 <= r.score <= 1 for r in found.values())
    return [found[i].lang_pred for i in range(len(texts))]


def test_known_words_count_before_their_letters(spark):
    model = learn_languages(labelled(spark))
    assert model.names == ["de", "en"]
    # 'the' is a known word; 'katzen' is not and is judged by its five-letter parts; 'xxu' by single letters only
    assert predicted(spark, ["the", "DIE", "katzen", "dogs", "xxu", "the the und"], model) == ["en", "de", "de", "en", "de", "en"]
    en = model.names.index("en")
    total = 5 + 0.5 * (len(model.tables[0]) + 1)
    assert np.isclose(model.logs[model.tables[0]["the"], en], np.log(2.5 / total))


def test_texts_without_letters_or_languages(spark):
    model = learn_languages(labelled(spark))
    assert predicted(spark, [None, "", "12 34_ ?!", "語", "١٢"], model) == [UNKNOWN, UNKNOWN, UNKNOWN, "de", UNKNOWN]
    assert UNKNOWN not in predicted(spark, [t for t in odd_texts() if t and t.strip()], model)
    nothing = learn_languages(labelled(spark, [(1, None, "en"), (2, "some text", None)]))
    assert nothing.names == [] and predicted(spark, ["some text", None], nothing) == [UNKNOWN, UNKNOWN]
    assert predict_languages(spark.createDataFrame([], SCHEMA), model).count() == 0


def test_held_out_documents(spark, medium_dir):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet")
    held = F.col("doc_id") % 3 == 0
    rows = predict_languages(docs.where(held), learn_languages(docs.where(~held))).join(docs, "doc_id").where("lang IS NOT NULL")
    right, n = rows.agg(F.sum((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    print(right, n)
    assert right >= 0.97 * n
