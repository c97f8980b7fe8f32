import numpy as np

from recobro.llm.language_id import fit, mixture, predict

ENGLISH = "the quick brown fox jumps over the lazy dog while the children watch from the old wooden house near the river"
SPANISH = "el perro duerme bajo la mesa mientras los niños juegan en la calle con una pelota roja y cantan canciones"
GERMAN = "der hund schläft unter dem tisch während die kinder auf der straße mit einem roten ball spielen und lieder singen"


def shuffled(text: str, seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(text.split(), n))


def test_single_and_mixed_texts(spark):
    rows = [(k, shuffled(t, k, 40), lang) for lang, t in (("en", ENGLISH), ("es", SPANISH), ("de", GERMAN)) for k in range(20)]
    rows += [(90, None, "en"), (91, "text without a language", None)]
    model = fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert model.languages == ["de", "en", "es"]
    for lang, text in (("en", ENGLISH), ("es", SPANISH), ("de", GERMAN)):
        assert list(mixture(shuffled(text, 99, 30), model)) == [lang]
    both = mixture(f"{shuffled(ENGLISH, 7, 60)} {shuffled(SPANISH, 8, 30)}", model)
    assert set(both) == {"en", "es"} and abs(both["en"] - 2 / 3) < 0.1
    odd = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, "12 + 3 = ?", "x"), (4, ENGLISH * 500, "x")], "doc_id long, text string, score string")
    got = {r.doc_id: (r.lang_pred, r.score) for r in predict(odd, model).collect()}
    assert got == {1: ("und", 0.0), 2: ("und", 0.0), 3: ("und", 0.0), 4: ("en", 1.0)}


def test_without_labelled_text(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    assert predict(docs, fit(docs)).first().lang_pred == "und"
    assert predict(docs.limit(0), fit(docs)).count() == 0
