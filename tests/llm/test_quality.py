from pyspark.sql import functions as F

from recobro.llm.quality import fit, score_quality, tree_rules
from tests.llm.text_samples import words


def test_separates_texts_that_were_not_learned_from(spark):
    good = [(k, " ".join(words(k, 60)).capitalize() + ".", 1) for k in range(0, 300, 2)]
    bad = [(k, " ".join(f"{w}!!! $$$ 100%" for w in words(k, 4)[:2] * 12), 0) for k in range(1, 300, 2)]
    rows = spark.createDataFrame(good + bad, "doc_id long, text string, label int")
    labels = rows.where("doc_id < 200").select("doc_id", "label")
    model = fit(rows.select("doc_id", "text"), labels.unionByName(spark.createDataFrame([(None, 1), (5, None)], labels.schema)))
    assert 0 < len(model.rules) < 100
    scored = score_quality(rows.withColumn("score", F.lit("replaced")), model).where("doc_id >= 200").collect()
    assert all((r.score >= 0.7) == (r.label == 1) for r in scored)
    odd = score_quality(spark.createDataFrame([(1, None), (2, ""), (3, " ")], "doc_id long, text string"), model).collect()
    assert len({r.score for r in odd}) == 1 and 0 <= odd[0].score <= 1


def test_without_labels_or_with_one_class(spark):
    docs = spark.createDataFrame([(1, "a text"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0)], "doc_id long, label int")
    assert all(r.score < 0.1 for r in score_quality(docs, fit(docs, labels)).collect())
    assert all(r.score > 0.9 for r in score_quality(docs, fit(docs, labels.limit(0))).collect())


def test_rules_are_all_paths():
    tree = "Tree 0 (weight 1.0):\n  If (feature 0 <= 1.5)\n   If (feature 1 <= 2.0)\n    Predict: 0\n   Else (feature 1 > 2.0)\n    Predict: 1\n  Else (feature 0 > 1.5)\n   Predict: 1"
    assert [len(r.bounds) for r in tree_rules(tree)] == [1, 2, 2, 1]
