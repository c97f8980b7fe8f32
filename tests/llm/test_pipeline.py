import pytest

import corpus_pipeline
from tests.llm.text_samples import DOCUMENTS, words


def stage(name):
    return dict(corpus_pipeline.STAGES)[name]


def test_one_of_each_group_of_copies_stays(spark):
    text = " ".join(words(1, 40))
    rows = [(3, text, "en", "a", 1), (2, text + " end", "en", "b", 1), (2, text + " end", "en", "b", 1), (5, "other words", None, None, None), (6, None, None, None, None)]
    kept = stage("near_copies")(spark, spark.createDataFrame(rows, DOCUMENTS), "")
    assert sorted(r.doc_id for r in kept.collect()) == [2, 5, 6] and kept.columns == [x.split()[0] for x in DOCUMENTS.split(", ")]


def test_copies_are_told_apart_without_unique_ids(spark):
    first, second, third = (" ".join(words(k, 40)) for k in (3, 4, 5))
    rows = [(1, first), (1, second), (1, second + " end"), (None, third), (None, third + " end"), (7, first + " end"), (None, second)]
    docs = spark.createDataFrame([(*x, "en", "a", 1) for x in rows], DOCUMENTS)
    kept = [(r.doc_id, r.text.removesuffix(" end")) for r in stage("near_copies")(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted([(1, first), (1, second), (None, third)], key=str)


def test_repeated_passages_are_cut(spark):
    passage = " ".join(words(2, 60))
    rows = [(1, f"first {passage}", "en", "a", 1), (2, f"begin {passage} finish", "en", "a", 1), (3, passage, "en", "a", 1), (4, "", None, None, 0)]
    kept = {r.doc_id: r for r in stage("repeated_passages")(spark, spark.createDataFrame(rows, DOCUMENTS), "").collect()}
    assert set(kept) == {1, 2, 4} and kept[1].text == rows[0][1]
    assert kept[2].text == "begin finish" and kept[2].n_chars == len(kept[2].text)


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory):
    """A folder with small made-up labels and benchmark items, and documents whose columns have names that stages use."""
    folder = str(tmp_path_factory.mktemp("inputs"))
    good = [" ".join(words(100 + k, 60)).capitalize() + "." for k in range(80)]
    bad = ["!! $$ 12 %% " * (5 + k % 9) for k in range(80)]
    labels = [(k, int(k < 80)) for k in range(160)] + [(1000, None), (2000, 1)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    item = " ".join(words(7, 30))
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    rows = [(k, x, "en", f"s{k % 3}") for k, x in enumerate(good + bad)]
    rows += [(200, f"{good[3]} {item} {good[4]}", "en", "s1"), (201, None, None, None), (201, "", None, None)]
    names = "score", "copy", "size", "target", "copies", "taken", "row", "key", "group", "row_key"
    docs = spark.createDataFrame([(*x, len(x[1] or ""), *range(len(names))) for x in rows], f"{DOCUMENTS}, " + ", ".join(f"{n} long" for n in names))
    return folder, docs


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES])
def test_stages_keep_columns_of_any_name(spark, inputs, name):
    folder, docs = inputs
    kept = stage(name)(spark, docs, folder)
    assert kept.columns == docs.columns + ["copy_2"] * (name == "source_mix")
    assert all(tuple(r)[5:15] == tuple(range(10)) for r in kept.collect())
    assert stage(name)(spark, docs.limit(0), folder).count() == 0


def test_poor_texts_go(spark, inputs):
    folder, docs = inputs
    kept = {r.doc_id for r in stage("quality")(spark, docs, folder).collect()}
    assert kept >= set(range(80)) and not kept & set(range(80, 160))


def test_texts_with_benchmark_items_go(spark, inputs):
    folder, docs = inputs
    kept = [r.doc_id for r in stage("benchmark_leaks")(spark, docs, folder).collect()]
    assert sorted(kept) == [*range(160), 201, 201]


def test_mix_repeats_documents_up_to_two_times(spark, inputs):
    folder, docs = inputs
    mixed = stage("source_mix")(spark, docs, folder)
    assert mixed.agg({"copy_2": "max"}).first()[0] == 2
    assert mixed.groupBy("doc_id", "text", "copy_2").count().where("count > 1").isEmpty()


def test_whole_run(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    mixed = corpus_pipeline.run(spark, root)
    source = spark.read.parquet(f"{root}/documents.parquet")
    assert mixed.columns == [*source.columns, "copy"]
    assert 0 < mixed.select("doc_id").distinct().count() < source.count()
    assert mixed.groupBy("doc_id", "copy").count().where("count > 1").isEmpty()
