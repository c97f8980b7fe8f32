"""Missing inputs, empty files, replacement on rerun and BI snapshot isolation."""

import pytest
from pyspark.sql.types import StructType

from recobro.plans import medallion
from recobro.sources.csv import land_csv_folder, read_csv_text, read_csv_typed, records_span_lines
from recobro.sources.storage import layer_path, read_raw
from recobro.specs import RAW_SCHEMAS


def test_missing_input_fails_naming_path(spark, tmp_path):
    missing = str(tmp_path / "nope")
    with pytest.raises(FileNotFoundError, match="nope"):
        read_raw(spark, missing, "deuda")
    with pytest.raises(FileNotFoundError, match="nope"):
        read_csv_typed(spark, f"{missing}/deuda.csv", RAW_SCHEMAS["deuda"])
    with pytest.raises(FileNotFoundError, match="nope"):
        medallion.silver_typed_refresh_run(spark, missing, str(tmp_path / "lake"))


def test_landing_skips_files_without_rows(spark, tmp_path):
    # Made-up extract files for this test, one of each kind the landing must tell apart.
    folder = tmp_path / "raw"
    (folder / "sub").mkdir(parents=True)
    (folder / "a.csv").write_text("id,amount,flag,day\n00123,1.5,True,2024-03-04\n00456,NA,False,\n")
    (folder / "b.csv").write_text("id,amount\n")
    (folder / "z.csv").write_text("")
    (folder / "c.CSV").write_text("id\n1\n")
    (folder / "d.txt").write_text("id\n1\n")
    (folder / "sub" / "e.csv").write_text("id\n1\n")
    lake = str(tmp_path / "lake")
    rows = land_csv_folder(spark, str(folder), lake).collect()
    assert [(r.table_name, r.n_rows, r.n_columns) for r in rows] == [("a", 2, 4)]
    landed = spark.read.parquet(layer_path(lake, "bronze", "a"))
    assert dict(landed.dtypes) == {"id": "bigint", "amount": "double", "flag": "boolean", "day": "string"}
    assert sorted(r.id for r in landed.collect()) == [123, 456]
    assert land_csv_folder(spark, str(tmp_path / "absent"), lake).count() == 0


def test_landing_reads_extracts_in_part_files(spark, tmp_path):
    # Made-up extract for this test, in two part files with a header each; the second one holds the only text.
    folder = tmp_path / "raw" / "a.csv"
    folder.mkdir(parents=True)
    (folder / "part-0.csv").write_text("id,code\n1,7\n2,8\n")
    (folder / "part-1.csv").write_text('id,code\n3,"two\nlines"\n')
    lake = str(tmp_path / "lake")
    assert [tuple(r) for r in land_csv_folder(spark, str(tmp_path / "raw"), lake).collect()] == [("a", 3, 2)]
    landed = spark.read.parquet(layer_path(lake, "bronze", "a"))
    assert sorted(tuple(r) for r in landed.collect()) == [(1, "7"), (2, "8"), (3, "two\nlines")]


@pytest.fixture
def small_splits(spark):
    """Files are split among tasks from 1 KB on."""
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1k")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def write_made_up_extract(path, last_cell):
    """600 rows, made up for these tests, and one more with the given text in its last cell."""
    path.write_text("id,code\n" + "".join(f"{k},c{k}\n" for k in range(600)) + f'600,"{last_cell}"\n')


def test_one_csv_file_is_split_unless_records_span_lines(spark, tmp_path, small_splits):
    for name, cell, split in (("flat", 'a ""b"", c', True), ("broken", "two\nlines", False)):
        write_made_up_extract(tmp_path / f"{name}.csv", cell)
        text = read_csv_text(spark, str(tmp_path / f"{name}.csv"))
        assert (text.rdd.getNumPartitions() > 1) == split
        rows = {r.id: r.code for r in text.collect()}
        assert rows == {str(k): f"c{k}" for k in range(600)} | {"600": cell.replace('""', '"')}


@pytest.mark.parametrize("line", ['1,5" pipe', '1,"x" y', "1,x\ry", "  ", '1,"x'])
def test_lines_that_may_not_be_records_are_found(spark, tmp_path, line):
    (tmp_path / "a.csv").write_text(f"a,b\n{line}\n", newline="")
    assert records_span_lines(spark, str(tmp_path / "a.csv"))


def test_typed_read_keeps_line_breaks_in_cells(spark, tmp_path, small_splits):
    schema = StructType().add("id", "long").add("code", "string")
    for name, cell in (("flat", "one line"), ("broken", "two\nlines")):
        write_made_up_extract(tmp_path / f"{name}.csv", cell)
        rows = read_csv_typed(spark, str(tmp_path / f"{name}.csv"), schema)
        assert (rows.rdd.getNumPartitions() > 1) == (name == "flat")
        assert {r.id: r.code for r in rows.collect()} == {k: f"c{k}" for k in range(600)} | {600: cell}


def test_one_csv_file_is_landed_by_many_tasks(spark, tmp_path, small_splits):
    (tmp_path / "raw").mkdir()
    write_made_up_extract(tmp_path / "raw" / "a.csv", "one line")
    assert [tuple(r) for r in land_csv_folder(spark, str(tmp_path / "raw"), str(tmp_path)).collect()] == [("a", 601, 2)]
    assert len(list((tmp_path / "bronze" / "a").glob("part-*.parquet"))) > 1


def test_rerun_replaces_and_bi_snapshot_is_isolated(spark, data_dir, tmp_path):
    root, lake = f"{data_dir}/sf0.001", str(tmp_path / "lake")
    first = medallion.medallion_full_refresh_run(spark, root, lake, "test_bi").collect()
    second = medallion.medallion_full_refresh_run(spark, root, lake, "test_bi").collect()
    assert sorted(first) == sorted(second)
    n = spark.table("test_bi.kpi_cliente_bi").count()
    gold = layer_path(lake, "gold", "kpi_cliente")
    spark.read.parquet(gold).limit(3).write.mode("overwrite").parquet(str(tmp_path / "small"))
    spark.read.parquet(str(tmp_path / "small")).write.mode("overwrite").parquet(gold)
    assert spark.table("test_bi.kpi_cliente_bi").count() == n
    medallion.gold_publish_bi_run(spark, lake, "test_bi")
    assert spark.table("test_bi.kpi_cliente_bi").count() == 3


def test_publishing_replaces_files_that_the_catalog_does_not_know(spark, data_dir, tmp_path):
    """A new session has an empty catalog, while the files of the last publication are still there."""
    root, lake = f"{data_dir}/sf0.001", str(tmp_path / "lake")
    first = medallion.medallion_full_refresh_run(spark, root, lake, "fresh_bi").collect()
    spark.sql("DROP TABLE fresh_bi.kpi_cliente_bi")
    assert any((tmp_path / "lake" / "warehouse" / "fresh_bi.db" / "kpi_cliente_bi").iterdir())
    assert sorted(medallion.medallion_full_refresh_run(spark, root, lake, "fresh_bi").collect()) == sorted(first)
    assert spark.table("fresh_bi.kpi_cliente_bi").count() == spark.table("fresh_bi.ext_kpi_cliente").count()


def test_quotes_inside_cells_are_kept(spark, tmp_path):
    (tmp_path / "q.csv").write_text('a,b\n"x,""y"",z","say ""hi"""\n')
    schema = StructType().add("a", "string").add("b", "string")
    assert tuple(read_csv_typed(spark, str(tmp_path / "q.csv"), schema).first()) == ('x,"y",z', 'say "hi"')


def test_generic_silver_reads_bronze_and_its_own_output(spark, tmp_path):
    spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], "Id int, Name string").write.parquet(f"{tmp_path}/bronze/gestores")
    for source, target in (("bronze", "first"), ("first", "second")):
        medallion.silver_generic_refresh_run(spark, f"{tmp_path}/{source}", f"{tmp_path}/{target}", tables=("gestores",))
    first, second = (spark.read.parquet(f"{tmp_path}/{x}/gestores") for x in ("first", "second"))
    assert first.columns == ["id", "name"] and sorted(map(str, first.collect())) == sorted(map(str, second.collect()))
