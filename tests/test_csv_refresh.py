"""A refresh from CSV extracts stores the same tables as one from Parquet extracts."""

import csv
import os

import pytest

from recobro.plans import medallion
from recobro.sources.csv import land_csv_folder
from recobro.specs import GENERIC_TABLES, RAW_SCHEMAS
from tests.compare import assert_same


@pytest.fixture(scope="module")
def extracts(spark, data_dir, tmp_path_factory):
    """The smallest tables as CSV files whose headers tell nothing; NULL and empty text are both empty cells."""
    folder = tmp_path_factory.mktemp("extracts")
    for table in GENERIC_TABLES:
        rows = spark.read.parquet(os.path.join(data_dir, "sf0.001", f"{table}.parquet"))
        with open(folder / f"{table}.csv", "w", newline="") as file:
            out = csv.writer(file, lineterminator="\n")
            out.writerow([f"columna {k}" for k in range(len(rows.columns))])
            out.writerows(["" if x is None else x for x in row] for row in rows.collect())
    return str(folder)


def test_silver_equals_that_from_parquet(spark, data_dir, extracts, tmp_path):
    lakes = {"csv": str(tmp_path / "csv"), "parquet": str(tmp_path / "parquet")}
    summary = medallion.medallion_full_refresh_run(spark, extracts, lakes["csv"], "csv_refresh_test", "csv")
    assert {r.layer for r in summary.collect()} == {"silver", "gold", "bi"}
    medallion.silver_typed_refresh_run(spark, f"{data_dir}/sf0.001", lakes["parquet"])
    for table in RAW_SCHEMAS:
        stored = {k: spark.read.parquet(f"{lake}/silver/{table}") for k, lake in lakes.items()}
        expected = stored["parquet"].replace("", None)
        assert_same(stored["csv"].collect(), expected.collect())
    profile = medallion.silver_column_profile(spark, lakes["csv"])
    first = {(r.table_name, r.column_name): tuple(r)[2:] for r in profile.collect()}
    for table in RAW_SCHEMAS:
        rows = spark.read.parquet(f"{lakes['csv']}/silver/{table}").collect()
        for name in RAW_SCHEMAS[table].fieldNames():
            values = [r[name] for r in rows if r[name] is not None]
            assert first[table, name] == (len(rows), len(values), len(set(values)))


def test_missing_extract_is_named_before_anything_is_written(spark, tmp_path):
    (tmp_path / "clientes.csv").write_text("a\n1\n")
    with pytest.raises(FileNotFoundError, match="promesas_pago.csv"):
        medallion.medallion_full_refresh_run(spark, str(tmp_path), str(tmp_path / "lake"), "none", "csv")
    assert not (tmp_path / "lake").exists()


def test_stages_run_alone_or_together(spark, extracts, tmp_path):
    together = medallion.raw_folder_to_silver_run(spark, extracts, str(tmp_path / "a"), multi_line=False).collect()
    land_csv_folder(spark, extracts, str(tmp_path / "b"))
    medallion.promote_bronze_run(spark, str(tmp_path / "b"))
    assert medallion.promotion_check(spark, str(tmp_path / "b")).collect() == together
    assert [r.table_name for r in together] == list(GENERIC_TABLES)
    for table in GENERIC_TABLES:
        a, b = (spark.read.parquet(str(tmp_path / lake / "silver_generic" / table)) for lake in "ab")
        assert a.dtypes == b.dtypes and a.exceptAll(b).isEmpty() and a.count() == b.count() == a.distinct().count()
