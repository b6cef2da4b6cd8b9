import datetime as dt
import zipfile

import pytest

from tallyworks.sources.archives import read_workbooks, read_zipped_csv
from tallyworks.sources.delimited import (
    read_delimited,
    read_csv_by_name,
    read_ragged,
    write_delimited,
)
from tallyworks.sources.outputs import OutputWriter
from tallyworks.sources.shards import (
    list_partitions,
    list_snapshots,
    read_partitioned,
    read_snapshot,
    write_snapshot,
    write_partitioned,
)
from tallyworks.sources.tables import SchemaMismatchError, conform, load
from tallyworks.sources.warehouse import Warehouse, run_query
from tests.made_up import EDGE_CASE_STRINGS, write_tables
from tests.support import rows


def test_enforce_schema_reports_all_mismatches_and_converts_nan_to_null(spark):
    df = spark.sql("SELECT 1 AS a, double('NaN') AS b, 'x' AS c")
    assert rows(conform(df, "b double, a bigint")) == [(None, 1)]
    with pytest.raises(SchemaMismatchError, match="c is string, not int; d is missing"):
        conform(df, "c int, d int")


def test_load_pushes_down_filters_and_prunes_columns(spark, tmp_path, capsys):
    data_dir = write_tables(tmp_path, {"stock_history": []})
    load(spark, data_dir, "stock_history", positive=["adjusted"]).select(
        "symbol"
    ).explain("formatted")
    plan = capsys.readouterr().out
    assert "GreaterThan(adjusted,0.0)" in plan
    assert "ReadSchema: struct<symbol:string,adjusted:double>" in plan


def test_delimited_round_trip_preserves_edge_case_strings(spark, table, tmp_path):
    schema = "text string, x double"
    path = str(tmp_path / "export")
    texts = [*EDGE_CASE_STRINGS, "NA", "\\NA", "\\\\NA", "NA\n", "DNA"]
    df = table(
        schema, [*[(text, -1234.5) for text in texts], ("a;b", 1e-9), (None, None)]
    )
    write_delimited(df, path, sep=";", decimal=",")
    assert rows(
        read_delimited(spark, path, schema, sep=";", decimal=",", multiline=True)
    ) == rows(df)


@pytest.mark.parametrize("split_bytes", ["200", "128m"])
def test_skips_leading_lines_in_every_file_regardless_of_split_size(
    spark, tmp_path, split_bytes
):
    for name in "abc":
        (tmp_path / f"{name}.csv").write_text(
            "Extract\nname,n\n" + "".join(f"name,{n}\n" for n in range(50))
        )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    assert rows(
        read_delimited(
            session, str(tmp_path), "name string, n int", skip=1, columns=["n"]
        )
    ) == sorted(3 * list(zip(range(50))))


def test_types_are_inferred_without_a_schema(spark, tmp_path):
    (tmp_path / "stores.csv").write_bytes(b"store,size\r1,2.5\r2,NA\r")
    assert rows(read_delimited(spark, str(tmp_path))) == [(1, 2.5), (2, None)]


def test_unions_csv_files_with_normalized_headers_and_source_file_names(
    spark, tmp_path
):
    (tmp_path / "a b+c.csv").write_text("Area Code,Extra,Rate\nZ1,x,1.5\n")
    (tmp_path / "d.csv").write_text("Area Code,Extra,Rate\nZ2,y,\n")
    assert rows(
        read_csv_by_name(spark, str(tmp_path), "rate double, area_code string")
    ) == [(None, "Z2", "d.csv"), (1.5, "Z1", "a b+c.csv")]


def test_header_format_and_column_order_can_vary_by_file(spark, tmp_path):
    schema = "area_code string, rate double"
    assert rows(read_csv_by_name(spark, str(tmp_path), schema)) == []
    (tmp_path / "a b%.csv").write_text("\ufeffArea Code,Rate\nNA,1.5\n")
    (tmp_path / "c.csv").write_text('"rate",area_code\n2,Z2\n')
    (tmp_path / "d.csv").write_text('area_code,RATE\n"",3\n')
    expected = [("", 3, "d.csv"), ("NA", 1.5, "a b%.csv"), ("Z2", 2, "c.csv")]
    assert rows(read_csv_by_name(spark, str(tmp_path), schema)) == expected
    assert rows(read_csv_by_name(spark, str(tmp_path), schema, null="NA"))[0] == (
        None,
        1.5,
        "a b%.csv",
    )
    with pytest.raises(ValueError, match="lacks the columns year"):
        read_csv_by_name(spark, str(tmp_path), "year int")


def test_large_csv_is_split_across_partitions(spark, tmp_path):
    (tmp_path / "large.csv").write_text(
        "Row No\n" + "".join(f"{n}\n" for n in range(5_000))
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    df = read_csv_by_name(session, str(tmp_path), "row_no int").selectExpr(
        "row_no", "spark_partition_id()"
    )
    row_numbers, partition_ids = zip(*rows(df))
    assert row_numbers == tuple(range(5_000)) and len(set(partition_ids)) >= 5


def test_malformed_log_line_does_not_affect_other_lines(spark, tmp_path):
    # The unclosed quote and truncated line are synthetic test data.
    (tmp_path / "rig.log").write_text('a,"b\n1, 2 ,3,4,5\nx,y,z\n')
    valid_df, rejected_df = read_ragged(spark, str(tmp_path), {"second": 2, "third": 3})
    assert rows(valid_df) == [("rig.log", 3, "y", "z"), ("rig.log", 5, "2", "3")]
    assert rows(rejected_df.select("raw_line")) == [('a,"b',)]


def test_reads_named_member_from_every_archive(spark, tmp_path):
    for i, line in enumerate(['x,"a, b",1', 'x,"",NA']):
        with zipfile.ZipFile(tmp_path / f"{i}.zip", "w") as archive:
            archive.writestr("readme.txt", "not a table")
            archive.writestr("data.csv", f"extra,name,n\n{line}\n")
    assert rows(
        read_zipped_csv(spark, str(tmp_path), "data.csv", "name string, n int")
    ) == [("", None), ("a, b", 1)]


def test_reads_cell_range_with_shared_strings_dates_and_missing_cells(spark, tmp_path):
    parts = {
        "workbook.xml": '<sheets><sheet name="Notes" r:id="a"/><sheet name="Data" r:id="b"/></sheets>',
        "_rels/workbook.xml.rels": """<Relationship Id="a" Target="none.xml"/>
            <Relationship Id="b" Target="/xl/two.xml"/>""",
        "sharedStrings.xml": "<si><t>Title</t></si><si><r><t>rich </t></r><r><t>text</t></r></si>",
        "two.xml": """<sheetData><row r="1"><c r="B1" t="s"><v>0</v></c></row>
            <row r="2"><c r="A2"><v>9</v></c><c t="s"><v>1</v></c><c><v>45292</v></c><c><v>1.2E3</v></c></row>
            <row r="4"><c r="B4" t="inlineStr"><is><t>b</t></is></c><c r="D4" t="e"><v>#N/A</v></c></row>
            <row r="5"><c r="B5" t="str"><v>total</v></c></row></sheetData>""",
    }
    with zipfile.ZipFile(tmp_path / "book.xlsx", "w") as workbook:
        for name, content in parts.items():
            workbook.writestr(
                f"xl/{name}",
                f'<part xmlns="urn:sheet" xmlns:r="urn:links">{content}</part>',
            )
    df = read_workbooks(
        spark, str(tmp_path), "Data", "B2:D4", "name string, day date, n bigint"
    )
    assert rows(df) == [("b", None, None), ("rich text", dt.date(2024, 1, 1), 1200)]


def test_partition_overwrite_preserves_others_and_range_read_prunes_partitions(
    spark, table, tmp_path
):
    root = str(tmp_path / "store")
    schema = "x int, day string"
    write_partitioned(table(schema, [(1, "01"), (2, "02"), (3, "03")]), root, "day")
    write_partitioned(table(schema, [(20, "02")]), root, "day")
    # Add a corrupt file so that the read fails unless this partition is pruned.
    (tmp_path / "store" / "day=03" / "broken.parquet").write_text("not Parquet")
    assert list_partitions(spark, root, "day") == ["01", "02", "03"]
    assert rows(read_partitioned(spark, root, schema, "day", "01", "02")) == [
        (1, "01"),
        (20, "02"),
    ]


def test_reads_latest_snapshot_as_of_date(spark, table, tmp_path):
    for day in (1, 5, 9):
        write_snapshot(table("x int", [(day,)]), str(tmp_path), dt.date(2024, 1, day))
    assert rows(read_snapshot(spark, str(tmp_path), dt.date(2024, 1, 8))) == [(5,)]
    with pytest.raises(FileNotFoundError):
        read_snapshot(spark, str(tmp_path), dt.date(2023, 1, 1))


def test_same_day_snapshot_does_not_overwrite_previous(spark, table, tmp_path):
    for value in (1, 2):
        write_snapshot(table("x int", [(value,)]), str(tmp_path), dt.date(2024, 1, 1))
    assert [
        rows(spark.read.parquet(path)) for path in list_snapshots(spark, str(tmp_path))
    ] == [[(1,)], [(2,)]]


def test_warehouse_tables_can_be_overwritten_listed_and_joined_to_dataframes(
    spark, table, tmp_path
):
    warehouse = Warehouse(spark, "shop", str(tmp_path))
    for value in (1, 2):
        warehouse.save(table("x int", [(value,)]), "stock")
    assert warehouse.tables() == ["stock"]
    assert rows(warehouse.open("stock")) == [(2,)]
    lookup_df = table("x int, y int", [(2, 7)])
    assert rows(
        run_query(
            spark,
            "SELECT y FROM shop.stock JOIN {wanted} USING (x)",
            wanted=lookup_df,
            unused=lookup_df,
        )
    ) == [(7,)]


def test_rerun_overwrites_outputs_only_with_explicit_output_dir(spark, table, tmp_path):
    for value in (1, 2):
        df = OutputWriter(spark, "job", str(tmp_path)).table(
            "t", table("key int, x int", [(value, value)]), ["key"]
        )
    assert rows(df) == [(2, 2)]
    assert OutputWriter(spark, "job").folder != OutputWriter(spark, "job").folder
