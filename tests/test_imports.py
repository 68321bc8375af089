"""Imports: record splitting and typing, all-or-nothing entries, hooks, audit, restart."""

from __future__ import annotations

import io
import zipfile
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from proofdesk import runs
from proofdesk.session import new_run_dir
from proofdesk.sinks.catalog import TableCatalog
from proofdesk.sources.delimited import parse_fields, type_records
from proofdesk.sources.tables import Tables

MANIFEST = ("entry_id bigint, name string, file_path string, file_name string, file_type string, "
            "target_table string, before_sql string, after_sql string, is_ftp boolean")
FILES = "file_name string, folder string, size_bytes bigint, landed_ts timestamp_ntz"
LINES = "file_name string, line_no bigint, line string"


def test_split_and_unquote(spark):
    # made-up lines with quoting edge cases
    lines = ['a,"b,""c""",,d', '', ',', '"x"', 'plain "mid" text,2']
    got = [r.f for r in spark.createDataFrame([(x,) for x in lines], "line string")
           .select(parse_fields(F.col("line")).alias("f")).collect()]
    assert got == [["a", 'b,"c"', None, "d"], [None], [None, None], ["x"], ['plain "mid" text', "2"]]


def test_typing_by_position(spark):
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("amt", T.DecimalType(19, 4)),
                           T.StructField("ts", T.TimestampNTZType()), T.StructField("d", T.DateType()),
                           T.StructField("b", T.BooleanType())])
    # made-up records: good, impossible date, text in money, out-of-range id, too many decimals,
    # hour 24, wrong field count, padded number
    recs = ["1,12.5,2024-01-02 03:04:05,2024-02-29,TRUE", "2,1,2024-02-30 00:00:00,,",
            "3,abc,,,", "99999999999999999999,1,,,", "4,1.23456,,,", "5,1,2024-01-02 24:00:00,,",
            "6,1", " 7,1,,,"]
    df = spark.createDataFrame([(x,) for x in recs], "line string").select(
        "line", parse_fields(F.col("line")).alias("fields"))
    got = [(r.bad, r.bad_field) for r in type_records(df, schema).collect()]
    assert got == [(False, None), (True, 3), (True, 2), (True, 1), (True, 2), (True, 3), (True, 0), (True, 1)]


def _workbook(sheet_rows: str, strings: str = "") -> bytes:
    """A made-up workbook whose second sheet, the active one, holds ``sheet_rows``."""
    main = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as book:
        book.writestr("xl/workbook.xml", f'<workbook {main} xmlns:r="{rel}"><bookViews><workbookView activeTab="1"/>'
                      '</bookViews><sheets><sheet r:id="a"/><sheet r:id="b"/></sheets></workbook>')
        book.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/'
                      '2006/relationships"><Relationship Id="a" Target="worksheets/sheet1.xml"/>'
                      '<Relationship Id="b" Target="worksheets/sheet2.xml"/></Relationships>')
        book.writestr("xl/styles.xml", f'<styleSheet {main}><numFmts><numFmt numFmtId="170" formatCode="yyyy\\-mm"/>'
                      '<numFmt numFmtId="171" formatCode="0.00&quot;days&quot;"/></numFmts><cellXfs><xf numFmtId="0"/>'
                      '<xf numFmtId="14"/><xf numFmtId="170"/><xf numFmtId="171"/></cellXfs></styleSheet>')
        book.writestr("xl/sharedStrings.xml", f"<sst {main}>{strings}</sst>")
        book.writestr("xl/worksheets/sheet1.xml", f"<worksheet {main}><sheetData/></worksheet>")
        book.writestr("xl/worksheets/sheet2.xml", f"<worksheet {main}><sheetData>{sheet_rows}</sheetData></worksheet>")
    return out.getvalue()


def test_append_goes_by_column_name(spark):
    catalog = TableCatalog.create(spark, new_run_dir(spark, "test-append"))
    catalog.save("notes", spark.createDataFrame([("kept", "a", 1)], "note string, name string, id long"))
    catalog.append("notes", spark.createDataFrame([(2, "b")], "id long, name string"))
    assert sorted(map(str, catalog.table("notes").collect())) == [
        "Row(note='kept', name='a', id=1)", "Row(note=None, name='b', id=2)"]
    with pytest.raises(ValueError, match="no column other"):
        catalog.append("notes", spark.createDataFrame([(2,)], "other long"))


def test_nightly_run_scores_the_imported_tables(spark, small):
    card = runs.nightly_run(spark, small)
    staff = runs.load_with_hooks(spark, small).where("is_proofer").select("mgr_id")
    assert sorted(r.mgr_id for r in card.collect()) == sorted(r.mgr_id for r in staff.collect())
