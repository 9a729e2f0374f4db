"""Raw export files of all three formats read into the landed-export tables and loaded."""

import datetime as dt
import os
import zipfile

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from aqflow.operators.cleaning import cleaned_readings, ingest_audit
from aqflow.sources.exports import scan_exports, xlsx_header, xlsx_table
from xlsx_writer import write_xlsx

HEAD = ["Timestamp", "PM2.5 (µg/m³)", "PM10 (µg/m³)", "NO2 (µg/m³)", "SO2 (µg/m³)", "CO (mg/m³)", "Ozone (µg/m³)"]


@pytest.fixture()
def export_dir(scratch_dir):
    d = os.path.join(scratch_dir, "raw")
    os.makedirs(d)
    # Parquet with numeric measures and a reordered header plus an unknown column.
    pq.write_table(pa.table({
        "PM10 (µg/m³)": [100.0, 120.5], "Timestamp": ["2025-01-01 00:00:00", "2025-01-01 00:15:00"],
        "PM2.5 (µg/m³)": [50.0, 2500.0], "NO2 (µg/m³)": [10.0, None], "SO2 (µg/m³)": [5.0, 6.0],
        "CO (mg/m³)": [1.0, 1.5], "Ozone (µg/m³)": [30.0, 31.0], "WS (m/s)": [0.5, 3.5], "Extra": [1, 2],
    }), os.path.join(d, "Raw_data_15Min_2025_site_101_Alpha_Town_Amberfield_AG_15Min.parquet"))
    # CSV with text tokens, junk and a bad time.
    pd.DataFrame([
        ["2025-01-01 00:00", "NA", "12d", "1,5", "---", "", " "],
        ["junk", "5", "5", "5", "5", "5", "5"],
        ["2025-02-30 00:00:00", "5", "5", "5", "5", "5", "5"],
        ["2025-01-02T10:30:00", "-5", "7", "8", "9", "1", "2"],
    ], columns=HEAD).to_csv(os.path.join(d, "Raw_data_15Min_2025_site_102_Beta_Amberfield_AG_15Min.csv"), index=False)
    # XLSX with numbers and strings; misspelled PM2.5 header means the file is not accepted.
    write_xlsx(os.path.join(d, "Raw_data_15Min_2025_site_103_Gamma_Amberfield_AG_15Min.xlsx"), [
        ["Timestamp", "PM2.5 (ug/m3)", "PM10 (µg/m³)", "NO2 (µg/m³)", "SO2 (µg/m³)", "CO (mg/m³)", "Ozone (µg/m³)"],
        ["2025-03-01 00:00:00", 40, 80, 20, 10, 1, 50],
    ])
    write_xlsx(os.path.join(d, "Raw_data_15Min_2025_site_104_Delta_Amberfield_AG_15Min.xlsx"), [
        HEAD, ["2025-03-01 01:00:00", 40.25, "NaN", 20, 10, 1, 50],
    ])
    with open(os.path.join(d, "notes.txt"), "w") as f:
        f.write("not an export")
    return d


def test_parse_xlsx_first_sheet(export_dir):
    name = "Raw_data_15Min_2025_site_104_Delta_Amberfield_AG_15Min.xlsx"
    with open(os.path.join(export_dir, name), "rb") as f:
        headers, cols = xlsx_table(f.read())
    assert headers == HEAD
    assert cols[0] == ["2025-03-01 01:00:00"] and cols[1] == ["40.25"] and cols[2] == ["NaN"]


def test_scan_and_clean_all_formats(spark, export_dir):
    rows, files = scan_exports(spark, export_dir)
    assert sorted(r["file_format"] for r in files.collect()) == ["csv", "parquet", "xlsx", "xlsx"]
    assert rows.count() == 2 + 4 + 1 + 1
    registry = spark.createDataFrame([("site_101", "Alpha  Town ", "Amberfield", "Westmark", None)],
                                     "site_token string, display_name string, city string, state string, agency string")
    clean = {(r["source_file"], r["row_no"]): r for r in cleaned_readings(rows, files, registry).collect()}
    parquet = [r for k, r in clean.items() if ".parquet" in r["source_file"]]
    assert len(parquet) == 2
    by_row = {r["row_no"]: r for r in parquet}
    assert by_row[1]["pm25"] == 1500.0 and by_row[1]["no2"] is None and by_row[0]["ws"] == 0.5
    assert by_row[0]["station_name"] == "Alpha Town"
    csv = sorted((r for r in clean.values() if r["source_file"].endswith(".csv")), key=lambda r: r["row_no"])
    assert [r["row_no"] for r in csv] == [0, 3]
    assert [csv[0][m] for m in ("pm25", "pm10", "no2", "so2", "co", "ozone")] == [None] * 6
    assert csv[1]["pm25"] == 0.0 and str(csv[1]["ts"]) == "2025-01-02 10:30:00"
    assert csv[0]["station_name"] == "Beta AG 15Min"
    xlsx = [r for r in clean.values() if r["source_file"].endswith(".xlsx")]
    assert len(xlsx) == 1 and xlsx[0]["pm25"] == 40.25 and xlsx[0]["pm10"] is None
    audit = {r["source_file"].split("_")[5]: r for r in ingest_audit(rows, files).collect()}
    assert audit["103"]["accepted"] is False and audit["103"]["rows_kept"] == 0
    assert (audit["102"]["rows_read"], audit["102"]["rows_bad_ts"], audit["102"]["pm25_present"]) == (4, 2, 1)


def test_scan_missing_folder_is_an_error(spark, scratch_dir):
    empty = os.path.join(scratch_dir, "empty")
    os.makedirs(empty)
    with pytest.raises(Exception):
        scan_exports(spark, empty)


def test_load_folder_then_rerun_appends_nothing(spark, export_dir, scratch_dir):
    from aqflow.plans.load import load_folder, run_totals
    from aqflow.sources.warehouse import Warehouse
    registry = spark.createDataFrame([], "site_token string, display_name string, city string, state string, agency string")
    wh = Warehouse(spark, os.path.join(scratch_dir, "wh"))
    first = load_folder(spark, export_dir, wh, registry)
    assert first.appended_readings().count() == 2 + 2 + 1
    assert sorted(r["station_id"] for r in wh.stations().collect()) == [1, 2, 3]
    totals = run_totals(wh.read_table("audit", first.load_id)).first()
    assert (totals["files"], totals["accepted_files"], totals["rows_read"]) == (4, 3, 8)
    again = load_folder(spark, export_dir, wh, registry)
    assert again.appended_readings().count() == 0 and again.added_stations().count() == 0
    views = wh.register_views("t_")
    assert spark.sql("SELECT count(*) AS n FROM t_measurements").first()["n"] == 5 and len(views) == 3


def test_files_with_different_header_rows_share_scans(spark, scratch_dir):
    # Every file has its columns in another order, and some lack an optional one or have it in another case.
    for i in range(24):
        names = HEAD[i % 7:] + HEAD[:i % 7] + ["RH (%)", "rh (%)", "WS (m/s)"][i % 3:i % 3 + 1]
        frame = pd.DataFrame([[f"{n} of {i}" for n in names]], columns=names)
        if i % 2:
            frame.to_csv(os.path.join(scratch_dir, f"{i}.csv"), index=False)
        else:
            pq.write_table(pa.Table.from_pandas(frame, preserve_index=False), os.path.join(scratch_dir, f"{i}.parquet"))
    rows, files = scan_exports(spark, scratch_dir)
    assert files.count() == 24
    # Two Parquet scans, one for each spelling of a header, and the stored CSV cells with the tables of files and blocks.
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation") + plan.count("LogicalRDD") <= 6
    found = {r.source_file.split(".")[0]: r for r in rows.collect()}
    for i in range(24):
        r = found[str(i)]
        assert (r.row_no, r.ts_text, r.pm25_text, r.ozone_text) == (0, f"Timestamp of {i}", f"{HEAD[1]} of {i}", f"{HEAD[6]} of {i}")
        assert (r.rh_text, r.ws_text) == (f"RH (%) of {i}" if i % 3 == 0 else None, f"WS (m/s) of {i}" if i % 3 == 2 else None)


def test_files_keep_their_header_rows(spark, export_dir):
    files = {r.source_file.split("_")[5]: r.headers for r in scan_exports(spark, export_dir)[1].collect()}
    assert files["101"][:3] == ["PM10 (µg/m³)", "Timestamp", "PM2.5 (µg/m³)"] and files["101"][-1] == "Extra"
    assert files["102"] == files["104"] == HEAD and files["103"][1] == "PM2.5 (ug/m3)"


def test_typed_parquet_values_become_plain_text(spark, scratch_dir):
    utc, wall = dt.datetime(2025, 1, 1, 6, 15, tzinfo=dt.timezone.utc), dt.datetime(2025, 1, 1, 7, 30)
    columns = {HEAD[1]: [0.00005], HEAD[2]: [1e16], HEAD[3]: [7], HEAD[4]: [12.5], HEAD[5]: ["1,5"], HEAD[6]: [float("nan")]}
    pq.write_table(pa.table({"Timestamp": pa.array([utc], pa.timestamp("us", "UTC")), **columns}), os.path.join(scratch_dir, "Zoned (1).parquet"))
    pq.write_table(pa.table({"Timestamp": pa.array([wall], pa.timestamp("us")), **columns}), os.path.join(scratch_dir, "Süd+wall 100%.parquet"))
    rows = {r.source_file: r for r in scan_exports(spark, scratch_dir)[0].collect()}
    assert {n: r.ts_text for n, r in rows.items()} == {"Zoned (1).parquet": "2025-01-01 06:15:00", "Süd+wall 100%.parquet": "2025-01-01 07:30:00"}
    r = rows["Zoned (1).parquet"]
    assert (r.pm25_text, r.pm10_text, r.no2_text, r.so2_text, r.co_text, r.ozone_text) == ("0.00005", "10000000000000000", "7", "12.5", "1,5", "NaN")


@pytest.mark.parametrize("remark", ["calm, dry", 'he said ""ok"",\nthen left'])
def test_one_large_file_is_read_by_many_tasks(spark, scratch_dir, remark):
    """Rows keep their places although a file is divided; with line ends in quoted cells it is read whole."""
    n = 6000
    for name, first in (("a (1).csv", 0), ("b.csv", n)):
        with open(os.path.join(scratch_dir, name), "w", encoding="utf-8-sig") as f:
            f.write(",".join(["Remarks", *HEAD]) + "\r\n" + "".join(f'"{remark}",2025-01-01 00:00,{first + i},1,2,3,4,\r\n' for i in range(n)))
    pq.write_table(pa.table({h: [str(i) for i in range(n)] for h in HEAD}), os.path.join(scratch_dir, "c.parquet"), row_group_size=500)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        rows, files = scan_exports(spark, scratch_dir)
        found = rows.select("source_file", "row_no", F.col("pm25_text").cast("int").alias("value"), "remarks", F.spark_partition_id().alias("task")).collect()
        assert len(found) == 3 * n and files.count() == 3
        assert all(r.row_no == r.value - (n if r.source_file == "b.csv" else 0) for r in found)
        assert {r.remarks for r in found if r.source_file != "c.parquet"} == {remark.replace('""', '"')}
        assert len({r.task for r in found if r.source_file == "c.parquet"}) > 3
        if "\n" not in remark:
            assert len({r.task for r in found if r.source_file == "b.csv"}) > 3
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_xlsx_dates_and_sheet_order(scratch_dir):
    main = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    path = os.path.join(scratch_dir, "a.xlsx")
    with zipfile.ZipFile(path, "w") as zf:
        # The workbook lists the second file first.
        zf.writestr("xl/workbook.xml", f'<workbook {main} xmlns:r="{rel}"><sheets><sheet name="b" sheetId="2" r:id="r2"/>'
                                       '<sheet name="a" sheetId="1" r:id="r1"/></sheets></workbook>')
        zf.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                    '<Relationship Id="r1" Type="t" Target="worksheets/sheet1.xml"/><Relationship Id="r2" Type="t" Target="worksheets/sheet2.xml"/></Relationships>')
        zf.writestr("xl/styles.xml", f'<styleSheet {main}><numFmts><numFmt numFmtId="170" formatCode="yyyy\\-mm\\-dd hh:mm"/>'
                    '<numFmt numFmtId="171" formatCode="0.0 &quot;days&quot;"/></numFmts>'
                    '<cellXfs><xf numFmtId="0"/><xf numFmtId="170"/><xf numFmtId="22"/><xf numFmtId="171"/></cellXfs></styleSheet>')
        zf.writestr("xl/worksheets/sheet1.xml", f'<worksheet {main}><sheetData><row><c><v>0</v></c></row></sheetData></worksheet>')
        zf.writestr("xl/worksheets/sheet2.xml", f'<worksheet {main}><sheetData><row r="1"><c r="A1" t="str"><v>Timestamp</v></c><c r="B1" t="str"><v>x</v></c></row>'
                    '<row r="2"><c r="A2" s="1"><v>45658.25</v></c><c r="B2" s="3"><v>5.0000000000000002E-5</v></c></row>'
                    '<row r="3"><c r="A3" s="2"><v>45658.260416666664</v></c></row></sheetData></worksheet>')
    with open(path, "rb") as f:
        data = f.read()
    headers, columns = xlsx_table(data)
    assert headers == xlsx_header(data) == ["Timestamp", "x"]
    assert columns == [["2025-01-01 06:00:00", "2025-01-01 06:15:00"], ["0.000050000000000000002", None]]


def test_empty_csv_and_load_command(spark, export_dir, scratch_dir):
    import load_exports
    with open(os.path.join(export_dir, "site_9_Nothing.csv"), "w"):
        pass
    counts = load_exports.load(spark, export_dir, os.path.join(scratch_dir, "wh"))
    assert counts.first()["readings_inserted"] == 5
