"""Round trips: write rows in each landed format, read them back."""

import csv
import json
import os
import zipfile

import pytest

from terrastat.plans.disasters import read_export_workbooks
from terrastat.plans.forest import shapes
from terrastat.plans.population import PROSPECTS_MEMBER, read_prospects_archive
from terrastat.sources.archives import missing_archive_members, read_zip_csv
from terrastat.sources.delimited import read_wide_delimited
from terrastat.sources.geometry import read_geometry_json
from terrastat.sources.panel import read_panel_csv
from terrastat.sources.workbooks import ALL_SHEETS, read_workbook_sheets


def test_panel_csv(spark, scratch):
    path = os.path.join(scratch, "panel.csv")
    with open(path, "w", newline="") as fh:
        w = csv.writer(fh)
        w.writerow(["iso_code", "country", "year", "co2", "gdp", "note"])
        w.writerow(["AAA", "Aland, Rep.", "2020", "1.5e3", "NA", "x"])
        w.writerow(["", "Africa", "2021", "", "12", "y"])
    df = read_panel_csv(spark, path, ["co2", "gdp"])
    assert df.columns == ["iso_code", "country", "year", "co2", "gdp"]
    assert [tuple(r) for r in df.orderBy("year").collect()] == [("AAA", "Aland, Rep.", 2020, 1500.0, None), (None, "Africa", 2021, None, 12.0)]
    with pytest.raises(ValueError):
        read_panel_csv(spark, path, ["co2", "nope"])


def test_wide_tab_separated_latin1(spark, scratch):
    path = os.path.join(scratch, "weo.tsv")
    with open(path, "w", encoding="latin-1") as fh:
        fh.write("ISO\tCountry\t2021\t2022\t\n")
        fh.write("AAA\tCôte\t1,854.626\t--\t\n")
    df = read_wide_delimited(spark, path, encoding="ISO-8859-1")
    assert df.columns == ["ISO", "Country", "2021", "2022"]
    assert tuple(df.collect()[0]) == ("AAA", "Côte", "1,854.626", "--")


def test_geometry_json_header_and_first_shape(spark, scratch):
    path = os.path.join(scratch, "shapes.json")
    lines = [["geometry", "3-letter ISO code"], ["POLY1", "AAA"], ["POLY2", "AAA"], ["POLY3", None], ["POLY4", "BBB"]]
    with open(path, "w") as fh:
        json.dump(lines, fh)
    raw = read_geometry_json(spark, path)
    assert raw.count() == 5
    got = {(r.flourish_geom, r.iso_code) for r in shapes(raw.drop("file")).collect()}
    assert got == {("POLY1", "AAA"), ("POLY3", None), ("POLY4", "BBB")}


def test_geometry_json_is_cut_only_between_lines(spark, scratch):
    # Shapes and codes with quotes, brackets and backslashes are invented for the test.
    lines = [["geometry", "code"], ['a],["b', "AAA"], ["c\\", "B\\\"],"], [None, "CCC"], ["", ""], [", null],", None], [None, None],
             ["é\n[1,2],[3]" * 50, "DDD"], ["]", "]"]]
    folder = os.path.join(scratch, "shapes")
    os.makedirs(folder)
    layouts = [json.dumps(lines), json.dumps(lines, indent=2, ensure_ascii=False), "[]", "[" + ",\n".join(map(json.dumps, lines)) + "]\n"]
    for i, text in enumerate(layouts):
        with open(os.path.join(folder, f"{i}.json"), "w", encoding="utf-8") as fh:
            fh.write(text)
    whole = spark.conf.get("spark.sql.files.maxPartitionBytes")
    for size in ("100b", whole):  # many tasks to a file, then one
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        try:
            rows = read_geometry_json(spark, folder).collect()
        finally:
            spark.conf.set("spark.sql.files.maxPartitionBytes", whole)
        for i in range(4):
            got = sorted((r.ordinal, r.flourish_geom, r.iso_code) for r in rows if r.file.endswith(f"/{i}.json"))
            assert [list(r[1:]) for r in got] == ([] if i == 2 else lines), (size, i)
            assert [r[0] for r in got] == list(range(len(got)))


def test_broken_geometry_json_stops_the_job(spark, scratch):
    with open(os.path.join(scratch, "cut.json"), "w") as fh:
        fh.write('[["geometry", "code"], ["POLY1", "AA')  # cut off for the test
    with pytest.raises(Exception, match="MALFORMED|Malformed"):
        read_geometry_json(spark, scratch).collect()


def test_panel_files_with_columns_in_different_orders(spark, scratch):
    # Names with quotes, commas and line breaks are invented for the test.
    names = ['Aland, "Rep."', "Be\nland", " C\r\nland ", "Dé\\land", "NA"]
    folder = os.path.join(scratch, "a panel")
    os.makedirs(folder)
    for i, header in enumerate([["iso_code", "country", "year", "co2", "gdp"], ["gdp", "year", "country", "iso_code", "co2"]]):
        with open(os.path.join(folder, f"part {i}.csv"), "w", newline="", encoding="utf-8") as fh:
            w = csv.writer(fh, lineterminator="\n")
            w.writerow(header)
            for n, name in enumerate(names):
                cells = {"iso_code": "AAA", "country": name, "year": 2000 + n, "co2": n + i / 2, "gdp": "n/a"}
                w.writerow([cells[c] for c in header])
    got = {tuple(r) for r in read_panel_csv(spark, folder, ["gdp", "co2"]).collect()}
    known = [None if name == "NA" else name for name in names]
    assert got == {("AAA", name, 2000 + n, None, n + i / 2) for n, name in enumerate(known) for i in (0, 1)}
    assert read_panel_csv(spark, folder).columns == ["iso_code", "country", "year", "co2", "gdp"]  # as in the first file
    with pytest.raises(ValueError, match="CO2"):
        read_panel_csv(spark, folder, ["CO2"])


def _zip(path, members):
    with zipfile.ZipFile(path, "w") as zf:
        for name, text in members.items():
            zf.writestr(name, text)


def test_population_archive(spark, scratch):
    head = "Location,LocID,Time,Variant,ISO3_code,TPopulation1Jan,TPopulation1July,PopGrowthRate\n"
    long_name = "x" * 200_000
    text = head + f'" Al\nand, ""R"" ",1,2022,Medium,AAA,10.5,11,\n{long_name},900,2050,High,,,1e3,-0.5\n'
    _zip(os.path.join(scratch, "wpp.zip"), {PROSPECTS_MEMBER: text, "other.csv": "LocID\nnot a number\n"})
    rows = [tuple(r) for r in read_prospects_archive(spark, scratch).orderBy("loc_id").collect()]
    assert rows == [(1, ' Al\nand, "R" ', "AAA", "Medium", 2022, 10.5, 11.0, None),
                    (900, long_name, None, "High", 2050, None, 1000.0, -0.5)]
    _zip(os.path.join(scratch, "second.zip"), {"other.csv": "LocID\n1\n"})
    with pytest.raises(Exception, match="lacks"):
        read_prospects_archive(spark, scratch).collect()


def test_zip_members(spark, scratch):
    _zip(os.path.join(scratch, "a.zip"), {"r/gain.csv": "ISO3,Name,2021\nAAA,\"Aland, Rep.\",1.5\nBBB,Beland,\n", "r/x.txt": "no"})
    _zip(os.path.join(scratch, "b.zip"), {"r/other.csv": "ISO3,2021\nCCC,2\n"})
    rows = read_zip_csv(spark, scratch, ["ISO3", "Name", "2021"], members=["r/gain.csv", "r/other.csv"])
    got = {(os.path.basename(r.archive), r.member, r.row_no, r.ISO3, r.Name, r["2021"]) for r in rows.collect()}
    assert got == {
        ("a.zip", "r/gain.csv", 1, "AAA", "Aland, Rep.", "1.5"),
        ("a.zip", "r/gain.csv", 2, "BBB", "Beland", ""),
        ("b.zip", "r/other.csv", 1, "CCC", None, "2"),
    }
    archives = rows.select("archive").distinct()
    missing = {(os.path.basename(r.archive), r.member) for r in missing_archive_members(rows, archives, ["r/gain.csv"]).collect()}
    assert missing == {("b.zip", "r/gain.csv")}


def _xlsx(path, sheets, absolute=False):
    """A hand-made workbook: shared strings in column A, inline strings
    elsewhere, numbers as numeric cells."""
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    shared, sheet_xml = [], []
    for _, rows in sheets:
        out = []
        for r, row in enumerate(rows, start=1):
            if row is None:  # a blank row that the file leaves out
                continue
            cells = []
            for c, v in enumerate(row):
                ref = f"{chr(65 + c)}{r}"
                if v is None:
                    continue
                if isinstance(v, float):
                    cells.append(f'<c r="{ref}"><v>{v!r}</v></c>')
                elif c == 0:
                    shared.append(v)
                    cells.append(f'<c r="{ref}" t="s"><v>{len(shared) - 1}</v></c>')
                else:
                    cells.append(f'<c r="{ref}" t="inlineStr"><is><t>{v}</t></is></c>')
            out.append(f'<row r="{r}">{"".join(cells)}</row>')
        sheet_xml.append(f'<worksheet xmlns="{main}"><sheetData>{"".join(out)}</sheetData></worksheet>')
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    book = f'<workbook xmlns="{main}" xmlns:r="{rel}"><sheets>' + "".join(
        f'<sheet name="{n}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i, (n, _) in enumerate(sheets)
    ) + "</sheets></workbook>"
    prefix = "/xl/" if absolute else ""
    rels = '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">' + "".join(
        f'<Relationship Id="rId{i + 1}" Type="{rel}/worksheet" Target="{prefix}worksheets/s{i + 1}.xml"/>' for i in range(len(sheets))
    ) + "</Relationships>"
    sst = f'<sst xmlns="{main}">' + "".join(f"<si><t>{s}</t></si>" for s in shared) + "</sst>"
    with zipfile.ZipFile(path, "w") as zf:
        zf.writestr("xl/workbook.xml", book)
        zf.writestr("xl/_rels/workbook.xml.rels", rels)
        zf.writestr("xl/sharedStrings.xml", sst)
        for i, x in enumerate(sheet_xml):
            zf.writestr(f"xl/worksheets/s{i + 1}.xml", x)


def test_workbook_sheets(spark, scratch):
    header = ["Country", "unit", "Production 2020", "Share in %"]
    _xlsx(os.path.join(scratch, "one.xlsx"), [
        ("Cobalt", [["banner"], header, ["Aland", "kg", 5.0, 50.0], ["Total", None, 10.0, 100.0]]),
        ("Copper", [["banner"], header, ["Beland", "metr. t", 7.0, 1.0]]),
    ])
    _xlsx(os.path.join(scratch, "two.xlsx"), [("Cobalt", [["banner"], header, ["Celand", None, None, 2.5]])], absolute=True)
    rows = read_workbook_sheets(spark, scratch, header, sheets=["Cobalt"], skip_rows=1)
    got = {(os.path.basename(r.workbook), r.sheet, r.row_no, r.Country, r.unit, r["Production 2020"]) for r in rows.collect()}
    assert got == {
        ("one.xlsx", "Cobalt", 3, "Aland", "kg", "5.0"),
        ("one.xlsx", "Cobalt", 4, "Total", None, "10.0"),
        ("two.xlsx", "Cobalt", 3, "Celand", None, None),
    }
    assert read_workbook_sheets(spark, scratch, header, sheets=ALL_SHEETS, skip_rows=1).count() == 4
    assert read_workbook_sheets(spark, scratch, header, skip_rows=1).count() == 3


def test_disaster_export_below_absent_banner_rows(spark, scratch):
    # The records are invented for the test.
    first = ["Year", "ISO", "Dis No", "Total Affected", "Disaster Type"]
    second = ["Disaster Type", "Dis No", "Note", "Total Affected", "ISO", "Year"]
    _xlsx(os.path.join(scratch, "a.xlsx"), [
        ("emdat data", [["banner"], None, ["Source", "x"], None, None, None, first,
                        [2001.0, "AAA", "2001-1", None, "Extreme temperature "], None, [2001.0, "AAA", "2001-1", None, "Extreme temperature "]]),
        ("notes", [["not a record"]]),
    ])
    _xlsx(os.path.join(scratch, "b.xlsx"), [("emdat data", [None] * 6 + [second, ["flood", "2002-2", "n", 0.0, "", 2002.0]])])
    got = sorted((tuple(r) for r in read_export_workbooks(spark, scratch).collect()), key=str)
    heat = ("2001-1", 2001, "Extreme temperature ", "AAA", None)
    assert got == [heat, heat, ("2002-2", 2002, "flood", None, 0.0)]
