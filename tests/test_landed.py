"""Reports and maps from landed files, compared with the same jobs over tables."""

import pytest

from seqtally import tables
from seqtally.operators import cleaning, geo
from seqtally.plans import landed, summary
from seqtally.sources import delimited, files


def test_rerun_uses_saved_inputs_and_rebuilds_broken_ones(spark, sf0001, tmp_path):
    out, folder = str(tmp_path / "report"), str(tmp_path / "tables")
    lines = tables.load(spark, sf0001, tables.EXPORT_LINES)
    tables.load(spark, sf0001, tables.COUNTRY_CODES).write.parquet(f"{folder}/country_codes.parquet")
    lines.write.parquet(f"{folder}/export_lines.parquet")
    first = sorted(map(str, landed.landed_file_report(spark, folder, out).collect()))
    lines.where("line_id % 2 = 0").write.mode("overwrite").parquet(f"{folder}/export_lines.parquet")
    assert sorted(map(str, landed.landed_file_report(spark, folder, out).collect())) == first
    (tmp_path / "report" / "reads" / "_SUCCESS").unlink()  # as if saving the reads had broken off
    assert sorted(map(str, landed.landed_file_report(spark, folder, out).collect())) != first


def test_maps_refuse_wrong_requests(spark, sf0001):
    with pytest.raises(ValueError, match="date column"):
        landed.landed_file_maps(spark, sf0001, date_column=None)
    with pytest.raises(ValueError, match="snapshot_date"):
        landed.landed_file_maps(spark, sf0001, date_column="snapshot_date")
    with pytest.raises(geo.UnresolvedCountries):
        landed.landed_file_maps(spark, sf0001, date_column=None, period_from=None, period_to=None, on_unresolved="error")


def test_one_header_and_newlines_survive(spark, tmp_path):
    # made-up values for the test, with line ends, quotes and separators inside
    path = str(tmp_path / "out")
    values = [(f"a\nb{i}", 'say "x",\r\ny', i) for i in range(12)] + [("", " ", -1)]
    df = spark.createDataFrame(values, "a string, b string, n long").repartition(4)
    assert files.write_delimited(df, path, sep=",") == 13
    parts = sorted((tmp_path / "out").glob("part-*"))
    assert len(parts) > 2
    assert "".join(p.read_text() for p in parts).count("a,b,n\n") == 1
    assert parts[0].read_text() == "a,b,n\n"
    assert sorted(map(tuple, files.read_delimited(spark, path, df.schema, sep=",").collect())) == sorted(values)


def test_maps_refuse_a_column_that_a_file_with_only_a_header_lacks(spark, sf0001, tmp_path):
    folder = str(tmp_path)
    tables.load(spark, sf0001, tables.COUNTRY_CODES).write.parquet(f"{folder}/country_codes.parquet")
    lines = [(1, "landing/a.tsv", 1, "\t".join(tables.READ_COLUMNS)), (2, "landing/b.csv", 1, ",".join(tables.ANALYSIS_COLUMNS))]
    spark.createDataFrame(lines, tables.SCHEMAS[tables.EXPORT_LINES]).write.parquet(f"{folder}/export_lines.parquet")
    for chosen in (None, ["landing/a.tsv"]):
        with pytest.raises(ValueError, match="snapshot_date"):
            landed.landed_file_maps(spark, folder, chosen, date_column="snapshot_date")
    assert landed.landed_file_maps(spark, folder, ["landing/b.csv"], date_column="snapshot_date").count() == 0


def test_report_from_export_files_on_the_command_line(spark, sf0001, tmp_path, capsys):
    from seqtally.__main__ import main

    reads = tables.load(spark, sf0001, tables.READ_RUNS).limit(300)
    history = tables.load(spark, sf0001, tables.ANALYSED_HISTORY)
    fresh = tables.load(spark, sf0001, tables.ANALYSED_RUNS)
    at = lambda name: str(tmp_path / name)
    files.write_delimited(reads.repartition(3), at("reads"), sep="\t", header=True)
    files.write_delimited(history, at("history"), sep=",", header=False)
    files.write_delimited(fresh, at("fresh"), sep=",", header=True)
    codes = f"{sf0001}/country_codes.parquet"
    period = "2021-06-14:2021-07-10"
    main(["--reads", at("reads"), "--analyses", at("fresh"), "--history", at("history"), "--country-codes", codes,
          "--period", period, "--out", at("report"), "--master", "local[4]"])
    assert "data_freeze" in capsys.readouterr().out
    merged = cleaning.merge_analysis_rows(history, fresh)
    want = summary.summary_row(cleaning.clean_read_rows(reads), merged, *period.split(":")).first()
    assert spark.read.parquet(at("report/report_summary")).first() == want
    with pytest.raises(SystemExit):
        main(["--reads", at("reads"), "--period", period, "--out", at("report")])


def test_maps_of_tables_stop_at_unresolved_countries(spark, sf0001):
    always = {"period_from": "2000", "period_to": "2100"}
    for job, period in ((geo.map_all_reads, {}), (geo.map_new_reads, always), (geo.map_analysed_runs, {}), (geo.map_sequences, {})):
        with pytest.raises(geo.UnresolvedCountries, match="Atlantis|Kosovo|Turkey|Hong Kong"):
            job(spark, sf0001, on_unresolved="error", **period)


def test_datasets_in_several_parts_read_back_whole(spark, tmp_path):
    # made-up values with newlines, quotes and missing-value words inside
    path = str(tmp_path / "by header")
    values = [(f"R{i}", 'Model "x",\ny', "NA" if i % 3 else "Spain") for i in range(20)]
    df = spark.createDataFrame(values, "`run id` string, `a.b` string, country string").repartition(5)
    for header_in_each in (False, True):
        if header_in_each:
            df.write.mode("overwrite").options(header=True, sep="\t", escape='"').csv(path)
        else:
            files.write_delimited(df, path)
        rows = delimited.read_by_header(spark, path)
        assert rows.columns == df.columns
        assert sorted(map(tuple, rows.collect()), key=str) == sorted(((*v[:2], None if v[2] == "NA" else v[2]) for v in values), key=str)
    fresh = [(f"R{i}", "", 'a\nb, "c"', "Spain", "2021-01-01", "", "", "2022-01-07") for i in range(9)]
    files.write_delimited(spark.createDataFrame(fresh, list(tables.ANALYSIS_COLUMNS)).repartition(3), path, sep=",")
    assert sorted(map(tuple, delimited.read_analyses_csv(spark, path).collect())) == fresh
