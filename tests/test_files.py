"""Landed files read by position: headers anywhere, quotes, short and long rows, legacy layouts."""

import json

from seqtally.sources import delimited


def test_reads_tsv_by_position(spark, tmp_path):
    # made-up export lines for the test: a header, a second header midway, short and long rows
    header = "\t".join(["run_accession", "experiment_accession", "collection_date", "instrument_platform",
                        "instrument_model", "sample_accession", "first_public", "country"])
    lines = [
        header,
        'ERR1\tERX1\t2021-01-01\tILLUMINA\t"Model" x\tSAMEA1\t2021-02-01\tUnited Kingdom:England',
        "ERR2\tERX2",
        header,
        "ERR3\tERX3\t\t\t\t\t2021-03-01\tSpain:Basque country\textra",
    ]
    path = tmp_path / "reads.tsv"
    path.write_text("\n".join(lines) + "\n")
    rows = sorted(tuple(r) for r in delimited.read_reads_tsv(spark, str(path)).collect())
    assert rows == [
        ("ERR1", "ERX1", "2021-01-01", "ILLUMINA", '"Model" x', "SAMEA1", "2021-02-01", "United Kingdom:England"),
        ("ERR2", "ERX2", "", "", "", "", "", ""),
        ("ERR3", "ERX3", "", "", "", "", "2021-03-01", "Spain:Basque country"),
    ]


def test_analysis_layouts_align_by_name(spark, tmp_path):
    # made-up extract lines for the test
    current = tmp_path / "current.csv"
    current.write_text('R1,ILLUMINA,"M, ""q""",France,2021-01-01,2021-01-01 08:00:00,2020-12-01,2022-01-07\n')
    legacy = tmp_path / "legacy.csv"
    legacy.write_text("run_id,platform,model,country,first_public,first_created,collection_date\nR2,OXFORD_NANOPORE,MinION,Japan,2021-01-02,,2020-12-02\n")
    history = tmp_path / "history.csv"
    history.write_text("R3,SAMEA3,ILLUMINA,NextSeq,2021-01-03,Kenya,2020-12-03\n")
    a = delimited.read_analyses_csv(spark, str(current)).collect()
    b = delimited.read_analyses_csv(spark, str(legacy), layout="legacy").collect()
    c = delimited.read_analyses_csv(spark, str(history), layout="history").collect()
    assert tuple(a[0]) == ("R1", "ILLUMINA", 'M, "q"', "France", "2021-01-01", "2021-01-01 08:00:00", "2020-12-01", "2022-01-07")
    assert tuple(b[0]) == ("R2", "OXFORD_NANOPORE", "MinION", "Japan", "2021-01-02", "", "2020-12-02", "")
    assert tuple(c[0]) == ("R3", "ILLUMINA", "NextSeq", "Kenya", "2021-01-03", "", "2020-12-03", "")


def test_by_header_treats_missing_words_as_null(spark, tmp_path):
    path = tmp_path / "seq.tsv"
    path.write_text("country\tcollection_date\tfirst_public\nNA\t2021\t2021-01-01\nNamibia\t\t2021-01-02\n")
    rows = [tuple(r) for r in delimited.read_by_header(spark, str(path)).orderBy("first_public").collect()]
    assert rows == [(None, "2021", "2021-01-01"), ("Namibia", None, "2021-01-02")]


def test_json_page_files(spark, tmp_path):
    # made-up feed pages for the test
    (tmp_path / "p0.json").write_text(json.dumps([
        {"ena_run": "R1", "experiment_accession": "X1", "sample_accession": None, "clean_country": "Ü", "instrument_platform": 0, "extra": 1},
    ]))
    (tmp_path / "p1.json").write_text("[]")
    rows = [tuple(r) for r in delimited.read_json_page_files(spark, str(tmp_path)).collect()]
    assert rows == [("R1", "X1", "", "Ü", "0", "")]


def test_catalog_table_columns(spark, sf0001):
    from seqtally import tables

    spark.read.parquet(f"{sf0001}/analysed_runs.parquet").createOrReplaceTempView("warehouse_extract")
    df = tables.load_catalog_table(spark, "warehouse_extract", tables.ANALYSIS_COLUMNS)
    assert df.columns == list(tables.ANALYSIS_COLUMNS)
    assert df.count() == spark.read.parquet(f"{sf0001}/analysed_runs.parquet").count()
