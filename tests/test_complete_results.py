"""Nothing is cut short or served from an earlier run. All rows are made up for the tests."""

from seqtally import tables
from seqtally.operators import geo
from seqtally.plans import build
from seqtally.sources import delimited, json_pages

GOOD = '[{"ena_run": "ERR1", "clean_country": "Spain"}]'
CUT_OFF = '[{"ena_run": "ERR1", "clean_cou'


def test_cut_off_page_keeps_the_earlier_fetch(spark, tmp_path):
    pages = spark.createDataFrame(
        [(1, 0, 200, 1, GOOD), (2, 0, 200, 2, CUT_OFF), (3, 0, 200, 3, '{"error": 1}')],
        "fetch_id int, skip int, http_status int, fetched_at int, body string",
    )
    assert [r.fetch_id for r in json_pages.latest_fetches(pages).collect()] == [1]
    for name, body in (("a", GOOD), ("b", CUT_OFF), ("c", '{"error": 1}')):
        (tmp_path / f"{name}.json").write_text(body)
    assert delimited.read_json_page_files(spark, str(tmp_path)).count() == 1


def test_every_unresolved_spelling_is_reported(spark):
    unresolved = spark.range(1500).selectExpr("concat('place ', id) AS country", "1L AS row_count")
    assert geo.report_unresolved(unresolved) == 1500


def test_results_follow_replaced_inputs(spark, tmp_path):
    schema = tables.SCHEMAS[tables.READ_RUNS]
    for n in (3, 5):
        rows = [(f"ERR{i}", "ERX1", "", "ILLUMINA", "", "S1", "2021-03-04", "Spain") for i in range(n)]
        spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(str(tmp_path / "read_runs.parquet"))
        assert [r["count"] for r in build.cumulative_read_series(spark, str(tmp_path)).collect()] == [n]
