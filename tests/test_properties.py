"""Generated rows with odd values: Spark agrees with a plain-Python model of the rules."""

import datetime as dt
import re
from collections import Counter

from hypothesis import HealthCheck, given, settings, strategies as st
from pyspark.sql import functions as F

from seqtally import tables
from seqtally.functions import iso_day
from seqtally.operators import cleaning, read_counts

# Made-up values for the test, chosen to hit the edge cases of the rules.
COUNTRIES = st.one_of(
    st.none(),
    st.sampled_from(["", "country", "not collected", "-", "NA", "USA : Texas", "United Kingdom:England",
                     "Russia:Moscow:Centre", " Spain", "germany", "Türkiye", ":lead", "a:b"]),
    st.text(alphabet="ab :Ü-", max_size=6),
)
DATES = st.one_of(
    st.none(),
    st.sampled_from(["", "2021", "2021-06", "2021-6-4", "2021-02-30", "2021-06-14junk", "2021-06-14 10:00:00",
                     "2021-06-14T08:00", "2021-06-13", "2021-07-10", "not collected", "２０２１-06-14"]),
    st.dates(min_value=dt.date(2019, 1, 1), max_value=dt.date(2024, 12, 31)).map(lambda d: d.isoformat()),
)
PLATFORMS = st.one_of(st.none(), st.sampled_from(["ILLUMINA", "OXFORD_NANOPORE", "illumina", "", "PACBIO_SMRT"]))
ROWS = st.lists(st.tuples(COUNTRIES, DATES, PLATFORMS), min_size=0, max_size=40)

DAY = re.compile(r"^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:$|[ T])")


def model_day(text):
    m = DAY.match(text or "")
    if not m:
        return None
    try:
        return dt.date.fromisoformat(m.group(1))
    except ValueError:
        return None


def model(rows):
    kept = []
    for country, public, platform in rows:
        country, public, platform = country or "", public or "", platform or ""
        if country == "country":
            continue
        kept.append((country.split(":")[0], public, platform))
    counts = Counter(c for c, _, _ in kept if c not in ("not collected", ""))
    months = Counter(p[:7] for _, p, _ in kept)
    lo, hi = dt.date(2021, 6, 14), dt.date(2021, 7, 10)
    days = [model_day(p) for _, p, _ in kept]
    growth = (sum(1 for d in days if d and d < lo), sum(1 for d in days if d and d < hi))
    buckets = Counter(p if p in ("ILLUMINA", "OXFORD_NANOPORE") else "OTHER" for _, _, p in kept)
    return counts, months, growth, buckets


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=ROWS)
def test_cleaning_counts_and_growth_follow_the_rules(spark, rows):
    data = [(f"R{i}", "", "", platform, "", "", public, country) for i, (country, public, platform) in enumerate(rows)]
    raw = spark.createDataFrame(data, ", ".join(f"{c} string" for c in tables.READ_COLUMNS))
    cleaned = cleaning.clean_read_rows(raw)
    counts, months, growth, buckets = model(rows)
    assert {r[0]: r[1] for r in read_counts.country_counts(cleaned).collect()} == dict(counts)
    assert {r[0]: r[1] for r in read_counts.month_counts(cleaned).collect()} == dict(months)
    g = read_counts.growth(cleaned, "2021-06-14", "2021-07-10").first()
    assert (g["old_count"], g["all_count"]) == growth
    totals = {r[1]: r[2] for r in read_counts.platform_totals(cleaned).collect()}
    assert totals["TOTAL"] == sum(buckets.values())
    assert all(totals[b] == buckets.get(b, 0) for b in ("ILLUMINA", "OXFORD_NANOPORE", "OTHER"))


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(values=st.lists(DATES, min_size=1, max_size=40))
def test_pushed_down_text_range_keeps_every_row_the_day_test_keeps(spark, values):
    # made-up publication dates for the test
    raw = spark.createDataFrame(
        [(f"R{i}", "", "", "", "", "", v, "Spain") for i, v in enumerate(values)],
        ", ".join(f"{c} string" for c in tables.READ_COLUMNS),
    )
    exact = read_counts.growth(cleaning.clean_read_rows(raw), "2021-06-14", "2021-07-10").first()
    c = raw["first_public"]
    guarded = cleaning.clean_read_rows(raw.where((c >= "2021-06-14") & (c < "2021-07-10")))
    day = iso_day("first_public")
    in_period = guarded.where(
        (day >= F.lit("2021-06-14").cast("date")) & (day < F.lit("2021-07-10").cast("date"))
    ).count()
    assert in_period == exact["all_count"] - exact["old_count"]
    before_end = read_counts.growth(cleaning.clean_read_rows(raw.where(c < "2021-07-10")), "2021-06-14", "2021-07-10").first()
    assert tuple(before_end) == tuple(exact)
