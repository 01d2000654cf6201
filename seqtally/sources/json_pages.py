"""Pages of the analysis platform's JSON feed, flattened into rows.

Each landed fetch is one row holding a response body. Only successful
responses whose body is a JSON array count, and for each page offset only the
latest such fetch counts: a restart re-fetches pages, and a transient empty
page may precede the real one. Winners are chosen on the small
(offset, time, id) projection, so the large bodies are shuffled at most once.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from seqtally import tables
from seqtally.functions import as_text
from seqtally.session import fresh_folder
from seqtally.sources import files

# Keys of one feed object, in output order, with the output column names.
PAGE_FIELDS = (
    ("ena_run", "run_id"),
    ("experiment_accession", "experiment_accession"),
    ("sample_accession", "sample_accession"),
    ("clean_country", "country"),
    ("instrument_platform", "instrument_platform"),
    ("first_public", "first_public"),
)

# Every key read as text: numbers and booleans keep their JSON text, extra keys are ignored.
PAGE_SCHEMA = T.ArrayType(
    T.StructType([T.StructField(key, T.StringType(), True) for key, _ in PAGE_FIELDS])
)


def valid_fetches(pages: DataFrame) -> DataFrame:
    """Successful fetches whose body is a whole JSON array; error objects and cut-off pages are not."""
    return pages.where((F.col("http_status") == 200) & F.json_array_length("body").isNotNull())


def latest_fetches(pages: DataFrame) -> DataFrame:
    """The latest valid fetch of every offset (ties broken by fetch id)."""
    valid = valid_fetches(pages)
    winners = valid.groupBy("skip").agg(
        F.max(F.struct("fetched_at", "fetch_id")).getField("fetch_id").alias("fetch_id")
    )
    return valid.join(winners, ["skip", "fetch_id"], "left_semi")


def flatten_pages(fetches: DataFrame, keep_skip: bool = False) -> DataFrame:
    """One row per array element; missing or null values become ''."""
    elements = fetches.select(
        "skip", F.explode(F.from_json("body", PAGE_SCHEMA)).alias("e")
    )
    cols = [as_text(F.col(f"e.{key}")).alias(name) for key, name in PAGE_FIELDS]
    return elements.select(*(["skip"] if keep_skip else []), *cols)


def harvest(pages: DataFrame, keep_skip: bool = False) -> DataFrame:
    return flatten_pages(latest_fetches(pages), keep_skip)


def metadata_page_rows(spark: SparkSession, folder: str) -> DataFrame:
    return harvest(tables.load(spark, folder, tables.METADATA_PAGES))


# Names that the schema of a parsed value begins with, and the JSON types they stand for.
JSON_TYPES = {
    "STRING": "string", "BOOLEAN": "boolean", "VOID": "null", "OBJECT": "object", "ARRAY": "array",
}


def json_type(value) -> Column:
    """'string', 'number', 'boolean', 'null', 'object' or 'array'."""
    kind = F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0)
    return functools.reduce(lambda rest, named: F.when(kind == named[0], named[1]).otherwise(rest), JSON_TYPES.items(), F.lit("number"))


def page_types(pages: DataFrame) -> DataFrame:
    """Per key and type at the top level of the feed's objects: objects, first and last fetch time.

    Every successful fetch of an array counts. The type 'missing' stands for objects without
    a key that others have. Of a key repeated in one object the last value counts, if
    the session sets ``spark.sql.variant.allowDuplicateKeys``.
    """
    # "try": Spark may evaluate these before the filters that make them safe.
    arrays = valid_fetches(pages).select(
        "fetch_id", "fetched_at", F.explode(F.try_variant_get(F.try_parse_json("body"), "$", "array<variant>")).alias("element")
    )
    objects = arrays.select("fetch_id", "fetched_at", F.try_variant_get("element", "$", "map<string,variant>").alias("object"))
    objects = objects.where("object IS NOT NULL")
    objects = objects.withColumn("types", F.transform_values("object", lambda _, value: json_type(value))).drop("object")
    sizes = objects.groupBy("fetch_id", "fetched_at").agg(F.count(F.lit(1)).alias("size"))
    found = files.stored(
        objects.select("fetch_id", "fetched_at", F.explode("types").alias("key", "type"))
        .groupBy("fetch_id", "fetched_at", "key", "type")
        .agg(F.count(F.lit(1)).alias("objects")),
        "page_types",
    )
    # Summaries of each fetch meet the list of keys; no rows of the feed take part.
    having = found.groupBy("fetch_id", "key").agg(F.sum("objects").alias("having"))
    lacking = sizes.crossJoin(found.select("key").distinct()).join(having, ["fetch_id", "key"], "left")
    lacking = lacking.withColumn("objects", F.col("size") - F.coalesce("having", F.lit(0))).where("objects > 0")
    rows = found.unionByName(lacking.select("fetch_id", "fetched_at", "key", F.lit("missing").alias("type"), "objects"))
    return rows.groupBy("key", "type").agg(
        F.sum("objects").alias("objects"), F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen")
    )


def feed_schema_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Keys and value types of the analysis feed, and when each was first and last seen."""
    # A session of its own, so that the caller's settings stay as they are.
    own = spark.newSession()
    own.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    profile = page_types(tables.load(own, folder, tables.METADATA_PAGES))
    path = fresh_folder(spark, "feed_schema_profile")
    profile.write.parquet(path)
    return spark.read.schema(profile.schema).parquet(path)


_ELEMENTS = ", ".join(
    f"coalesce(CASE WHEN json_type(e, '$.{key}') = 'VARCHAR' THEN json_extract_string(e, '$.{key}') "
    f"WHEN json_type(e, '$.{key}') = 'NULL' THEN NULL ELSE json_extract(e, '$.{key}')::VARCHAR END, '') AS {name}"
    for key, name in PAGE_FIELDS
)

def page_harvest_sql(keep_skip: bool = False) -> str:
    skip = "skip, " if keep_skip else ""
    return f"""WITH valid AS (
  SELECT * FROM metadata_pages WHERE http_status = 200 AND regexp_matches(body, '^\\s*\\[')),
winners AS (
  SELECT skip, arg_max(fetch_id, (fetched_at, fetch_id)) AS fetch_id FROM valid GROUP BY skip),
elements AS (
  SELECT v.skip, unnest(CAST(json(v.body) AS JSON[])) AS e FROM valid v JOIN winners w USING (skip, fetch_id))
SELECT {skip}{_ELEMENTS} FROM elements"""


METADATA_PAGE_HARVEST_SQL = page_harvest_sql()

FEED_SCHEMA_PROFILE_SQL = """WITH objects AS (
  SELECT fetched_at, row_number() OVER () AS n, e FROM (
    SELECT fetched_at, unnest(CAST(json(body) AS JSON[])) AS e FROM metadata_pages
    WHERE http_status = 200 AND regexp_matches(body, '^\\s*\\['))
  WHERE json_type(e) = 'OBJECT'),
present AS (
  SELECT fetched_at, n, key, json_type(e, '$."' || key || '"') AS kind FROM (SELECT *, unnest(json_keys(e)) AS key FROM objects)),
every AS (
  SELECT o.fetched_at, k.key, CASE p.kind WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
         WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE CASE WHEN p.kind IS NULL THEN 'missing' ELSE 'number' END END AS type
  FROM objects o CROSS JOIN (SELECT DISTINCT key FROM present) k LEFT JOIN present p ON p.n = o.n AND p.key = k.key)
SELECT key, type, count(*) AS objects, CAST(min(fetched_at) AT TIME ZONE 'UTC' AS TIMESTAMP) AS first_seen,
       CAST(max(fetched_at) AT TIME ZONE 'UTC' AS TIMESTAMP) AS last_seen FROM every GROUP BY ALL"""
