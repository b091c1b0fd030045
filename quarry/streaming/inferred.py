"""Ingestion of landing files whose columns and types nobody has declared.

Every value is first kept as text. What is known of a field's values is a handful of counts and flags that add up over batches in any order:
its type is read off them, and can only widen, from whole numbers to fractions to text. Each folder has a typed table; a batch is added
to it, and the table is written anew from the kept text only when one of its types has widened.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import list_subdirs, path_exists
from quarry.sources.files import safe_name
from quarry.sources.landing import csv_records
from quarry.streaming.ingest import line_stream, records_with_headers, run_available, unseen

#: Fields whose type is given. Their values that do not fit are set aside, and their rows kept.
DECLARED = {"id": "bigint"}
_FLAGS = ("all_boolean", "all_whole", "all_numbers")


def _entries(spark: SparkSession, lines: DataFrame, store: str, batch_id: int) -> DataFrame:
    """(folder, file_path, line_no, field, value, quoted): one row a value; line 0 stands for the fields that a CSV header names."""
    parsed = lines.where(F.lower("file_path").endswith(".json")).select("file_path", "line_no", F.try_parse_json("line").alias("v"))
    parsed = parsed.where(F.schema_of_variant("v").startswith("OBJECT")).lateralJoin(spark.tvf.variant_explode(F.col("v").outer()))
    quoted = F.schema_of_variant("value") == "STRING"
    text = F.when(quoted, F.try_variant_get("value", "$", "string")).when(F.schema_of_variant("value") != "VOID", F.to_json("value"))
    json = parsed.select("file_path", "line_no", F.col("key").alias("field"), text.alias("value"), F.coalesce(quoted, F.lit(False)).alias("quoted"))

    records, headers = records_with_headers(spark, lines.where(F.lower("file_path").endswith(".csv")), f"{store}/csv", batch_id)
    plain = F.lit(False).alias("quoted")
    csv = csv_records(records, headers).select("file_path", "line_no", F.explode("fields").alias("field", "value")).select("*", plain)
    named = spark.read.parquet(f"{store}/csv-headers/batch={batch_id}").select(
        "file_path", F.lit(0).alias("line_no"), F.explode("names").alias("field"), F.lit(None).cast("string").alias("value"), plain)
    folder = F.regexp_extract("file_path", "^(.*)/[^/]*$", 1)
    return json.unionByName(csv).unionByName(named).select(folder.alias("folder"), "*")


def _evidence(entries: DataFrame) -> DataFrame:
    """What the values of each (folder, field) have in common."""
    number = F.col("value").rlike(r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$")
    digits = F.length(F.regexp_replace(F.regexp_replace("value", r"[eE].*|[-.]", ""), "^0+", ""))
    is_a = {"all_boolean": F.col("value").isin("true", "false"), "all_numbers": number & (digits <= 15),
            "all_whole": F.col("value").rlike(r"^(0|-?[1-9][0-9]*)$") & F.col("value").try_cast("bigint").isNotNull()}
    given = F.col("value").isNotNull()
    return entries.where("field is not null").groupBy("folder", "field").agg(
        F.count("value").alias("n_values"), F.count_if(given & (F.col("quoted") | ~is_a["all_whole"])).alias("n_not_whole"),
        F.min("file_path").alias("first_file"), *[F.bool_and(F.when(given, ~F.col("quoted") & is_a[f])).alias(f) for f in _FLAGS])


def inferred_schema(evidence: DataFrame) -> DataFrame:
    """(folder, field, data_type, n_values, n_rescued, first_file) from the evidence of any number of batches."""
    merged = evidence.groupBy("folder", "field").agg(F.sum("n_values").alias("n_values"), F.sum("n_not_whole").alias("n_not_whole"), F.min("first_file").alias("first_file"),
                                                     *[F.bool_and(f).alias(f) for f in _FLAGS])
    kind = F.when(F.col("all_boolean"), "boolean").when(F.col("all_whole"), "bigint").when(F.col("all_numbers"), "double").otherwise("string")
    rescued = F.lit(0).cast("long")
    for name, declared in DECLARED.items():
        kind = F.when(F.col("field") == name, declared).otherwise(kind)
        rescued = F.when(F.col("field") == name, F.col("n_not_whole")).otherwise(rescued)
    return merged.select("folder", "field", kind.alias("data_type"), "n_values", rescued.alias("n_rescued"), "first_file")


def _typed(records: DataFrame, types: dict[str, str]) -> DataFrame:
    """Records (file_path, line_no, values) with a column for each field; values that do not fit go to ``_rescued_data`` as JSON."""
    value = lambda name: F.col("values")[name]
    text = lambda name: value(name)["value"]
    fits = lambda name: ~value(name)["quoted"] & text(name).rlike(r"^(0|-?[1-9][0-9]*)$") & text(name).try_cast("bigint").isNotNull()
    columns: list[Column] = []
    misfits = []
    for name, kind in types.items():
        typed = text(name).try_cast(kind)
        if name in DECLARED:
            misfits.append(F.when(~fits(name), F.struct(F.lit(name).alias("key"), text(name).alias("value"))))
            typed = F.when(fits(name), typed)
        columns.append(typed.alias(name))
    rescued = F.array_compact(F.array(*misfits)) if misfits else F.array()
    rescued = F.when(F.size(rescued) > 0, F.to_json(F.map_from_entries(rescued))) if misfits else F.lit(None).cast("string")
    return records.select(F.struct(*columns).alias("fields"), rescued.alias("_rescued_data"), "file_path", "line_no")


def ingest_inferred(spark: SparkSession, source: str, store: str, glob: str = "*.parquet", files_per_batch: int | None = None) -> DataFrame:
    """Read what is new in the landing files under ``source`` into the tables under ``store``, and return the schema reached.

    JSON files hold an object a line, CSV files a header and records. Lines that are neither, and lines delivered again, are left out.
    """
    def handle(lines: DataFrame, batch_id: int) -> None:
        entries = _entries(spark, unseen(spark, lines, f"{store}/lines", batch_id), store, batch_id)
        _evidence(entries).write.mode("overwrite").parquet(f"{store}/evidence/batch={batch_id}")
        values = F.map_from_entries(F.collect_list(F.struct("field", F.struct("value", "quoted"))))  # the fields of one record
        records = entries.where("line_no > 0 or value is not null").groupBy("folder", "file_path", "line_no").agg(values.alias("values"))
        records.write.mode("overwrite").parquet(f"{store}/records/batch={batch_id}")
        _add_to_tables(spark, store, batch_id)

    run_available(line_stream(spark, source, glob, files_per_batch), handle, f"{store}/checkpoint")
    return inferred_schema(spark.read.parquet(f"{store}/evidence").drop("batch"))


def _add_to_tables(spark: SparkSession, store: str, batch_id: int) -> None:
    evidence, records = (spark.read.parquet(f"{store}/{name}").where(F.col("batch") <= batch_id) for name in ("evidence", "records"))
    schema = lambda rows: {(r["folder"], r["field"]): r["data_type"] for r in inferred_schema(rows).collect()}  # as many rows as the tables have columns
    now, before = schema(evidence), schema(evidence.where(F.col("batch") < batch_id))
    widened = {key[0] for key, kind in before.items() if now[key] != kind}
    for folder in sorted({r["folder"] for r in evidence.where(F.col("batch") == batch_id).select("folder").distinct().collect()}):
        types = {field: kind for (f, field), kind in now.items() if f == folder}
        table = _table_root(store, folder)
        earlier = [v for v in _versions(spark, table) if v < batch_id]
        anew = folder in widened or not earlier
        own = records.where((F.col("folder") == folder) & (F.lit(True) if anew else F.col("batch") == batch_id))
        _typed(own, types).write.mode("overwrite").parquet(f"{table}/since={batch_id if anew else max(earlier)}/batch={batch_id}")


def _table_root(store: str, folder: str) -> str:
    return f"{store}/tables/{safe_name(folder)}"


def _versions(spark: SparkSession, table: str) -> list[int]:
    return [int(d.split("=", 1)[1]) for d in list_subdirs(spark, table) if d.startswith("since=")]


def read_inferred(spark: SparkSession, store: str, folder: str) -> DataFrame | None:
    """The table of a landing folder: its fields with the types reached, ``_rescued_data``, ``file_path`` and ``line_no``.

    Rows older than a field have NULL in it.
    """
    table = _table_root(store, folder)
    if not path_exists(spark, table):
        return None
    rows = spark.read.option("mergeSchema", "true").parquet(f"{table}/since={max(_versions(spark, table))}")
    return rows.select("fields.*", "_rescued_data", "file_path", "line_no")
