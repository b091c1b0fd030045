"""File sources: delimited text, JSON records and catalogues of file trees."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType

from quarry.sources.landing import parse_json_lines

SUPPORTED = ("json", "csv")


def read_delimited(spark: SparkSession, path: str, schema: str | None = None, sep: str = ",", encoding: str = "UTF-8",
                   decimal_comma: bool = False) -> DataFrame:
    """Delimited text with a header, whose quoted fields may hold separators, line feeds and doubled quotes.

    Without a ``schema`` every column is text. With one, each value gets its type by itself: a value that doesn't fit is NULL and
    goes to ``_rescued_data``, a JSON object of texts by column, as do values of columns that the schema lacks. Columns that the
    file lacks are NULL. Empty fields are NULL. ``file_name`` says where a row comes from. All files must have the same header.
    A file is read by one task, since only its beginning tells whether a line feed is quoted.
    """
    text = (spark.read.option("sep", sep).option("encoding", encoding).option("header", True).option("multiLine", True)
            .option("escape", '"').csv(path))
    source = F.col("_metadata.file_path").alias("file_name")
    if schema is None:
        return text.select("*", source)
    values, misfits, fields = [], [], StructType.fromDDL(schema)
    for field in fields:
        if field.name not in text.columns:
            values.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        raw = text[_quoted(field.name)]
        number = decimal_comma and isinstance(field.dataType, NumericType)
        value = (F.translate(raw, ",", ".") if number else raw).try_cast(field.dataType)
        values.append(value.alias(field.name))
        misfits.append((field.name, F.when(value.isNull(), raw)))
    misfits += [(c, text[_quoted(c)]) for c in text.columns if c not in fields.names]
    rescued = F.struct(*[v.alias(c) for c, v in misfits]) if misfits else None
    any_misfit = F.coalesce(*[v for _, v in misfits]).isNotNull() if misfits else F.lit(False)
    return text.select(*values, F.when(any_misfit, F.to_json(rescued) if misfits else F.lit(None)).cast("string").alias("_rescued_data"), source)


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def read_json_records(spark: SparkSession, path: str, types: dict[str, str]) -> tuple[DataFrame, DataFrame]:
    """JSON lines as (records, unreadable lines). ``types`` gives each field's type: bigint, double or string.

    A value of another type is NULL and goes to ``_rescued_data`` as it stood; the other values of its record stay.
    """
    lines = spark.read.text(path).select(F.col("_metadata.file_path").alias("file_path"), F.lit(None).cast("int").alias("line_no"), F.col("value").alias("line"))
    records, unreadable = parse_json_lines(lines, list(types), types)
    return records.drop("line_no"), unreadable.drop("line_no")


def collect_files(spark: SparkSession, root: str, extensions: tuple = SUPPORTED, on_unsupported: str = "txt") -> DataFrame:
    """Every file under ``root`` with its size, extension (unsupported ones relabelled) and a
    flat name unique per path. Listing runs through Spark's file index, not the driver's
    file system calls per file."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root).select("path", "length")
    name = F.element_at(F.split("path", "/"), -1)
    ext = F.when(F.instr(name, ".") > 0, F.lower(F.element_at(F.split(name, r"\."), -1))).otherwise(F.lit(""))
    label = F.when(ext.isin(*extensions), ext).otherwise(F.lit(on_unsupported))
    flat = F.regexp_replace(F.regexp_replace("path", "%", "%25"), "/", "%2F")
    return files.select("path", "length", ext.alias("extension"), label.alias("kind"), flat.alias("flat_name"))


def safe_name(text: str) -> str:
    return re.sub(r"[^0-9A-Za-z._-]+", "_", text)
