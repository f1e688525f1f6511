"""Profile dumps: JSON Lines and JSON-array export files into typed profile rows.

JSON Lines files are read with Spark's text source, so large files split
across tasks. Line numbers are exact without reading a file in one task: each
task numbers the lines of its own split (rows of a split arrive in file
order), a small aggregate counts the lines per split, and a running sum over
a file's splits gives each split's first line number.

Each line must be one JSON object of the declared schema: a line that does not
parse, has text after the object, or holds a present field of another JSON
type is quarantined with its path and line number. Unknown fields are ignored, absent or null fields are null and dates
stay text. A leading byte-order mark is ignored; blank lines are skipped.

JSON-array files cannot be split, so each is read whole; an array that does
not parse, or holds any element that is not a valid record, quarantines the
whole file.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from talentsieve.functions.text import strip
from talentsieve.schema import candidate_schema

BYTE_ORDER_MARK = "^\\x{FEFF}"
CORRUPT = "_corrupt_record"
STRICT = {
    "mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT,
    "allowSingleQuotes": "false", "allowNonNumericNumbers": "false",
}


def _with_variants(dtype: T.DataType) -> T.DataType:
    """The type with a variant for each text field. A variant keeps the JSON type, where text would take any."""
    if isinstance(dtype, T.StructType):
        return T.StructType([T.StructField(f.name, _with_variants(f.dataType)) for f in dtype.fields])
    if isinstance(dtype, T.ArrayType):
        return T.ArrayType(_with_variants(dtype.elementType))
    return T.VariantType() if isinstance(dtype, T.StringType) else dtype


def _has_wrong_text(value: Column, dtype: T.DataType) -> Column:
    """Whether a text field of a value parsed with variants holds another JSON type."""
    if isinstance(dtype, T.StructType):
        return reduce(or_, [_has_wrong_text(value[f.name], f.dataType) for f in dtype.fields])
    if isinstance(dtype, T.ArrayType):
        return F.coalesce(F.exists(value, lambda x: _has_wrong_text(x, dtype.elementType)), F.lit(False))
    if isinstance(dtype, T.StringType):
        return ~F.coalesce(F.schema_of_variant(value), F.lit("VOID")).isin("STRING", "VOID")
    return F.lit(False)


def _with_texts(value: Column, dtype: T.DataType) -> Column:
    """A value parsed with variants, in its declared type."""
    if isinstance(dtype, T.StructType):
        return F.when(value.isNotNull(), F.struct(*[_with_texts(value[f.name], f.dataType).alias(f.name) for f in dtype.fields]))
    if isinstance(dtype, T.ArrayType):
        return F.transform(value, lambda x: _with_texts(x, dtype.elementType))
    return value.cast("string") if isinstance(dtype, T.StringType) else value


def parse_strictly(rows: DataFrame, text: str, dtype: T.DataType) -> DataFrame:
    """Add ``parsed`` and ``bad`` for a column that should hold one JSON value of the given type and nothing else.

    Spark's parser ignores what follows a complete value. The text is
    therefore parsed as the only element of an array with a field after it. A
    text that closes the array itself can't also stand as a field of an object,
    so it has to pass there too.
    """
    wrapped = F.concat(F.lit('{"value":['), F.col(text), F.lit('],"end":true}'))
    schema = T.StructType([
        T.StructField("value", T.ArrayType(_with_variants(dtype))),
        T.StructField("end", T.BooleanType()),
        T.StructField(CORRUPT, T.StringType()),
    ])
    as_field = F.concat(F.lit('{"value":{"value":'), F.col(text), F.lit('},"end":true}'))
    skimmed = F.from_json(as_field, f"value struct<other boolean>, end boolean, {CORRUPT} string", STRICT)
    rows = rows.withColumn("_json", F.from_json(wrapped, schema, STRICT)).withColumn("parsed", F.get("_json.value", F.lit(0)))
    rows = rows.withColumn("_skimmed", skimmed)
    good = F.col(f"_json.{CORRUPT}").isNull() & F.col("_json.end") & (F.size("_json.value") == 1) & F.col("parsed").isNotNull()
    good &= F.col("_skimmed.end") & F.col(f"_skimmed.{CORRUPT}").isNull()
    bad = ~F.coalesce(good, F.lit(False)) | _has_wrong_text(F.col("parsed"), dtype)
    return rows.withColumn("bad", bad).drop("_json", "_skimmed")


def _number_split_lines(batches):
    """Number rows per (file, split) in arrival order, which is file order."""
    counters: dict[tuple[str, int], int] = {}
    for batch in batches:
        paths = batch.column("path").to_pylist()
        starts = batch.column("block_start").to_pylist()
        local = np.empty(len(paths), dtype=np.int64)
        for i, key in enumerate(zip(paths, starts)):
            n = counters.get(key, 0)
            local[i] = n
            counters[key] = n + 1
        yield pa.RecordBatch.from_arrays(
            [batch.column("path"), batch.column("block_start"), pa.array(local), batch.column("line")],
            names=["path", "block_start", "local_no", "line"],
        )


def _reader(spark: SparkSession, glob: str | None):
    reader = spark.read
    if glob:
        reader = reader.option("recursiveFileLookup", "true").option("pathGlobFilter", glob)
    return reader


def numbered_lines(spark: SparkSession, paths: str | list[str], glob: str | None = None) -> DataFrame:
    """Every line of the given text files (gzip read alike): ``path, line_no, line``, numbered from 1.

    With ``glob``, folders are searched recursively for file names matching it.
    """
    raw = _reader(spark, glob).text(paths).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("value").alias("line"),
    )
    local = raw.mapInArrow(
        _number_split_lines, "path string, block_start bigint, local_no bigint, line string"
    )
    splits = local.groupBy("path", "block_start").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("path").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.withColumn("offset", F.coalesce(F.sum("n").over(w), F.lit(0))).drop("n")
    return local.join(offsets, ["path", "block_start"]).select(
        "path",
        (F.col("offset") + F.col("local_no") + 1).cast("int").alias("line_no"),
        "line",
    )


def parse_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split numbered lines into ``(records, quarantine)``.

    ``records`` has ``path, line_no`` and the record columns; ``quarantine`` has
    ``path, line_no, line``. Blank lines go to neither.
    """
    schema = candidate_schema()
    kept = lines.where(strip(F.regexp_replace("line", BYTE_ORDER_MARK, "")) != "")
    parsed = parse_strictly(kept.withColumn("text", F.regexp_replace("line", BYTE_ORDER_MARK, "")), "text", schema)
    records = parsed.where("not bad").select("path", "line_no", _with_texts(F.col("parsed"), schema).alias("r"))
    return records.select("path", "line_no", "r.*"), parsed.where("bad").select("path", "line_no", "line")


def read_jsonl(
    spark: SparkSession, paths: str | list[str], strict: bool = False, glob: str | None = "*.{jsonl,jsonl.gz}"
) -> tuple[DataFrame, DataFrame]:
    """Read JSON Lines profile files (or folders of them) into ``(records, quarantine)``.

    With ``strict``, any quarantined line fails the read.
    """
    records, quarantine = parse_lines(numbered_lines(spark, paths, glob))
    if strict and not quarantine.isEmpty():
        first = quarantine.orderBy("path", "line_no").first()
        raise ValueError(f"bad JSON line at {first['path']}:{first['line_no']}")
    return records, quarantine


def read_json_arrays(
    spark: SparkSession, paths: str | list[str], glob: str | None = "*.json"
) -> tuple[DataFrame, DataFrame]:
    """Read JSON-array profile files into ``(records, quarantine)``.

    ``records`` has ``path, position`` (from 1, array order) and the record
    columns; ``quarantine`` has ``path, reason``. A missing path raises.
    """
    files = _reader(spark, glob).text(paths, wholetext=True).select(
        F.col("_metadata.file_path").alias("path"), F.regexp_replace("value", BYTE_ORDER_MARK, "").alias("text")
    )
    schema = T.ArrayType(candidate_schema())
    parsed = parse_strictly(files, "text", schema)
    parsed = parsed.withColumn("bad", F.col("bad") | F.coalesce(F.exists("parsed", F.isnull), F.lit(False)))
    records = parsed.where("not bad").select("path", F.posexplode(_with_texts(F.col("parsed"), schema)).alias("pos", "r"))
    records = records.select("path", (F.col("pos") + 1).cast("int").alias("position"), "r.*")
    return records, parsed.where("bad").select("path", F.lit("not one JSON array of valid records").alias("reason"))
