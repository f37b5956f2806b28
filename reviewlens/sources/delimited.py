"""Tab-separated review files and the CSV count-matrix sink.

Readers bind columns by header name, cast under an explicit schema and send
rows that do not fit it to a bad-records table instead of failing or
silently nulling them.  The quoted reader allows fields that hold tabs,
newlines and doubled quotes (``multiLine``); the unquoted reader keeps quote
marks as data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.ml.functions import vector_to_array

REVIEW_TSV = T.StructType(
    [
        T.StructField("review_id", T.StringType()),
        T.StructField("sentiment", T.IntegerType()),
        T.StructField("review", T.StringType()),
    ]
)

#: Column in which the reader keeps lines whose number of fields is wrong.
MISSHAPEN = "_misshapen"


def _typed(raw: DataFrame, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """Bind by header name and cast; returns (good rows, bad rows with reason)."""
    missing = [f.name for f in schema.fields if f.name not in raw.columns]
    if missing:
        raise ValueError(f"header lacks columns {missing}")
    casts: list[Column] = []
    failures: list[Column] = []
    for f in schema.fields:
        raw_col = F.col(f"`{f.name}`")
        typed = raw_col if isinstance(f.dataType, T.StringType) else raw_col.try_cast(f.dataType)
        casts.append(typed.alias(f.name))
        failures.append(raw_col.isNotNull() & typed.isNull())
    failed = failures[0]
    for c in failures[1:]:
        failed = failed | c
    if MISSHAPEN in raw.columns:
        failed = failed | F.col(MISSHAPEN).isNotNull()
    flagged = raw.select(*casts, failed.alias("_failed"), *[
        F.col(f"`{f.name}`").alias(f"_raw_{f.name}") for f in schema.fields
    ])
    good = flagged.where(~F.col("_failed")).select(*schema.fieldNames())
    bad = flagged.where(F.col("_failed")).select(
        *[F.col(f"_raw_{f.name}").alias(f.name) for f in schema.fields],
        F.lit("schema_mismatch").alias("reason"),
    )
    return good, bad


def _empty_as_null(df: DataFrame, schema: T.StructType) -> DataFrame:
    return df.select(*[
        F.when(F.col(f.name) == "", F.lit(None).cast("string")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in schema.fields
    ])


def read_tsv(spark: SparkSession, path: str, schema: T.StructType = REVIEW_TSV,
             quoted: bool = True) -> tuple[DataFrame, DataFrame]:
    """Read tab-separated files with a header: (typed rows, bad records).

    ``quoted=True`` reads RFC 4180 style fields (double quotes, doubled
    inner quotes, embedded tabs and newlines); ``quoted=False`` turns quoting
    off so quote marks stay as data.  Empty fields read as null.  Lines with
    too few or too many fields are bad records, like values of a wrong type.
    """
    reader = (
        spark.read.option("sep", "\t").option("header", True).option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
    )
    if quoted:
        reader = reader.option("quote", '"').option("escape", '"').option("multiLine", True)
    else:
        reader = reader.option("quote", "")
    header = reader.csv(path).columns
    fields = T.StructType([T.StructField(name, T.StringType()) for name in [*header, MISSHAPEN]])
    raw = reader.schema(fields).option("columnNameOfCorruptRecord", MISSHAPEN).csv(path)
    good, bad = _typed(raw, schema)
    return _empty_as_null(good, schema), bad


def load_tsv(spark: SparkSession, path: str, bad_records: str, schema: T.StructType = REVIEW_TSV,
             quoted: bool = True) -> DataFrame:
    """The typed rows of tab-separated files; lines that don't fit are written to the new folder ``bad_records``."""
    good, bad = read_tsv(spark, path, schema, quoted)
    bad.write.mode("errorifexists").parquet(bad_records)
    return good


def write_tsv(df: DataFrame, path: str) -> None:
    """Write tab-separated text with a header; never overwrites.

    Fields holding a tab, newline or double quote are quoted, inner quotes
    doubled; null is an empty field.
    """
    (
        df.write.mode("errorifexists")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("sep", "\t")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("emptyValue", "")
        .csv(path)
    )


def write_tsv_unquoted(df: DataFrame, path: str) -> None:
    """Write tab-separated text verbatim, with quoting off."""
    (
        df.write.mode("errorifexists")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("sep", "\t")
        .option("header", True)
        .option("quote", "")
        .option("emptyValue", "")
        .csv(path)
    )


def write_feature_csv(df: DataFrame, features_col: str, width: int, label_col: str,
                      path: str) -> None:
    """Write a count matrix: integer columns ``0..width-1``, then the label.

    The sparse vector is densified only here, in the sink, and a line is made of
    it as one array: a thousand columns would cost as many expressions a row.
    A separator that no line holds keeps the writer from quoting the commas.
    """
    counts = F.array_join(vector_to_array(F.col(features_col)).cast("array<int>").cast("array<string>"), ",")
    header = ",".join([*map(str, range(width)), label_col])
    line = F.concat(counts, F.lit("," if width else ""), F.coalesce(F.col(label_col).cast("string"), F.lit("")))
    df.select(line.alias(header)).write.mode("errorifexists").option("header", True).option("sep", "\x01").csv(path)
