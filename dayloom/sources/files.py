"""File sources and sinks: CSV, text, JSON payloads, dataset copies and hand-offs.

Text formats are always read with a declared schema, never inferred. Outputs are
folders of part files; no row order is promised.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dayloom.operators.rates import rate_parts, with_parsed_body
from dayloom.sources import commits

# NULL is an empty field and the empty string a quoted one. Readers need a marker for
# NULL that no value can equal; unquoted empty fields are NULL in any case.
CSV_NULL = ""
NEVER_WRITTEN = "\u0000null\u0000"
# Timestamps keep all six fraction digits in text formats.
TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

LOADED = T.StructType([T.StructField("file", T.StringType())])

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": CSV_NULL,
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TS_FORMAT,
    "timestampFormat": TS_FORMAT + "XXX",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}


# A CSV file whose values span lines is read by one task, so none may grow with the table.
ROWS_PER_FILE = 100_000


def export_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write comma-delimited CSV with a header per part file of up to ``ROWS_PER_FILE`` rows.

    Values with commas, quotes or line breaks are quoted, quotes doubled; outer
    spaces are kept; NULL is written as an empty field and the empty string as ``""``.
    """
    df.write.mode(mode).options(**CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE).csv(path)


def _csv_field(name: str, alone: bool) -> Column:
    text = F.col(f"`{name}`").cast("string")
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    # A record whose only field is empty would read as a blank line, so it is quoted.
    needs = text.rlike('[",\\r\\n]') | (F.lit(alone) & (text == ""))
    return F.coalesce(F.when(needs, quoted).otherwise(text), F.lit('""' if alone else ""))


def export_query_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a query's result as CSV in the layout of Python's ``csv.writer``.

    Records end in CR LF, and fields are quoted only where needed. Every file begins with
    the column names. NULL and the empty string are both written as an empty field; line
    breaks inside values stay as they are, which Spark's own CSV writer would change.
    """
    spark = df.sparkSession
    alone = len(df.columns) == 1
    names = spark.range(1).select(*[F.lit(c).alias(c) for c in df.columns])
    fields = [_csv_field(c, alone) for c in df.columns]
    header = names.select(F.concat_ws(",", *fields)).first()[0]
    # The lower 33 bits number the rows of a task; a new file begins every ROWS_PER_FILE rows.
    first = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) % ROWS_PER_FILE == 0
    record = F.concat_ws(",", *fields)
    lines = df.select(F.when(first, F.concat(F.lit(header + "\r\n"), record))
                      .otherwise(record).alias("value"))

    def write(rows: DataFrame, how: str) -> None:
        rows.write.mode(how).options(lineSep="\r\n", maxRecordsPerFile=ROWS_PER_FILE).text(path)

    write(lines, mode)
    if spark.read.text(path).isEmpty():  # no rows: the column names alone
        write(spark.createDataFrame([(header,)], "value string"), "append")


# Reading back: a quoted empty field is the empty string, and values may span lines.
CSV_READ_OPTIONS = dict(CSV_OPTIONS, nullValue=NEVER_WRITTEN, emptyValue="", multiLine="true", mode="FAILFAST")


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV written by ``export_csv`` with a declared schema."""
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)


def read_query_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV written by ``export_query_csv``; empty fields are NULL."""
    # Naming the record end keeps CR LF inside values, which detection would turn into LF.
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS, lineSep="\r\n").csv(path)


def write_text(df: DataFrame, col: str, path: str) -> None:
    """Write one line per non-null value of ``col``, replacing earlier content."""
    df.where(F.col(col).isNotNull()).select(F.col(col).alias("value")) \
        .write.mode("overwrite").text(path)


def read_text(spark: SparkSession, path: str, whole: bool = False) -> DataFrame:
    """``DataFrame[value: string]``: one row per line, or per file when ``whole``."""
    return spark.read.text(path, wholetext=whole)


# Files that Hadoop's text reader unpacks by their ending.
PACKED = ("gz", "bz2", "deflate", "snappy", "lz4", "zst")
TASKS_PER_CORE = 32


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """``DataFrame[value: string, _file: string]``: the text and name of every file.

    Made for very many small files. The text reader sets up a record reader and looks for
    codecs per file, which takes longer than the file itself, so only packed files go
    through it. Spark plans some 30 small files per task; here tasks are merged, up to
    ``TASKS_PER_CORE`` for each core.
    """
    name = F.col("_metadata.file_name").alias("_file")
    plain = spark.read.format("binaryFile").load(path).select(
        F.col("content").cast("string").alias("value"), name
    ).where(~F.col("_file").rlike(rf"\.({'|'.join(PACKED)})$"))
    packed = spark.read.option("pathGlobFilter", f"*.{{{','.join(PACKED)}}}").text(
        path, wholetext=True).select("value", name)
    return plain.union(packed).coalesce(TASKS_PER_CORE * spark.sparkContext.defaultParallelism)


def read_rates(spark: SparkSession, path: str, id_pattern: str = r"([0-9]+)[^/]*$") -> DataFrame:
    """Read exchange-rate payload files, one JSON document per file, possibly over
    several lines.

    Each file is read whole and parsed into ``base``, ``date`` and an open currency
    map ``rates`` of ``decimal(18,6)`` (NULL when absent or not an object); files
    that are not one JSON object give no row. ``fetch_id`` is taken from the file name with
    ``id_pattern``.
    """
    raw = with_parsed_body(read_documents(spark, path), "value")
    p = rate_parts(F.col("_parsed"))
    rates = F.map_from_entries(
        F.transform(p["entries"], lambda e: F.struct(e["currency"], e["rate"]))
    )
    return raw.where(p["is_object"]).select(
        F.regexp_extract("_file", id_pattern, 1).cast("bigint").alias("fetch_id"),
        p["base"].alias("base"), p["rate_date"].alias("date"), rates.alias("rates"),
    )


def publish_dataset(spark: SparkSession, src: str, dest: str, fmt: str = "parquet",
                    schema: T.StructType | None = None,
                    read_options: dict[str, str] | None = None,
                    write_options: dict[str, str] | None = None) -> str:
    """Copy the rows of ``src`` to the dataset ``dest`` in the same format, replacing what
    it held; returns the folder with the new files.

    The copy counts once it is complete and committed (see ``sources.commits``), so a job
    that stops at any point leaves the earlier content readable. Read the result with
    ``commits.read_committed``.
    """
    reader = spark.read.format(fmt).options(**dict(read_options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    after, version = commits.last_commit(spark, dest), commits.new_version(dest)
    reader.load(src).write.format(fmt).options(**dict(write_options or {})).save(version)
    commits.commit(spark, dest, version, commits.REPLACE, after)
    return version


def load_files(spark: SparkSession, path: str, fmt: str, schema: T.StructType, dest: str) -> int:
    """Append every not yet loaded file under ``path`` to the dataset ``dest``.

    Files are told apart by name before any is read, and read with the declared ``schema``.
    Their rows and names become valid in one commit, so no file is loaded twice, however
    often the job is stopped and run again. Returns the number of new files. Read the rows
    with ``loaded_rows``.
    """
    after = commits.last_commit(spark, dest)
    there = spark.createDataFrame(
        [(f,) for f in spark.read.format(fmt).schema(schema).load(path).inputFiles()], LOADED)
    done = commits.read_committed(spark, dest, LOADED, part="names")
    new = [r.file for r in there.join(done, "file", "left_anti").collect()]
    if new:
        version, paths = commits.new_version(dest), [unquote(f) for f in new]
        spark.read.format(fmt).schema(schema).load(paths).write.parquet(f"{version}/rows")
        spark.createDataFrame([(f,) for f in new], LOADED).write.parquet(f"{version}/names")
        commits.commit(spark, dest, version, commits.APPEND, after)
    return len(new)


def loaded_rows(spark: SparkSession, dest: str, schema: T.StructType) -> DataFrame:
    """All rows that ``load_files`` has loaded into ``dest``."""
    return commits.read_committed(spark, dest, schema, part="rows")


def stage_dataset(df: DataFrame, root: str, key: str) -> str:
    """Write a large result to ``root/key`` and return only its URI."""
    uri = f"{root.rstrip('/')}/{key}"
    df.write.mode("overwrite").parquet(uri)
    return uri


def fetch_dataset(spark: SparkSession, uri: str) -> DataFrame:
    """Read a dataset handed on by its URI."""
    return spark.read.parquet(uri)
