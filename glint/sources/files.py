"""Raw file sources and sinks: lenient CSV shards, typed CSV, wrapped text files, CSV output.

CSV is read in ``PERMISSIVE`` mode, which keeps the text of each record whose
number of fields differs from the header's. Longer records are dropped, even if
the surplus field is empty; short ones are padded with NULLs. Quoted fields may
span lines, and the usual missing-value tokens read as NULL.  Shards with different headers are scanned once per header and
aligned by column name.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Text that reads as a missing value (the default missing-value tokens of the pandas CSV reader).
NA_TOKENS = ["", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A",
             "NA", "NULL", "NaN", "None", "n/a", "nan", "null"]
_RECORD = "_record"
_END = "\x02"


def _hadoop_files(spark: SparkSession, pattern: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(pattern)
    statuses = path.getFileSystem(conf).globStatus(path) or []
    out = []
    for status in statuses:
        if status.isDirectory():
            for child in status.getPath().getFileSystem(conf).listStatus(status.getPath()):
                name = child.getPath().getName()
                if child.isFile() and not name.startswith(("_", ".")):
                    out.append(child.getPath().toString())
        else:
            out.append(status.getPath().toString())
    return sorted(out)


def _missing(c: Column, tokens=NA_TOKENS) -> Column:
    return F.when(c.isin(tokens), F.lit(None)).otherwise(c)


def csv_header(spark: SparkSession, path: str) -> list[str]:
    return spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(path).columns


def _too_long(record: Column, n_fields: int) -> Column:
    """Whether a CSV record has more than ``n_fields`` fields: a mark put after its last field is then not among them."""
    marked = F.concat(F.regexp_replace(record, r"[\r\n]+$", ""), F.lit("," + _END))
    names = [f"f{i}" for i in range(n_fields)]
    parsed = F.from_csv(marked, ", ".join(f"{n} string" for n in names), {"escape": '"', "multiLine": "true"})
    return ~F.array_contains(F.array(*[F.coalesce(parsed[n], F.lit("")) for n in names]), _END)


def read_csv_lenient(spark: SparkSession, path, header: list[str] | None = None,
                     na_tokens=NA_TOKENS) -> DataFrame:
    """All-string table of CSV files sharing one header; long rows dropped, short rows padded."""
    paths = [path] if isinstance(path, str) else list(path)
    header = header or csv_header(spark, paths[0])
    schema = ", ".join(f"`{c}` string" for c in header) + f", `{_RECORD}` string"
    raw = (spark.read.schema(schema).option("header", True).option("multiLine", True).option("escape", '"')
           .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", _RECORD).csv(paths))
    # The first field is named as well, because Spark refuses to read the record's text alone, as a count would.
    regular = F.when(F.col(_RECORD).isNull(), True).otherwise(
        ~_too_long(F.col(_RECORD), len(header)) | (F.col(f"`{header[0]}`") == _END))
    kept = raw.filter(regular)
    return kept.select(*[_missing(F.col(f"`{c}`"), na_tokens).alias(c) for c in header])


def read_csv_shards(spark: SparkSession, pattern: str, na_tokens=NA_TOKENS) -> DataFrame:
    """Every shard matching ``pattern``, one scan per distinct header, aligned by column name."""
    groups: dict[tuple, list[str]] = defaultdict(list)
    for f in _hadoop_files(spark, pattern):
        groups[tuple(csv_header(spark, f))].append(f)
    frames = [read_csv_lenient(spark, files, list(header), na_tokens) for header, files in groups.items()]
    if not frames:
        raise FileNotFoundError(pattern)
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame, allowMissingColumns=True)
    return out


def infer_types(df: DataFrame) -> DataFrame:
    """Cast each string column to bigint or double when every non-NULL value parses (one aggregation)."""
    strings = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    if not strings:
        return df
    aggs = []
    for i, c in enumerate(strings):
        col = F.col(f"`{c}`")
        aggs += [F.count(col).alias(f"n{i}"), F.count(F.trim(col).try_cast("bigint")).alias(f"l{i}"),
                 F.count(F.trim(col).try_cast("double")).alias(f"d{i}")]
    row = df.agg(*aggs).first()
    casts = {}
    for i, c in enumerate(strings):
        n = row[f"n{i}"]
        if n and row[f"l{i}"] == n:
            casts[c] = F.trim(F.col(f"`{c}`")).try_cast("bigint")
        elif n and row[f"d{i}"] == n:
            casts[c] = F.trim(F.col(f"`{c}`")).try_cast("double")
    return df.select(*[casts.get(f.name, F.col(f"`{f.name}`")).alias(f.name) for f in df.schema.fields])


def read_csv_typed(spark: SparkSession, path, na_tokens=NA_TOKENS) -> DataFrame:
    """Lenient CSV with missing-value tokens as NULL and column types inferred once."""
    return infer_types(read_csv_lenient(spark, path, na_tokens=na_tokens))


def write_csv(df: DataFrame, path: str) -> None:
    """Header and rows, quotes doubled inside quoted fields, values written as they are (no trimming).

    Replaces the folder's contents.
    """
    (df.write.mode("overwrite").option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """(file_name, line_no from 1, line) of raw text files; each file is read whole, files in parallel."""
    files = spark.read.text(path, wholetext=True).select(F.input_file_name().alias("file"), "value")
    name = F.element_at(F.split("file", "/"), -1)
    lines = files.select(name.alias("file_name"), F.posexplode(F.split(F.regexp_replace("value", r"\n$", ""), "\n"))
                         .alias("pos", "line"))
    return lines.select("file_name", (F.col("pos") + 1).cast("int").alias("line_no"),
                        F.regexp_replace("line", r"\r$", "").alias("line"))
