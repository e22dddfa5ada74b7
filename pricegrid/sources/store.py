"""Tables the loads write: insert-only history, upsert store, statistics, files.

* :class:`HistoryTable` is append-only: its content is the union of its
  base files and every batch appended later, read in one scan. Appending
  never rewrites stored files.
* Upsert tables are kept in a
  :class:`~pricegrid.sources.change_store.ChangeStore`.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricegrid.functions.columns import parse_hour_text
from pricegrid.schemas import HISTORY_SCHEMA
from pricegrid.sources.local_files import write_label_files


def _file_system(spark: SparkSession, path: str):
    """The Hadoop path and its file system."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists on the store's file system."""
    hpath, fs = _file_system(spark, path)
    return fs.exists(hpath)


def list_folder(spark: SparkSession, path: str) -> list[str] | None:
    """The sorted names in a folder, or None if there is no such folder."""
    hpath, fs = _file_system(spark, path)
    if not fs.exists(hpath):
        return None
    return sorted(f.getPath().getName() for f in fs.listStatus(hpath))


def mark_complete(spark: SparkSession, path: str) -> None:
    """Write the marker that makes a folder count."""
    hpath, fs = _file_system(spark, f"{path}/_SUCCESS")
    fs.create(hpath, False).close()


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller made."""
    hpath, fs = _file_system(spark, path)
    fs.delete(hpath, True)


class TableExists(RuntimeError):
    """Raised when a create would replace a table the caller asked to keep."""


class HistoryTable:
    """Append-only hourly history: base Parquet paths plus an append folder."""

    def __init__(self, spark: SparkSession, append_dir: str, base_paths: list[str] | None = None):
        self.spark = spark
        self.append_dir = append_dir
        self.base_paths = list(base_paths or [])

    def _paths(self) -> list[str]:
        paths = [p for p in self.base_paths if path_exists(self.spark, p)]
        if path_exists(self.spark, self.append_dir):
            paths.append(self.append_dir)
        return paths

    def exists(self) -> bool:
        return bool(self._paths())

    def read(self) -> DataFrame:
        """The stored rows: ``series_id, fecha, hora, precio_kwh, unidad``."""
        paths = self._paths()
        if not paths:
            raise FileNotFoundError("history table has no data yet")
        return (self.spark.read.schema(HISTORY_SCHEMA).parquet(*paths)
                .select("series_id", "fecha", "hora", "precio_kwh", "unidad"))

    def append(self, rows: DataFrame) -> None:
        """Append rows (canonical batch columns) in the stored layout."""
        (to_history_rows(rows).write.mode("append").parquet(self.append_dir))

    def create(self, rows: DataFrame, replace: bool = False) -> None:
        """Create the table from a batch; an existing table is replaced only on request."""
        if self.exists() and not replace:
            raise TableExists(f"history table at {self.append_dir} exists")
        if replace:
            self.base_paths = []
        to_history_rows(rows).write.mode("overwrite").parquet(self.append_dir)


def to_history_rows(rows: DataFrame) -> DataFrame:
    """Canonical batch rows in the history layout (fecha as midnight timestamp)."""
    return rows.select(
        "series_id",
        F.col("price_date").cast("timestamp_ntz").alias("fecha"),
        F.col("price_hour").cast("int").alias("hora"),
        F.col("price").cast("double").alias("precio_kwh"),
        F.col("unit").alias("unidad"),
    )


def month_of(date_col) -> F.Column:
    return F.date_format(date_col, "yyyy-MM")


def write_partitioned(df: DataFrame, path: str, partition_cols: list[str], fmt: str,
                      header: bool = False) -> None:
    """One file per partition value; rewritten partitions replace their old files.

    Rows are hash-partitioned on the partition columns, so every value is
    written by one task. A folder takes about as long to write whether it is
    small or not, so the folders are dealt to all ``spark.sql.shuffle.partitions``
    tasks, which Spark would merge by size otherwise. Into an existing
    folder the write is a dynamic partition overwrite, which replaces only
    the values written again. A new folder appears when it is complete; on a
    local or mounted disk the tasks write its files themselves, which is much faster there.
    """
    spark = df.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    target, fs = _file_system(spark, path)
    exists = fs.exists(target)
    if not exists and fs.getScheme() == "file":
        staged = target.suffix(f"-{uuid.uuid4().hex}")
        fs.mkdirs(staged)
        write_label_files(df, staged.toUri().getPath(), partition_cols, fmt, header, tasks)
        mark_complete(spark, staged.toString())
        if not fs.rename(staged, target):
            raise OSError(f"could not rename {staged.toString()} to {path}")
        return
    mode = "dynamic" if exists else "static"
    writer = (df.repartition(tasks, *partition_cols).write.mode("overwrite")
              .option("partitionOverwriteMode", mode).partitionBy(*partition_cols))
    if fmt == "csv":
        writer.option("header", header).csv(path)
    else:
        writer.format(fmt).save(path)


def write_prices_csv(batch: DataFrame, path: str, label_cols: list[str]) -> None:
    """Write normalised rows as processed CSV files with a header.

    One file per value of ``label_cols`` (for example series and requested
    range, or series and run date); the folder names carry the labels.
    Columns: fecha, hora, precio_kwh, unidad.
    """
    out = batch.select(*label_cols,
                       F.col("price_date").alias("fecha"),
                       F.col("price_hour").alias("hora"),
                       F.col("price").alias("precio_kwh"),
                       F.col("unit").alias("unidad"))
    write_partitioned(out, path, label_cols, "csv", header=True)


def read_prices_csv(spark: SparkSession, paths: list[str] | str,
                    label_schema: T.StructType | None = None,
                    file_col: str | None = None) -> DataFrame:
    """Read processed price CSV files with a header; a missing path is an error.

    The files are read as text with an explicit schema and each field is
    parsed by the store's rules: ``fecha`` a date only when written
    YYYY-MM-DD, ``hora`` and ``precio_kwh`` numbers with surrounding blanks
    ignored ('NaN' and unparsable text read as null), ``unidad`` exactly as
    written with empty text as null. ``label_schema`` types the folder labels
    of a partitioned write. ``file_col`` names a first column with the name of
    the file that each row comes from.
    """
    text = [T.StructField(c, T.StringType()) for c in ("fecha", "hora", "precio_kwh", "unidad")]
    schema = T.StructType(text + (list(label_schema.fields) if label_schema else []))
    paths = [paths] if isinstance(paths, str) else list(paths)
    for p in paths:
        if not path_exists(spark, p):
            raise FileNotFoundError(p)
    raw = (spark.read.schema(schema).option("header", True).option("mode", "PERMISSIVE")
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
           .csv(paths))
    fecha = F.when(F.col("fecha").rlike(r"^\d{4}-\d{2}-\d{2}$"),
                   F.try_to_date(F.col("fecha"), "yyyy-MM-dd"))
    price = F.trim(F.col("precio_kwh")).try_cast("double")
    labels = [f.name for f in label_schema.fields] if label_schema else []
    # Spark gives the name as a part of a URI, in which a plus sign stands for itself.
    file = F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))
    files = [file.alias(file_col)] if file_col else []
    return raw.select(
        *files, *labels,
        fecha.alias("fecha"),
        parse_hour_text("hora").alias("hora"),
        F.nanvl(price, F.lit(None).cast("double")).alias("precio_kwh"),
        F.when(F.col("unidad") != "", F.col("unidad")).alias("unidad"),
    )
