"""Raw feed readers.

Feeds are bound to their contract columns by name, never by position, and
every column is read as nullable text: type inference would turn ZIP codes
like 02134 into 2134 and phone numbers like +1 555 into numbers.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentflow.contracts import FEEDS, FeedContract
from rentflow.functions.parsing import header_names

# CSV dialect of the upstream exports: RFC 4180 quoting, values kept as written.
CSV_OPTIONS = {
    "header": "true",
    "inferSchema": "false",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": "",
    "mode": "PERMISSIVE",
}


class FeedColumnsError(ValueError):
    """A feed lacks columns of its contract."""


def missing_columns(df: DataFrame, contract: FeedContract) -> list[str]:
    """Contract columns absent from a DataFrame, compared by exact name."""
    present = set(df.columns)
    return [c for c in contract.columns if c not in present]


# Column holding a row's position in its table (see ``with_position``).
POSITION = "_position"


def with_position(df: DataFrame) -> DataFrame:
    """Tag each row of a Parquet scan with its position: file name, then place in the file.

    Positions don't depend on how Spark packs file splits into tasks. Numbers
    in file names count by value, so ``batch-10`` comes after ``batch-9``.
    """
    return df.withColumn(POSITION, F.struct(
        _numbers_by_value(F.col("_metadata.file_path")).alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("_metadata.row_index").alias("row"),
    ))


def _numbers_by_value(name: Column) -> Column:
    """A name that sorts by the values of its numbers, each padded with zeros to 20 digits."""
    padded = F.regexp_replace(name, r"(\d+)", "0" * 20 + "$1")
    return F.regexp_replace(padded, r"(?<!\d)0*(\d{20,}?)(?!\d)", "$1")


def _bind(df: DataFrame, contract: FeedContract, extra: tuple[str, ...] = ()) -> DataFrame:
    missing = missing_columns(df, contract)
    if missing:
        raise FeedColumnsError(f"{contract.name} lacks columns {missing}")
    return df.select(*[F.col(f"`{c}`").cast("string").alias(c) for c in contract.columns], *extra)


def _named_columns(spark: SparkSession, files: list[str], names: list[str], one_line_rows: bool = False) -> DataFrame:
    """CSV files of one header, read by place, with the first column of each name."""
    schema = ", ".join(f"_{i} string" for i in range(len(names)))
    read = spark.read.options(**CSV_OPTIONS | {"multiLine": str(not one_line_rows).lower()}).schema(schema).csv(list(files))
    return read.select(*[F.col(f"_{names.index(n)}").alias(n) for n in dict.fromkeys(names)])


def read_csv_by_header(spark: SparkSession, path: str | list[str], contract: FeedContract, one_line_rows: bool = False,
                       headers: DataFrame | None = None) -> DataFrame:
    """Read CSV files whose headers may order the contract columns differently.

    Spark's CSV reader takes one header for a whole scan, so files are grouped
    by their header line (the first line of each file) and each group is read
    with its own header, bound by name, then the groups are unioned. Of a name
    that a header repeats, the first column counts.
    The header lookup touches only the first split of every file. Known ``headers``
    (file_path, header) of all these files save it.

    A quoted value may hold line breaks, so one task reads a whole file. Where
    no value does, ``one_line_rows`` lets many tasks share a large file.
    """
    paths = [path] if isinstance(path, str) else list(path)
    if headers is None:
        lines = (
            spark.read.text(paths)
            .where(F.col("_metadata.file_block_start") == 0)
            .select(
                F.col("_metadata.file_path").alias("file_path"),
                F.monotonically_increasing_id().alias("position"),
                "value",
            )
        )
        headers = lines.groupBy("file_path").agg(F.min_by("value", "position").alias("header"))
    groups = (
        headers.groupBy("header").agg(F.sort_array(F.collect_list("file_path")).alias("files"))
        .withColumn("names", header_names(F.col("header"))).orderBy("header").collect()
    )
    parts = [_bind(_named_columns(spark, g["files"], g["names"], one_line_rows), contract) for g in groups]
    if not parts:
        raise FeedColumnsError(f"{contract.name}: no files under {paths}")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def read_feed(spark: SparkSession, path: str, contract: FeedContract, fmt: str = "parquet",
              positioned: bool = False, one_line_rows: bool = False, headers: DataFrame | None = None) -> DataFrame:
    """Read one raw feed, bound by contract column names, every column as text.

    With ``positioned`` the rows carry their table position in ``POSITION``.
    """
    if fmt == "csv":
        if positioned:
            raise ValueError("positions are read from Parquet feeds")
        return read_csv_by_header(spark, path, contract, one_line_rows, headers)
    df = spark.read.format(fmt).load(path)
    if positioned:
        return _bind(with_position(df), contract, (POSITION,))
    return _bind(df, contract)


@dataclass(frozen=True)
class FeedSource:
    """Where the four raw feeds live: ``<root>/<feed><suffix>`` in one format.

    ``FeedSource(root)`` reads ``<root>/users.parquet`` and so on;
    ``FeedSource(root, fmt="csv", suffix="/")`` reads CSV folders.
    ``one_line_feeds`` names the CSV feeds without line breaks inside values,
    whose large files many tasks may share. ``headers`` holds the header lines
    of all CSV files where they are known, as (table_name, file_name, header_line, n_bytes).
    """

    root: str
    fmt: str = "parquet"
    suffix: str = ".parquet"
    one_line_feeds: tuple[str, ...] = ()
    headers: DataFrame | None = field(default=None, compare=False)

    def path(self, feed: str) -> str:
        return f"{self.root.rstrip('/')}/{feed}{self.suffix}"

    def read(self, spark: SparkSession, feed: str, positioned: bool = False) -> DataFrame:
        known = self.headers
        if known is not None:
            known = known.where((F.col("table_name") == feed) & F.col("header_line").isNotNull()) \
                .select(F.col("file_name").alias("file_path"), F.col("header_line").alias("header"))
        return read_feed(spark, self.path(feed), FEEDS[feed], self.fmt, positioned, feed in self.one_line_feeds, known)
