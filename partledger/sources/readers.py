"""Read the source tables from Parquet or CSV with a header, in batch or as a stream."""

from collections.abc import Iterable, Iterator, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from partledger.functions.dates import parse_date_part
from partledger.parallel import run_concurrently
from partledger.scratch import materialize
from partledger.sources import filesystem
from partledger.sources.schemas import TABLES, Columns, to_ddl

# Comma-delimited with a header row. Quotes inside quoted fields are escaped by doubling; backslashes are literal.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Matches a line in which every quoted field is closed, so the record cannot continue on the next line.
_CSV_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+)'
_CSV_RECORD_PATTERN = rf"\A{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+\z"


class MissingInputError(LookupError):
    """Raised when a required table or column is missing from the input directory."""


def read_raw_csv(
    spark: SparkSession, path: str, *, multiline: bool | None = None
) -> DataFrame:
    """Read CSV with a header, keeping every column as a raw string. Empty fields are null; ``NA`` stays a string.

    Spark can split a file across tasks only if no value contains a line break. If ``multiline`` is not given, it is
    detected with a parallel scan of the lines. All files in a directory must have the same header.
    """
    return _read_csv(spark, path, multiline)


def read_typed_csv(
    spark: SparkSession,
    path: str,
    columns: Columns | None = None,
    *,
    multiline: bool | None = None,
) -> DataFrame:
    """Read CSV with a header and cast it to the declared ``columns``, matched by name; failed casts yield null.

    Structs and arrays are parsed from JSON. Without ``columns``, Spark infers the schema in an extra pass.
    """
    if columns is None:
        return _read_csv(spark, path, multiline, infer_types=True)
    raw_df = read_raw_csv(spark, path, multiline=multiline)
    _require_columns(raw_df, columns, path)
    return raw_df.select(
        *[
            _cast_column(name, data_type).alias(name)
            for name, data_type in columns.items()
        ]
    )


def read_stream(
    spark: SparkSession,
    data_dir: str,
    table: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream ``TABLE.parquet``, a single file or a directory of incoming files, with its declared schema."""
    if not filesystem.exists(spark, f"{data_dir}/{table}.parquet"):
        raise MissingInputError(
            f"{data_dir} has no {table}.parquet; streams do not read CSV"
        )
    reader = spark.readStream.schema(to_ddl(TABLES[table]))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # The file source rejects a path to a single file but accepts a glob that matches one.
    return reader.parquet(f"{data_dir}/{{{table}.parquet}}")


def empty_table(spark: SparkSession, columns: Columns) -> DataFrame:
    """Return a DataFrame with the given schema and no rows, which the optimizer recognizes as empty."""
    null_exprs = [
        f"cast(null as {data_type}) as `{name}`" for name, data_type in columns.items()
    ]
    return spark.range(1).selectExpr(*null_exprs).filter(F.lit(False))


def register_views(tables: Mapping[str, DataFrame]) -> None:
    """Register each table as a temp view under its name, replacing any existing view."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


class Extracts(Mapping[str, DataFrame]):
    """Maps the names of a directory's source tables to DataFrames with their declared schemas.

    A table is read from ``NAME.parquet``, falling back to ``NAME.csv``; either may be a file or a directory. Loading a
    table that lacks a declared column raises ``MissingInputError``. CSV is parsed once and materialized.
    """

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self.folder = data_dir
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._opened:
            df = self.read_once(table)
            self._opened[table] = (
                materialize(df) if self.locate(table).endswith(".csv") else df
            )
        return self._opened[table]

    def __contains__(self, table: object) -> bool:
        return table in TABLES and self._find(table) is not None

    def __iter__(self) -> Iterator[str]:
        return (table for table in TABLES if table in self)

    def __len__(self) -> int:
        return sum(1 for _ in self)

    def locate(self, table: str) -> str:
        """Return the table's path, or raise ``MissingInputError`` if it does not exist."""
        path = self._find(table)
        if path is None:
            raise MissingInputError(
                f"{self.folder} has neither {table}.parquet nor {table}.csv"
            )
        return path

    def require(self, tables: Iterable[str]) -> "Extracts":
        """Load the tables eagerly and concurrently, so that missing input fails a job before it writes anything."""
        run_concurrently(
            self.spark, *[partial(self.__getitem__, table) for table in tables]
        )
        return self

    def read_once(self, table: str) -> DataFrame:
        """Read the table without materializing it, for callers that need only one pass."""
        columns, path = TABLES[table], self.locate(table)
        if path.endswith(".csv"):
            return read_typed_csv(self.spark, path, columns)
        df = self.spark.read.schema(to_ddl(columns)).parquet(path)
        # With an explicit schema, a missing column would silently read as null. A column absent from the files may
        # still be a partition column, which only Spark's slower schema inference can detect.
        if not filesystem.first_parquet_file_has_columns(df, columns):
            _require_columns(self.spark.read.parquet(path), columns, path)
        return df

    def _find(self, table: str) -> str | None:
        paths = (
            f"{self.folder}/{table}.{extension}" for extension in ("parquet", "csv")
        )
        return next(
            (path for path in paths if filesystem.exists(self.spark, path)), None
        )


def _read_csv(
    spark: SparkSession, path: str, multiline: bool | None, infer_types: bool = False
) -> DataFrame:
    if multiline is None:
        line = F.col("value")
        multiline = (
            not spark.read.text(path)
            .filter(line.contains('"') & ~line.rlike(_CSV_RECORD_PATTERN))
            .isEmpty()
        )
    return spark.read.csv(
        path,
        multiLine=multiline,
        enforceSchema=False,
        inferSchema=infer_types,
        **CSV_DIALECT,
    )


def _require_columns(df: DataFrame, columns: Columns, path: str) -> None:
    missing = sorted(set(columns) - set(df.columns))
    if missing:
        raise MissingInputError(f"{path} lacks the columns {', '.join(missing)}")


def _cast_column(name: str, data_type: str) -> Column:
    if data_type == "string":
        return F.col(name)
    trimmed = F.trim(name)
    if data_type == "date":
        return parse_date_part(trimmed)
    if data_type.startswith(("struct", "array")):
        return F.from_json(trimmed, data_type)
    if data_type in ("int", "bigint"):
        # Other tools often export integers as "12.0".
        return F.coalesce(
            trimmed.try_cast(data_type),
            F.regexp_replace(trimmed, r"\.0+\z", "").try_cast(data_type),
        )
    return trimmed.try_cast(data_type)
