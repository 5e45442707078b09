"""Parse CSV files ingested line by line (``landing_line`` rows), using line 1 of each file as its header."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partledger.functions.csv_line import split_fields
from partledger.functions.dates import parse_date
from partledger.functions.numbers import INTEGER_PATTERN, NUMBER_PATTERN, parse_number
from partledger.functions.text import join_sorted, fill_template, null_to_empty
from partledger.operators.joins import join_summary
from partledger.sources.schemas import Columns

FILE_KEY = ["source_table", "file_name"]
LINE_KEY = ["file_name", "line_no"]

HEADER_MISSING = "header has not arrived"
HEADER_UNUSABLE = "header is empty or malformed"
MALFORMED_LINE = "unbalanced or misplaced quotes"


def get_header_lines(lines: DataFrame) -> DataFrame:
    """Return the deduplicated header line of each file."""
    return lines.filter(F.col("line_no") == 1).select(*FILE_KEY, "line_text").distinct()


def get_data_lines(lines: DataFrame) -> DataFrame:
    """Return the deduplicated non-empty lines, excluding headers. Redelivered lines are exact duplicates."""
    return lines.filter((F.col("line_no") != 1) & (F.col("line_text") != "")).distinct()


def parse_lines(
    data_lines: DataFrame, headers: DataFrame, columns: Columns
) -> DataFrame:
    """Add ``columns`` as strings, matched by header name, and a rejection ``reason`` that is null for valid lines.

    Empty fields, columns missing from the header and all columns of a rejected line are null.
    """
    header_names = split_fields("line_text")
    layouts = headers.select(*FILE_KEY, header_names.alias("names")).select(
        *FILE_KEY,
        F.array_size("names").alias("width"),
        F.transform(
            F.lit(list(columns)),
            lambda name: F.array_position("names", name).cast("int") - 1,
        ).alias("places"),
    )
    field_count = F.array_size("fields")
    reason = (
        F.when(F.isnull("places"), HEADER_MISSING)
        .when(F.isnull("width"), HEADER_UNUSABLE)
        .when(F.isnull("fields"), MALFORMED_LINE)
        .when(
            field_count != F.col("width"),
            fill_template(
                "{found} fields where the header has {width}", found=field_count
            ),
        )
    )
    validated = (
        join_summary(data_lines, layouts, FILE_KEY, "left")
        .withColumn("fields", split_fields("line_text"))
        .withColumn("reason", reason)
    )
    column_exprs = [
        f"if(reason IS NULL, nullif(get(fields, places[{index}]), ''), NULL) AS `{name}`"
        for index, name in enumerate(columns)
    ]
    return validated.selectExpr(*data_lines.columns, "reason", *column_exprs)


def apply_types(parsed: DataFrame, columns: Columns) -> DataFrame:
    """Cast columns to their declared decimal or date type. Invalid values become null and count in ``bad_cells``."""
    casts = {
        name: (
            parse_date(F.trim(name))
            if data_type == "date"
            else parse_number(name, data_type)
        )
        for name, data_type in columns.items()
        if data_type != "string"
    }

    def count_non_null() -> Column:
        return sum((F.isnotnull(name).cast("int") for name in casts), F.lit(0))

    converted = parsed.withColumn("bad_cells", count_non_null()).withColumns(casts)
    return converted.withColumn("bad_cells", F.col("bad_cells") - count_non_null())


def reject_if_missing(parsed: DataFrame, *required_cols: str) -> DataFrame:
    """Reject lines with a null in a required column, preserving any existing rejection reason."""
    missing_reasons = [F.when(F.isnull(name), f"no {name}") for name in required_cols]
    return parsed.withColumn("reason", F.coalesce(F.col("reason"), *missing_reasons))


def build_load_audit(lines: DataFrame, schemas: Mapping[str, Columns]) -> DataFrame:
    """Report line counts by outcome and missing or extra header columns for each file of the tables in ``schemas``."""
    delivery_counts = (
        lines.filter(F.col("source_table").isin(*schemas))
        .groupBy(*FILE_KEY, "line_no", "line_text")
        .count()
    )
    is_header = F.col("line_no") == 1
    fields = split_fields("line_text")
    # Pre-aggregate by line kind and field count so that only a few rows per file are joined to its header.
    line_counts = delivery_counts.groupBy(
        *FILE_KEY,
        F.when(is_header, "header")
        .when(null_to_empty("line_text") == "", "empty")
        .otherwise("data")
        .alias("kind"),
        F.array_size(fields).alias("width"),
    ).agg(F.count("*").alias("lines"), F.sum("count").alias("deliveries"))
    headers = get_header_lines(lines).select(*FILE_KEY, fields.alias("names"))

    def count_lines_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("lines")).otherwise(0))

    matches_header_width = F.col("width").eqNullSafe(F.array_size("names"))
    expected_cols = F.coalesce(
        *[
            F.when(F.col("source_table") == table, F.lit(list(columns)))
            for table, columns in schemas.items()
        ]
    )
    return (
        line_counts.join(headers, FILE_KEY, "left")
        .withColumn("names", F.coalesce("names", F.array()))
        .groupBy(*FILE_KEY, "names")
        .agg(
            count_lines_where((F.col("kind") == "data") & matches_header_width).alias(
                "accepted_lines"
            ),
            count_lines_where((F.col("kind") == "data") & ~matches_header_width).alias(
                "rejected_lines"
            ),
            count_lines_where(F.col("kind") == "empty").alias("empty_lines"),
            F.sum(F.col("deliveries") - F.col("lines")).alias("repeated_lines"),
        )
        .withColumn(
            "missing_columns", join_sorted(F.array_except(expected_cols, "names"))
        )
        .withColumn(
            "extra_columns", join_sorted(F.array_except("names", expected_cols))
        )
        .drop("names")
    )


def infer_types(lines: DataFrame) -> DataFrame:
    """Infer, per file and column, the narrowest type that fits every non-blank cell of the well-formed lines."""
    cell = F.trim("cell")
    cell_type = (
        F.when(cell.rlike(INTEGER_PATTERN), "integer")
        .when(cell.rlike(NUMBER_PATTERN), "decimal")
        .when(parse_date(cell).isNotNull(), "date")
    )
    # Count cells by field count and position. The join then keeps only the counts matching the header's field count.
    type_counts = (
        get_data_lines(lines)
        .select(*FILE_KEY, split_fields("line_text").alias("fields"))
        .select(
            *FILE_KEY,
            F.array_size("fields").alias("width"),
            F.posexplode("fields").alias("place", "cell"),
        )
        .filter(cell != "")
        .withColumn("kind", cell_type)
        .groupBy(*FILE_KEY, "width", "place")
        .agg(
            F.count("*").alias("filled"),
            *[
                F.count_if(F.col("kind") == name).alias(f"{name}s")
                for name in ("integer", "decimal", "date")
            ],
        )
    )
    header_columns = (
        get_header_lines(lines)
        .select(*FILE_KEY, split_fields("line_text").alias("names"))
        .select(
            "*",
            F.array_size("names").alias("width"),
            F.posexplode("names").alias("place", "column_name"),
        )
        .filter("column_name != '' AND array_position(names, column_name) = place + 1")
    )
    non_blank_count = F.col("filled")
    inferred_type = (
        F.when(non_blank_count.isNull(), "empty")
        .when(F.col("integers") == non_blank_count, "integer")
        .when(F.col("integers") + F.col("decimals") == non_blank_count, "decimal")
        .when(F.col("dates") == non_blank_count, "date")
        .otherwise("string")
    )
    return header_columns.join(
        type_counts, [*FILE_KEY, "width", "place"], "left"
    ).select(
        *FILE_KEY,
        "column_name",
        F.zeroifnull(non_blank_count).alias("filled_cells"),
        inferred_type.alias("inferred_type"),
    )
