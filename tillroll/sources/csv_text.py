"""Parse a CSV export held as a table of text lines, with a quarantine for bad lines.

The export is stored one physical line per row (`line_no`, `line`), so every
line parses independently: the work is a narrow, fully parallel projection
with the JVM CSV parser (`from_csv`) and regular expressions, no Python.

A line is well-formed when it has exactly 8 fields (commas inside double
quotes do not split; a doubled quote inside quotes is one quote), Invoice,
StockCode, InvoiceDate and Country are non-empty, Quantity is an optional
minus sign and digits, InvoiceDate is a valid `YYYY-MM-DD HH:MM:SS`, and
Price and Customer ID are empty or a decimal number written with a point.
Line 0 is the header; empty lines are skipped; every other line that is not
well-formed goes to the quarantine table with its number and text.
"""

from __future__ import annotations

import csv

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.schema import CSV_HEADER
from tillroll.sources.tables import write_table

_FIELDS = ("invoice", "stock_code", "description", "quantity", "invoice_date", "price",
           "customer_id", "country")
_ENCLOSED = r'(^|,)"[^"]*"(?=,|$)'
_INT = r"^-?[0-9]+$"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
_DATETIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def field_count(line: Column) -> Column:
    """Number of comma-separated fields, ignoring commas inside quoted fields.

    Null when a field begins with a quote that is never closed (the line cannot be
    split reliably). A quote within an unquoted field is ordinary text.
    """
    unquoted = F.regexp_replace(F.replace(line, F.lit('""'), F.lit("")), _ENCLOSED, "$1")
    commas = F.length(unquoted) - F.length(F.replace(unquoted, F.lit(","), F.lit("")))
    return F.when(~unquoted.rlike('(^|,)"'), commas + 1)


def _blank_to_null(c: Column) -> Column:
    return F.when(c != "", c)


def read_csv_lines(spark: SparkSession, path: str) -> tuple[DataFrame, tuple[str, ...]]:
    """The data lines of a CSV file with a header, and the field that each of its columns fills.

    `path` can be a folder of parts of one file, by name; each may repeat the header.
    Columns are found by the names in the header; others are ignored.
    """
    text = spark.read.option("lineSep", "\n").text(path).select(F.rtrim("value", F.lit("\r")).alias("line"), "_metadata")
    first = text.filter("_metadata.file_block_start = 0").select("line", F.monotonically_increasing_id().alias("at"), "_metadata.file_path")
    header = first.filter("line != ''").agg(F.min_by("line", F.struct("file_path", "at"))).first()[0]
    if header is None:
        raise ValueError(f"no header in {path}")
    names = [name.strip() for name in next(csv.reader([header.removeprefix("\ufeff")]))]
    if missing := set(CSV_HEADER).difference(names):
        raise ValueError(f"the header of {path} lacks {sorted(missing)}")
    known = dict(zip(CSV_HEADER, _FIELDS, strict=True))
    return text.filter(F.col("line") != header).select("line"), tuple(known.get(n, f"other_{i}") for i, n in enumerate(names))


def parse_lines(lines: DataFrame, fields: tuple[str, ...] = _FIELDS) -> DataFrame:
    """All data lines, split and typed, with `well_formed` telling which to keep.

    `fields` names the fields in the order of the file. Lines may have a number,
    `line_no`, which is then kept and is 0 for the header.
    """
    number = [c for c in lines.columns if c == "line_no"]
    body = lines.filter(F.col("line") != "")
    if number:
        body = body.filter(F.col("line_no") != 0)
    parsed = body.select(
        *number,
        "line",
        field_count(F.col("line")).alias("_fields"),
        F.from_csv(
            F.col("line"), ", ".join(f"{f} STRING" for f in fields),
            {"sep": ",", "quote": '"', "escape": '"', "mode": "PERMISSIVE"},
        ).alias("_f"),
    )
    f = {name: _blank_to_null(F.col(f"_f.{name}")) for name in _FIELDS}
    quantity = F.col("_f.quantity").try_cast("int")
    ts = F.col("_f.invoice_date").try_cast("timestamp_ntz")
    price_ok = f["price"].isNull() | f["price"].rlike(_DECIMAL)
    customer_id = f["customer_id"].try_cast("decimal(38,6)").try_cast("bigint")
    cust_ok = f["customer_id"].isNull() | (f["customer_id"].rlike(_DECIMAL) & customer_id.isNotNull())
    well_formed = (
        (F.col("_fields") == len(fields))
        & f["invoice"].isNotNull()
        & f["stock_code"].isNotNull()
        & f["country"].isNotNull()
        & F.coalesce(f["quantity"].rlike(_INT), F.lit(False))
        & quantity.isNotNull()
        & F.coalesce(f["invoice_date"].rlike(_DATETIME), F.lit(False))
        & ts.isNotNull()
        & price_ok
        & cust_ok
    )
    return parsed.select(
        *number,
        "line",
        F.coalesce(well_formed, F.lit(False)).alias("well_formed"),
        f["invoice"].alias("invoice"),
        f["stock_code"].alias("stock_code"),
        f["description"].alias("description"),
        quantity.alias("quantity"),
        ts.alias("invoice_ts"),
        f["price"].try_cast("double").alias("price"),
        customer_id.alias("customer_id"),
        f["country"].alias("country"),
    )


def ingest_csv_lines(spark: SparkSession, lines: DataFrame, parsed_path: str,
                     quarantine_path: str, fields: tuple[str, ...] = _FIELDS) -> DataFrame:
    """Store well-formed lines as typed rows and the rest in quarantine.

    Parsing a line always gives the same result, so the two writes split the
    same rows; returns the stored, parsed lines.
    """
    parsed = parse_lines(lines, fields)
    good = parsed.filter(F.col("well_formed")).drop("line", "well_formed")
    write_table(good, parsed_path)
    write_table(parsed.filter(~F.col("well_formed")).select(*[c for c in ("line_no", "line") if c in parsed.columns]), quarantine_path)
    return spark.read.schema(good.schema).parquet(parsed_path)
