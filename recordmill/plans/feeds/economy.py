"""Jobs for consumer complaints and monthly economic series."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    desc,
    get,
    lit,
    lower,
    make_date,
    posexplode,
    regexp_extract_all,
    replace,
    trunc,
    when,
)

from recordmill.functions.parsing import to_date, to_integer, to_number
from recordmill.operators.frames import with_columns_once
from recordmill.operators.joins import lookup_join
from recordmill.operators.ranking import top_rows
from recordmill.scratch import materialize
from recordmill.sources.landed import open_landed


def card_complaints_monthly(
    spark: SparkSession,
    data_dir: str,
    *,
    product: str = "card",
    since: dt.date = dt.date(2012, 1, 1),
    top: int = 5,
) -> DataFrame:
    """Return monthly counts of complaints matching `product` for the `top` companies by complaint volume."""
    complaints = open_landed(spark, data_dir, "consumer").records(
        ["date_received", "product", "company"]
    )
    product_complaints = complaints.filter(
        col("company").isNotNull() & lower("product").contains(product.lower())
    )
    monthly_counts = materialize(
        with_columns_once(product_complaints, received=to_date("date_received"))
        .filter(col("received") >= since)
        .groupBy("company", trunc("received", "month").alias("month_start"))
        .agg(count("*").alias("num_complaints"))
    )
    company_totals = monthly_counts.groupBy("company").agg(
        F.sum("num_complaints").alias("total")
    )
    return monthly_counts.join(
        broadcast(top_rows(company_totals, [desc("total"), "company"], top)),
        "company",
        "left_semi",
    )


def price_series_compare(
    spark: SparkSession,
    data_dir: str,
    *,
    series_ids: Sequence[str] = ("PRICES_A", "PRICES_B"),
) -> DataFrame:
    """Pivot series by date into one column per lowercased public series ID, averaging variables that share an ID."""
    id_mapping = open_landed(spark, data_dir, "series_ids").records(
        ["VARIABLE", "SERIES_ID"]
    )
    selected_ids = (
        id_mapping.filter(col("SERIES_ID").isin(*series_ids))
        .drop("file_path", "line_no")
        .distinct()
    )
    records = open_landed(spark, data_dir, "series").records(
        ["VARIABLE", "DATE", "VALUE"]
    )
    matched_records = lookup_join(records, selected_ids, ["VARIABLE"])
    parsed = with_columns_once(
        matched_records, series_date=to_date("DATE"), figure=to_number("VALUE")
    )
    means = (
        avg(when(col("SERIES_ID") == name, col("figure"))).alias(name.lower())
        for name in series_ids
    )
    return (
        parsed.dropna(subset=["series_date", "figure"])
        .groupBy("series_date")
        .agg(*means)
    )


def month_grids_unpivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot plain-text year-by-month tables into one row per month. Short lines are treated as partial years."""
    lines = open_landed(spark, data_dir, "month_grids").lines().filter("line_no > 1")
    tokenized = with_columns_once(
        lines, fields=regexp_extract_all("line", lit(r"[^ \t]+"), 0)
    )
    year_rows = tokenized.withColumn(
        "year", to_integer(get("fields", 0), "int")
    ).filter(col("year").between(1000, 9999))
    return year_rows.select(
        "*", posexplode(F.slice("fields", 2, 12)).alias("month", "figure")
    ).select(
        "file_path",
        "line_no",
        make_date("year", col("month") + 1, lit(1)).alias("month_start"),
        to_number(replace("figure", lit(","))).alias("value"),
    )
