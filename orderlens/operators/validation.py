"""Feed-record checks and typing.

Every record of a feed is checked against the rules the stored tables
impose, in one narrow pass with no shuffle beyond joining each record to its
file (a table with one row per file). The broken rules of a record are an
array column; `feed_violations` explodes it, `typed_feed` keeps records
where it is empty, and the audits count it.

Rules, by name:
  header     the file's header has fewer than 15 comma-separated fields
  width      the record's field count differs from its file's header width
  <column>   the column's text is too long, or does not convert to its type
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.columns import (
    date_from_text,
    discount_from_text,
    int_from_text,
    is_date_text,
    money_from_text,
    strip_currency,
)
from orderlens.schema import ADDRESS_BYTE_LIMIT, FEED_FIELDS, MIN_FEED_WIDTH, TEXT_LIMITS

_RULES_TYPE = "array<struct<rule:string,value:string>>"


def file_widths(feed_files: DataFrame) -> DataFrame:
    """feed_files with header_width: as its reader parsed it, else the number of comma-separated header fields."""
    if "header_width" in feed_files.columns:
        return feed_files
    return feed_files.withColumn(
        "header_width", F.when(F.col("header").isNotNull(), F.size(F.split(F.col("header"), ",", -1)))
    )


def _rule_conditions() -> list[tuple[Column, str, Column | None]]:
    """(broken, rule name, value) for every rule; `broken` is never null."""
    has_header = F.col("header_width").isNotNull()
    checks = [
        (F.coalesce(has_header & (F.col("header_width") < MIN_FEED_WIDTH), F.lit(False)), "header", None),
        (F.coalesce(has_header & (F.col("field_count") != F.col("header_width")), F.lit(False)), "width", None),
    ]
    for name in FEED_FIELDS:
        text = F.col(name)
        if name in TEXT_LIMITS:
            bad = F.coalesce(F.length(text) > TEXT_LIMITS[name], F.lit(False))
        elif name == "customer_address":
            bad = F.coalesce(F.octet_length(text) > ADDRESS_BYTE_LIMIT, F.lit(False))
        elif name == "sale_date":
            bad = ~is_date_text(text)
        elif name == "quantity":
            bad = int_from_text(text).isNull()
        elif name in ("unit_price", "shipping_cost"):
            bad = money_from_text(strip_currency(text)).isNull()
        elif name == "discount":
            bad = discount_from_text(text).isNull()
        else:
            continue
        checks.append((bad, name, text))
    return checks


def rule_checks() -> Column:
    """Array of (rule, value) for every rule the record breaks.

    Expects header_width (null when the file has no header) next to the feed
    fields. The array is assembled with a higher-order function, which Spark
    evaluates without generated code, so it is only built for records that
    break a rule; the test for that runs in generated code.
    """
    checks = _rule_conditions()
    any_broken = checks[0][0]
    for broken, _, _ in checks[1:]:
        any_broken = any_broken | broken
    entries = [
        F.when(
            broken,
            F.struct(F.lit(rule).alias("rule"), (value if value is not None else F.lit(None)).cast("string").alias("value")),
        )
        for broken, rule, value in checks
    ]
    listed = F.filter(F.array(*entries), lambda c: c.isNotNull())
    return F.when(any_broken, listed).otherwise(F.array().cast(_RULES_TYPE))


def checked_records(feed_lines: DataFrame, feed_files: DataFrame) -> DataFrame:
    """Feed records with their file's header_width, received_at and broken `rules`."""
    files = file_widths(feed_files).select("feed_file", "header_width", "received_at")
    joined = feed_lines.join(files, "feed_file", "left")
    return joined.withColumn("rules", rule_checks())


def feed_violations(feed_lines: DataFrame, feed_files: DataFrame) -> DataFrame:
    """One row per record and broken rule."""
    checked = checked_records(feed_lines, feed_files)
    return checked.select(
        "feed_file", "record_no", "order_id", F.explode("rules").alias("broken")
    ).select("feed_file", "record_no", "order_id", F.col("broken.rule").alias("rule"), F.col("broken.value").alias("value"))


def typed_columns() -> list[Column]:
    """The feed fields converted to the stored types; text copied unchanged."""
    typed = {
        "sale_date": date_from_text("sale_date"),
        "quantity": int_from_text("quantity"),
        "unit_price": money_from_text(strip_currency("unit_price")),
        "discount": discount_from_text("discount"),
        "shipping_cost": money_from_text(strip_currency("shipping_cost")),
    }
    return [typed.get(name, F.col(name)).alias(name) for name in FEED_FIELDS]


def valid_records(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("header_width").isNotNull() & (F.size("rules") == 0))


def typed_records(checked: DataFrame) -> DataFrame:
    """Valid records as typed rows, keeping feed_file, record_no and received_at."""
    return valid_records(checked).select("feed_file", "record_no", *typed_columns(), "received_at")


def typed_feed(feed_lines: DataFrame, feed_files: DataFrame) -> DataFrame:
    """Valid feed records as typed rows; repeats and repeated order ids all stay."""
    return typed_records(checked_records(feed_lines, feed_files)).drop("received_at")
