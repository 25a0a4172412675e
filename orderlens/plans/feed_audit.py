"""Audits of delivered feeds: validity per file, duplicates, supersession, profiles.

Feed order is feed_file (byte-wise) then record_no. Per-key results
(order ids, products, files) are hash aggregations with partial
aggregation, so a hot product or a large file is combined on the map side
before its rows are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.columns import utc_date
from orderlens.operators.validation import (
    checked_records,
    feed_violations,
    file_widths,
    typed_feed,
    typed_records,
)
from orderlens.schema import FEED_FIELDS, MIN_FEED_WIDTH
from orderlens.session import written
from orderlens.sources.tables import open_tables


def record_content() -> F.Column:
    """A record's content for equality tests: the 15 fields, extra fields and field count."""
    return F.struct(*[F.col(c) for c in FEED_FIELDS], F.col("extra_fields"), F.col("field_count"))


def feed_position() -> F.Column:
    return F.struct(F.col("feed_file"), F.col("record_no"))


def latest_record_per_order(feed_lines: DataFrame) -> DataFrame:
    """The last record per order id in feed order, and how many records carry the id."""
    grouped = feed_lines.groupBy("order_id").agg(
        F.max(feed_position()).alias("last"), F.count(F.lit(1)).alias("records")
    )
    return grouped.select("order_id", "last.feed_file", "last.record_no", "records")


def feed_record_counts(feed_lines: DataFrame, feed_files: DataFrame) -> DataFrame:
    """Records per feed file (0 when it has none) and a total row with a null feed_file."""
    per_file = feed_lines.groupBy("feed_file").agg(F.count(F.lit(1)).alias("records"))
    files = feed_files.select("feed_file").join(per_file, "feed_file", "left").select(
        "feed_file", F.coalesce("records", F.lit(0)).cast("bigint").alias("records")
    )
    total = feed_lines.agg(F.count(F.lit(1)).cast("bigint").alias("records")).select(
        F.lit(None).cast("string").alias("feed_file"), "records"
    )
    return files.unionByName(total)


def file_outcomes(feed_lines: DataFrame, feed_files: DataFrame) -> DataFrame:
    """Per feed file: width, records, invalid records, and whether a load accepts it."""
    return outcomes_of_checked(checked_records(feed_lines, feed_files), feed_files)


def outcomes_of_checked(checked: DataFrame, feed_files: DataFrame) -> DataFrame:
    """file_outcomes from records already checked by `checked_records`."""
    per_file = checked.groupBy("feed_file").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.size("rules") > 0).alias("invalid_records"),
    )
    files = file_widths(feed_files).join(per_file, "feed_file", "left")
    records = F.coalesce("records", F.lit(0)).cast("bigint")
    invalid = F.coalesce("invalid_records", F.lit(0)).cast("bigint")
    reason = (
        F.when(F.col("header").isNull(), F.lit("no header"))
        .when(F.col("header_width") < MIN_FEED_WIDTH, F.lit("narrow header"))
        .when(invalid > 0, F.lit("invalid records"))
    )
    return files.select(
        "feed_file",
        "received_at",
        F.col("header_width").cast("int").alias("header_width"),
        records.alias("records"),
        invalid.alias("invalid_records"),
        F.when(reason.isNull(), F.lit("accepted")).otherwise(F.lit("rejected")).alias("outcome"),
        reason.alias("reason"),
    )


def feed_file_audit(feed_lines: DataFrame, feed_files: DataFrame) -> DataFrame:
    return file_outcomes(feed_lines, feed_files)


def quarantine_rejected_files(feed_lines: DataFrame, feed_files: DataFrame, outcomes: DataFrame | None = None) -> DataFrame:
    """Every record of a rejected file, with the file's reason and its own broken rules.

    outcomes: the result of file_outcomes, where it is known already.
    """
    if outcomes is None:
        outcomes = file_outcomes(feed_lines, feed_files)
    rejected = outcomes.where(F.col("outcome") == "rejected").select("feed_file", "reason")
    checked = checked_records(feed_lines, feed_files)
    records = checked.join(rejected, "feed_file", "inner")
    rules = F.array_sort(F.array_distinct(F.transform("rules", lambda r: r["rule"])))
    return records.select("feed_file", "record_no", "order_id", "reason", rules.alias("rules"))


def duplicate_order_ids(feed_lines: DataFrame) -> DataFrame:
    """Order ids on two or more records: how many records, distinct versions and files.

    Versions are told apart by the SHA-256 of their content, so that counting
    them takes as little memory for long texts as for short ones. In JSON, null
    fields are left out and empty ones are not.
    """
    digest = F.unhex(F.sha2(F.to_json(record_content(), {"ignoreNullFields": "true"}), 256))
    grouped = feed_lines.select("order_id", "feed_file", digest.alias("digest")).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("digest").alias("versions"),
        F.count_distinct("feed_file").alias("files"),
    )
    return grouped.where(F.col("records") >= 2)


def superseded_feed_records(feed_lines: DataFrame) -> DataFrame:
    """Records a later record with the same order id overrides, paired with the next one.

    The next record is looked for within the file first. The last record of
    an order id in a file is followed by the id's first record in the next
    file that has it; these are found on a table with one row per id and file.
    So no task sorts more than one file's records of an id.
    """
    follower = F.struct("feed_file", "record_no", record_content().alias("content"))
    in_file = Window.partitionBy("order_id", "feed_file").orderBy("record_no")
    records = feed_lines.select(
        "order_id", "feed_file", "record_no", record_content().alias("content"), F.lead(follower).over(in_file).alias("_next")
    )
    firsts = feed_lines.groupBy("order_id", "feed_file").agg(F.min_by(follower, "record_no").alias("_first"))
    files = Window.partitionBy("order_id").orderBy("feed_file")
    next_files = firsts.select("order_id", "feed_file", F.lead("_first").over(files).alias("_next_file"))
    paired = records.join(next_files, ["order_id", "feed_file"]).withColumn("_next", F.coalesce("_next", "_next_file"))
    return paired.where(F.col("_next").isNotNull()).select(
        "feed_file",
        "record_no",
        "order_id",
        F.col("_next.feed_file").alias("next_file"),
        F.col("_next.record_no").alias("next_record_no"),
        F.col("content").eqNullSafe(F.col("_next.content")).alias("identical"),
    )


def duplicate_feed_files(feed_lines: DataFrame, feed_files: DataFrame | None = None) -> DataFrame:
    """Files that repeat an earlier file record for record.

    Each file gets a fingerprint (record count and two independent 64-bit
    content hash sums, order-independent). Files with equal fingerprints
    are candidates; each candidate is then checked record by record against
    the smallest file of its fingerprint with an equi-join on
    (file, record_no), so no pairs of files are ever enumerated.
    """
    # Hashes pass over nulls, so where they are is hashed too.
    nulls = F.array(*[F.col(c).isNull() for c in FEED_FIELDS])
    hashed = feed_lines.select(
        "feed_file",
        "record_no",
        record_content().alias("content"),
        F.xxhash64("record_no", record_content(), nulls).cast("decimal(20,0)").alias("h1"),
        F.xxhash64(F.lit("second"), "record_no", record_content(), nulls).cast("decimal(20,0)").alias("h2"),
    )
    prints = hashed.groupBy("feed_file").agg(
        F.count(F.lit(1)).alias("records"), F.sum("h1").alias("s1"), F.sum("h2").alias("s2")
    )
    first = Window.partitionBy("records", "s1", "s2")
    candidates = prints.withColumn("copy_of", F.min("feed_file").over(first)).where(
        F.col("feed_file") != F.col("copy_of")
    )
    mine = hashed.join(candidates.select("feed_file", "copy_of", "records"), "feed_file", "inner")
    theirs = hashed.select(
        F.col("feed_file").alias("copy_of"), "record_no", F.col("content").alias("their_content")
    ).join(candidates.select("copy_of"), "copy_of", "left_semi")
    matched = mine.join(theirs, ["copy_of", "record_no"], "inner").where(
        F.col("content").eqNullSafe(F.col("their_content"))
    )
    verified = matched.groupBy("feed_file", "copy_of", "records").agg(F.count(F.lit(1)).alias("same"))
    return verified.where(F.col("same") == F.col("records")).select("feed_file", "copy_of", "records")


def feed_column_profile(feed_lines: DataFrame) -> DataFrame:
    """Missing, empty and distinct values and the longest value of each feed column."""
    long = feed_lines.select(*FEED_FIELDS).unpivot([], list(FEED_FIELDS), "column_name", "value")
    profile = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("value").isNull()).alias("missing"),
        F.count_if(F.col("value") == "").alias("empty"),
        F.count_distinct("value").alias("distinct_values"),
        F.max(F.length("value")).cast("int").alias("max_chars"),
        F.max(F.octet_length("value")).cast("int").alias("max_bytes"),
    )
    # An empty feed has its columns too.
    columns = feed_lines.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, FEED_FIELDS))).alias("column_name"))
    return columns.join(profile, "column_name", "left").fillna(0, ["records", "missing", "empty", "distinct_values"])


def late_feed_records(feed_lines: DataFrame, feed_files: DataFrame, days: int = 30) -> DataFrame:
    """Valid records whose sale date is more than `days` days before their file arrived."""
    typed = typed_records(checked_records(feed_lines, feed_files))
    dated = typed.select(
        "feed_file", "record_no", "order_id", "sale_date", utc_date("received_at").alias("received_date")
    ).withColumn("days_late", F.datediff("received_date", "sale_date").cast("int"))
    return dated.where(F.col("days_late") > F.lit(days))


def product_variants_in_feed(feed_lines: DataFrame) -> DataFrame:
    """Products whose records disagree on (name, category), with the last record's pair."""
    pair = F.struct(F.col("product_name"), F.col("category"))
    grouped = (
        feed_lines.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.count_distinct(pair).alias("variants"),
            F.count(F.lit(1)).alias("records"),
            F.max_by(pair, feed_position()).alias("last"),
        )
    )
    return grouped.where(F.col("variants") >= 2).select(
        "product_id",
        "variants",
        "records",
        F.col("last.product_name").alias("last_name"),
        F.col("last.category").alias("last_category"),
    )


# DuckDB versions of the checks, used to test the Spark jobs.
def checked_sql(file_filter: str = "TRUE", join: str = "LEFT JOIN") -> str:
    """DuckDB CTEs files, recs and rules over the feed files matching `file_filter`."""
    return (
        "WITH files AS (\n"
        "  SELECT feed_file, received_at, header,\n"
        "         CASE WHEN header IS NOT NULL THEN len(string_split(header, ',')) END AS header_width\n"
        f"  FROM feed_files WHERE {file_filter}),\n"
        f"recs AS (SELECT l.*, f.header_width, f.received_at FROM feed_lines l {join} files f USING (feed_file)),\n"
        + _RULES_SQL
    )


_RULES_SQL = r"""rules AS (
  SELECT feed_file, record_no, order_id, 'header' AS rule, NULL::VARCHAR AS value FROM recs
    WHERE header_width IS NOT NULL AND header_width < 15
  UNION ALL SELECT feed_file, record_no, order_id, 'width', NULL FROM recs
    WHERE header_width IS NOT NULL AND field_count <> header_width
  UNION ALL SELECT feed_file, record_no, order_id, 'order_id', order_id FROM recs WHERE length(order_id) > 50
  UNION ALL SELECT feed_file, record_no, order_id, 'product_id', product_id FROM recs WHERE length(product_id) > 50
  UNION ALL SELECT feed_file, record_no, order_id, 'customer_id', customer_id FROM recs WHERE length(customer_id) > 50
  UNION ALL SELECT feed_file, record_no, order_id, 'product_name', product_name FROM recs WHERE length(product_name) > 100
  UNION ALL SELECT feed_file, record_no, order_id, 'category', category FROM recs WHERE length(category) > 50
  UNION ALL SELECT feed_file, record_no, order_id, 'region', region FROM recs WHERE length(region) > 50
  UNION ALL SELECT feed_file, record_no, order_id, 'sale_date', sale_date FROM recs
    WHERE sale_date IS NULL OR NOT regexp_full_match(sale_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
       OR try_strptime(sale_date, '%Y-%m-%d') IS NULL
  UNION ALL SELECT feed_file, record_no, order_id, 'quantity', quantity FROM recs
    WHERE quantity IS NULL OR NOT regexp_full_match(quantity, '[+-]?[0-9]+') OR TRY_CAST(quantity AS INTEGER) IS NULL
  UNION ALL SELECT feed_file, record_no, order_id, 'unit_price', unit_price FROM recs
    WHERE unit_price IS NULL OR NOT regexp_full_match(regexp_replace(unit_price, '^\$', ''), '[+-]?[0-9]+(\.[0-9]+)?')
       OR TRY_CAST(regexp_replace(unit_price, '^\$', '') AS DECIMAL(10,2)) IS NULL
  UNION ALL SELECT feed_file, record_no, order_id, 'discount', discount FROM recs
    WHERE discount IS NULL OR NOT regexp_full_match(discount, '[+-]?[0-9]+(\.[0-9]+)?')
       OR TRY_CAST(discount AS DECIMAL(4,2)) IS NULL
  UNION ALL SELECT feed_file, record_no, order_id, 'shipping_cost', shipping_cost FROM recs
    WHERE shipping_cost IS NULL OR NOT regexp_full_match(regexp_replace(shipping_cost, '^\$', ''), '[+-]?[0-9]+(\.[0-9]+)?')
       OR TRY_CAST(regexp_replace(shipping_cost, '^\$', '') AS DECIMAL(10,2)) IS NULL
  UNION ALL SELECT feed_file, record_no, order_id, 'payment_method', payment_method FROM recs WHERE length(payment_method) > 50
  UNION ALL SELECT feed_file, record_no, order_id, 'customer_name', customer_name FROM recs WHERE length(customer_name) > 100
  UNION ALL SELECT feed_file, record_no, order_id, 'customer_email', customer_email FROM recs WHERE length(customer_email) > 100
  UNION ALL SELECT feed_file, record_no, order_id, 'customer_address', customer_address FROM recs
    WHERE octet_length(encode(customer_address)) > 65535)
"""

_CHECKED_SQL = checked_sql()

FEED_VIOLATIONS_SQL = _CHECKED_SQL + "SELECT feed_file, record_no, order_id, rule, value FROM rules"

TYPED_FEED_SQL = (
    _CHECKED_SQL
    + r"""
SELECT r.feed_file, r.record_no, r.order_id, r.product_id, r.customer_id, r.product_name, r.category, r.region,
       CAST(r.sale_date AS DATE) AS sale_date, CAST(r.quantity AS INTEGER) AS quantity,
       CAST(regexp_replace(r.unit_price, '^\$', '') AS DECIMAL(10,2)) AS unit_price,
       CAST(r.discount AS DECIMAL(4,2)) AS discount,
       CAST(regexp_replace(r.shipping_cost, '^\$', '') AS DECIMAL(10,2)) AS shipping_cost,
       r.payment_method, r.customer_name, r.customer_email, r.customer_address
FROM recs r
WHERE r.header_width IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM rules v WHERE v.feed_file = r.feed_file AND v.record_no = r.record_no)
"""
)

_AUDIT_CTE_SQL = (
    _CHECKED_SQL
    + """,
per_file AS (
  SELECT r.feed_file, COUNT(*) AS records,
         COUNT(*) FILTER (WHERE EXISTS (SELECT 1 FROM rules v WHERE v.feed_file = r.feed_file
                                        AND v.record_no = r.record_no)) AS invalid_records
  FROM recs r GROUP BY r.feed_file),
audit AS (
  SELECT f.feed_file, f.received_at, CAST(f.header_width AS INTEGER) AS header_width,
         CAST(COALESCE(p.records, 0) AS BIGINT) AS records,
         CAST(COALESCE(p.invalid_records, 0) AS BIGINT) AS invalid_records,
         CASE WHEN f.header IS NULL THEN 'no header' WHEN f.header_width < 15 THEN 'narrow header'
              WHEN COALESCE(p.invalid_records, 0) > 0 THEN 'invalid records' END AS reason
  FROM files f LEFT JOIN per_file p USING (feed_file))
"""
)

_AUDIT_SELECT = """
SELECT feed_file, received_at, header_width, records, invalid_records,
       CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS outcome, reason FROM audit
"""

FEED_FILE_AUDIT_SQL = _AUDIT_CTE_SQL + _AUDIT_SELECT

QUARANTINE_REJECTED_FILES_SQL = (
    _AUDIT_CTE_SQL
    + """
SELECT r.feed_file, r.record_no, r.order_id, a.reason,
       COALESCE((SELECT list_sort(list(DISTINCT v.rule)) FROM rules v
                 WHERE v.feed_file = r.feed_file AND v.record_no = r.record_no), []) AS rules
FROM recs r JOIN audit a USING (feed_file) WHERE a.reason IS NOT NULL
"""
)

LATEST_RECORD_PER_ORDER_SQL = """
SELECT order_id, arg_max(feed_file, {'f': feed_file, 'r': record_no}) AS feed_file,
       arg_max(record_no, {'f': feed_file, 'r': record_no}) AS record_no, CAST(COUNT(*) AS BIGINT) AS records
FROM feed_lines GROUP BY order_id
"""

FEED_RECORD_COUNTS_SQL = """
SELECT f.feed_file, CAST(COUNT(l.feed_file) AS BIGINT) AS records
FROM feed_files f LEFT JOIN feed_lines l USING (feed_file) GROUP BY f.feed_file
UNION ALL SELECT NULL, CAST(COUNT(*) AS BIGINT) FROM feed_lines
"""

_CONTENT = (
    "(order_id, product_id, customer_id, product_name, category, region, sale_date, quantity, unit_price, "
    "discount, shipping_cost, payment_method, customer_name, customer_email, customer_address, extra_fields, "
    "field_count)"
)

DUPLICATE_ORDER_IDS_SQL = f"""
SELECT order_id, CAST(COUNT(*) AS BIGINT) AS records, CAST(COUNT(DISTINCT {_CONTENT}) AS BIGINT) AS versions,
       CAST(COUNT(DISTINCT feed_file) AS BIGINT) AS files
FROM feed_lines GROUP BY order_id HAVING COUNT(*) >= 2
"""

SUPERSEDED_FEED_RECORDS_SQL = f"""
WITH n AS (
  SELECT feed_file, record_no, order_id, {_CONTENT} AS content,
         lead(feed_file) OVER w AS next_file, lead(record_no) OVER w AS next_record_no,
         lead({_CONTENT}) OVER w AS next_content
  FROM feed_lines WINDOW w AS (PARTITION BY order_id ORDER BY feed_file, record_no))
SELECT feed_file, record_no, order_id, next_file, next_record_no,
       content IS NOT DISTINCT FROM next_content AS identical
FROM n WHERE next_file IS NOT NULL
"""

DUPLICATE_FEED_FILES_SQL = f"""
WITH recs AS (SELECT feed_file, record_no, {_CONTENT} AS content FROM feed_lines),
counts AS (SELECT feed_file, COUNT(*) AS records FROM recs GROUP BY feed_file),
pairs AS (
  SELECT b.feed_file AS b, a.feed_file AS a, b.records
  FROM counts b JOIN counts a ON a.feed_file < b.feed_file AND a.records = b.records AND b.records > 0),
same AS (
  SELECT p.b, p.a, p.records, COUNT(*) AS n
  FROM pairs p JOIN recs rb ON rb.feed_file = p.b JOIN recs ra ON ra.feed_file = p.a AND ra.record_no = rb.record_no
  WHERE ra.content IS NOT DISTINCT FROM rb.content GROUP BY p.b, p.a, p.records)
SELECT b AS feed_file, min(a) AS copy_of, CAST(records AS BIGINT) AS records
FROM same WHERE n = records GROUP BY b, records
"""

FEED_COLUMN_PROFILE_SQL = """
WITH long AS (
  SELECT * FROM (SELECT order_id, product_id, customer_id, product_name, category, region, sale_date, quantity,
                        unit_price, discount, shipping_cost, payment_method, customer_name, customer_email,
                        customer_address FROM feed_lines)
  UNPIVOT INCLUDE NULLS (value FOR column_name IN (order_id, product_id, customer_id, product_name, category,
      region, sale_date, quantity, unit_price, discount, shipping_cost, payment_method, customer_name,
      customer_email, customer_address)))
SELECT column_name, CAST(COUNT(*) AS BIGINT) AS records, CAST(COUNT(*) - COUNT(value) AS BIGINT) AS missing,
       CAST(COUNT(*) FILTER (WHERE value = '') AS BIGINT) AS empty,
       CAST(COUNT(DISTINCT value) AS BIGINT) AS distinct_values,
       CAST(MAX(length(value)) AS INTEGER) AS max_chars, CAST(MAX(octet_length(encode(value))) AS INTEGER) AS max_bytes
FROM long GROUP BY column_name
"""

PRODUCT_VARIANTS_IN_FEED_SQL = """
SELECT product_id, CAST(COUNT(DISTINCT (product_name, category)) AS BIGINT) AS variants,
       CAST(COUNT(*) AS BIGINT) AS records,
       arg_max({'n': product_name, 'c': category}, {'f': feed_file, 'r': record_no}).n AS last_name,
       arg_max({'n': product_name, 'c': category}, {'f': feed_file, 'r': record_no}).c AS last_category
FROM feed_lines WHERE product_id IS NOT NULL GROUP BY product_id
HAVING COUNT(DISTINCT (product_name, category)) >= 2
"""

LATE_FEED_RECORDS_SQL = (
    TYPED_FEED_SQL.replace(
        "SELECT r.feed_file, r.record_no, r.order_id, r.product_id,",
        "SELECT r.received_at, r.feed_file, r.record_no, r.order_id, r.product_id,",
    )
)
LATE_FEED_RECORDS_SQL = (
    "WITH typed AS (" + LATE_FEED_RECORDS_SQL + ")\n"
    "SELECT feed_file, record_no, order_id, sale_date, CAST(timezone('UTC', received_at) AS DATE) AS received_date,\n"
    "       CAST(CAST(timezone('UTC', received_at) AS DATE) - sale_date AS INTEGER) AS days_late\n"
    "FROM typed WHERE CAST(timezone('UTC', received_at) AS DATE) - sale_date > {days}"
)


def run_feed_violations(spark, folder: str) -> DataFrame:
    t = open_tables(spark, folder)
    return feed_violations(t.feed_lines, t.feed_files)


def run_typed_feed(spark, folder: str) -> DataFrame:
    t = open_tables(spark, folder)
    return typed_feed(t.feed_lines, t.feed_files)


def run_latest_record_per_order(spark, folder: str) -> DataFrame:
    return latest_record_per_order(open_tables(spark, folder).feed_lines)


def run_feed_record_counts(spark, folder: str) -> DataFrame:
    t = open_tables(spark, folder)
    return feed_record_counts(t.feed_lines, t.feed_files)


def run_feed_file_audit(spark, folder: str) -> DataFrame:
    t = open_tables(spark, folder)
    return feed_file_audit(t.feed_lines, t.feed_files)


def run_quarantine_rejected_files(spark, folder: str) -> DataFrame:
    """Writes the records to a table of their own. The feed stays as it is, so accepted files can still be loaded."""
    t = open_tables(spark, folder)
    return written(quarantine_rejected_files(t.feed_lines, t.feed_files), "quarantine")


def run_duplicate_order_ids(spark, folder: str) -> DataFrame:
    return duplicate_order_ids(open_tables(spark, folder).feed_lines)


def run_superseded_feed_records(spark, folder: str) -> DataFrame:
    return superseded_feed_records(open_tables(spark, folder).feed_lines)


def run_duplicate_feed_files(spark, folder: str) -> DataFrame:
    t = open_tables(spark, folder)
    return duplicate_feed_files(t.feed_lines, t.feed_files)


def run_feed_column_profile(spark, folder: str) -> DataFrame:
    return feed_column_profile(open_tables(spark, folder).feed_lines)


def run_late_feed_records(spark, folder: str) -> DataFrame:
    t = open_tables(spark, folder)
    return late_feed_records(t.feed_lines, t.feed_files)


def run_product_variants_in_feed(spark, folder: str) -> DataFrame:
    return product_variants_in_feed(open_tables(spark, folder).feed_lines)
