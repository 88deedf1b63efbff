"""Order-detail CSV lines: header removal, parsing, validation and the revenue jobs.

The input is CSV files read as text, one row per line with its file name and 1-based
line number. Two layouts exist: five fields, and from mid-2022 a sixth ``discount``
field. Every file starts with a header; headers may repeat mid-file, and lines may be
blank, short, non-numeric or repeated.

A line is *valid* when it is neither a header nor blank, has at least five
comma-separated fields (quotes are not special), fields 1, 3 and 5 are integers and
field 4 is a decimal number (spaces around numbers allowed). Everything else that is
not a header or blank is *bad* and quarantined, never fatal.

All revenue is summed exactly as decimal cents and rounded to cents with halves toward
+infinity only after summing, so results do not depend on partitioning or file order.
One product code holds about a tenth of all lines; every aggregation here is a hash
aggregate with a partial phase, so that product never travels as one group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.numeric import parse_decimal, round_cents, round_cents_decimal
from quarry.functions.text import is_blank
from quarry.operators.aggregates import collect_by_key, sum_by_key, sum_collected
from quarry.operators.filters import drop_header_lines
from quarry.operators.rows import sample_exact, sort_by_value
from quarry.operators.user_functions import aggregate_by_key, reduce_by_function
from quarry.operators.joins import small_side
from quarry.operators.parsing import delimited_fields
from quarry.session import cut_lineage, scratch_path
from quarry.sources.files import read_table

# Header line of the five-field layout and of the later six-field layout with discount.
HEADER = "orderNumber,productCode,quantityOrdered,priceEach,orderLineNumber"
HEADER_WITH_DISCOUNT = "orderNumber,productCode,quantityOrdered,priceEach,orderLineNumber,discount"
HEADERS = (HEADER, HEADER_WITH_DISCOUNT)

MONEY = "decimal(18,2)"
# Prices as multiplied: fractions of a cent count, and sums are rounded once. It holds every price
# that fits MONEY, and its product with any quantity fits a decimal, so no amount can overflow.
EXACT_PRICE = "decimal(22,6)"
# Discounts are fractions such as 0.15; kept exact for the net amount.
DISCOUNT_DECIMAL = "decimal(12,6)"

KIND_HEADER, KIND_BLANK, KIND_VALID, KIND_BAD = "header", "blank", "valid", "bad"


def load_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw order-detail lines table."""
    return read_table(spark, data_dir, "order_detail_lines")


# A valid line as a whole: integer, product code (no comma), integer, decimal number,
# integer, then optionally a comma and any further fields; spaces allowed around numbers.
VALID_LINE_PATTERN = (r"\A *[+-]?[0-9]+ *,[^,]*, *[+-]?[0-9]+ *, *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *,"
                      r" *[+-]?[0-9]+ *(,(?s:.*))?\z")


# Positions and types of the order-line fields (0-based).
ORDER_LINE_FIELDS = {
    "order_number": (0, "bigint"),
    "product_code": (1, "string"),
    "quantity": (2, "int"),
    "price_each": (3, MONEY),
    "order_line_number": (4, "int"),
    "discount_text": (5, "string"),
}


def _parsed_fields() -> dict:
    """Field expressions over one split of the line; the casts also reject numbers that
    overflow their type. Only meaningful where the line matches the valid-line pattern."""
    return delimited_fields("value", ORDER_LINE_FIELDS, ",")


def line_amount(quantity: str = "quantity", price: str = "price_exact"):
    """quantity × price to a millionth, without overflow for an integer quantity and an
    ``EXACT_PRICE``."""
    return F.col(quantity) * F.col(price)


def money(amount) -> Column:
    """An exact amount in cents, halves toward +infinity; NULL if it has over 16 digits before the
    point."""
    return round_cents_decimal(amount).try_cast(MONEY)


def _is_valid(parsed: dict):
    return (F.col("value").rlike(VALID_LINE_PATTERN) & parsed["order_number"].isNotNull()
            & parsed["quantity"].isNotNull() & parsed["price_each"].isNotNull()
            & parsed["order_line_number"].isNotNull())


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every input line with its ``kind`` (header, blank, valid, bad) and parsed fields.

    Adds ``order_number`` bigint, ``product_code`` string, ``quantity`` int,
    ``price_each`` decimal(18,2), ``order_line_number`` int and ``discount_text`` (the
    raw sixth field, if any); they are meaningful on valid lines only. Kind and fields
    come from one projection over a single split, a narrow step with no shuffle.
    """
    parsed = _parsed_fields()
    kind = (F.when(F.col("value").isin(list(HEADERS)), F.lit(KIND_HEADER))
            .when(F.col("value").isNull() | is_blank("value"), F.lit(KIND_BLANK))
            .when(_is_valid(parsed), F.lit(KIND_VALID))
            .otherwise(F.lit(KIND_BAD)))
    return lines.select("*", kind.alias("kind"), *[e.alias(n) for n, e in parsed.items()])


def valid_lines(lines: DataFrame) -> DataFrame:
    """Valid lines only, with parsed fields, ``price_each`` in cents, and ``amount``, the quantity
    times the price as written.

    Validity is one regular expression over the whole line plus the casts, evaluated in
    the scan's filter; headers and blank lines never match it. Each surviving line is
    split once for its fields.
    """
    parsed = _parsed_fields()
    exact = delimited_fields("value", {"price_exact": (3, EXACT_PRICE)}, ",")
    kept = lines.filter(_is_valid(parsed))
    return (kept.select("*", F.lit(KIND_VALID).alias("kind"),
                        *[e.alias(n) for n, e in (parsed | exact).items()])
            .withColumn("amount", line_amount()).drop("price_exact"))


def strict_lines(lines: DataFrame) -> DataFrame:
    """Lines other than headers and blanks parsed strictly: a short line or a field that
    does not convert fails the job instead of being quarantined (for feeds that must be
    clean). Adds the parsed fields and ``amount``."""
    kept = drop_header_lines(lines, HEADERS).filter(~is_blank("value"))
    fields = {k: v for k, v in ORDER_LINE_FIELDS.items() if k != "discount_text"}
    parsed = delimited_fields("value", fields | {"price_exact": (3, EXACT_PRICE)}, ",", strict=True)
    out = kept.select("*", *[e.alias(n) for n, e in parsed.items()])
    return out.withColumn("amount", line_amount()).drop("price_exact")


def file_layouts(lines: DataFrame) -> DataFrame:
    """Per file, whether its first line is the header with a discount field.

    Two fixed-width minima per file (the first line number, and the first line number
    holding the discount header) make this a hash aggregate with a partial phase: each
    task reduces its lines to one row per file, and no string is carried or sorted.
    """
    first = lines.groupBy("file_name").agg(
        F.min("line_number").alias("_first"),
        F.min(F.when(F.col("value") == HEADER_WITH_DISCOUNT, F.col("line_number"))).alias("_first_h6"))
    return first.select("file_name",
                        F.coalesce(F.col("_first_h6") == F.col("_first"), F.lit(False)).alias("_has_discount"))


def with_discount(valid: DataFrame, lines: DataFrame) -> DataFrame:
    """Add ``discount`` (double) and ``discount_exact`` (decimal) from the file's layout.

    With the discount layout the sixth field is the discount; an empty or non-numeric
    field, or any field in a five-field file, gives NULL.
    """
    # One row per file: materialised once in the shared checkpoint folder, then broadcast
    # after a count proves it small, so the lines are never shuffled by file name (a
    # single file may hold a large share of all lines).
    layouts = small_side(cut_lineage(file_layouts(lines)))
    joined = valid.join(layouts, "file_name", "left")
    exact = F.when(F.col("_has_discount"), parse_decimal(F.col("discount_text"), DISCOUNT_DECIMAL))
    return (joined.withColumn("discount_exact", exact)
            .withColumn("discount", F.col("discount_exact").cast("double"))
            .drop("_has_discount"))


PARSED_COLUMNS = ["file_name", "line_number", "order_number", "product_code", "quantity",
                  "price_each", "order_line_number", "discount"]


def parsed_lines(lines: DataFrame) -> DataFrame:
    """The typed order-line table over both layouts (valid lines only)."""
    return with_discount(valid_lines(lines), lines).select(*PARSED_COLUMNS)


def quarantined_lines(lines: DataFrame) -> DataFrame:
    """Bad lines with their file, line number and raw text (headers and blanks excluded)."""
    return (classify_lines(lines).filter(F.col("kind") == KIND_BAD)
            .select("file_name", "line_number", "value"))


def net_amount(amount: str = "amount", discount: str = "discount_exact"):
    """quantity × price × (1 − discount) to a millionth, with a NULL discount counting as 0."""
    return F.col(amount) * (F.lit(1) - F.coalesce(F.col(discount), F.lit(0).cast(DISCOUNT_DECIMAL)))


# --------------------------------------------------------------------------- jobs


def order_lines_without_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines with every header line removed by value, blank and bad lines kept."""
    return drop_header_lines(load_lines(spark, data_dir), HEADERS).select(
        "file_name", "line_number", "value")


def revenue_by_product(lines: DataFrame) -> DataFrame:
    """(product, revenue): exact sum of quantity × price per product code, rounded to cents."""
    amounts = valid_lines(lines).select(F.col("product_code").alias("product"), "amount")
    return sum_by_key(amounts, "product", "amount", "_exact").select(
        "product", round_cents("_exact").alias("revenue"))


def product_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per product from raw order-detail lines."""
    return revenue_by_product(load_lines(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest revenue, ties by product code; ranked 1..k."""
    return sort_by_value(revenue_by_product(load_lines(spark, data_dir)), "revenue", "product",
                         k=k, rank="rank")


def parsed_order_lines(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Load both layouts into one typed table of valid lines plus a quarantine of bad lines,
    written under ``target`` (a new folder in the shared checkpoint folder by default);
    returns the typed table as written."""
    path = target or scratch_path(spark, "order_lines")
    written = write_parsed_order_lines(spark, load_lines(spark, data_dir), path)
    return spark.read.parquet(written["order_lines"]).select(*PARSED_COLUMNS)


def write_parsed_order_lines(spark: SparkSession, lines: DataFrame, target: str) -> dict[str, str]:
    """Write valid lines (typed) and bad lines (raw text) in one pass over the input.

    Every line is classified once and written partitioned by its kind, so the typed
    table is ``kind=valid`` and the quarantine ``kind=bad`` under ``target``; header and
    blank lines are not written. Returns the two folder paths.
    """
    classified = classify_lines(lines).filter(F.col("kind").isin(KIND_VALID, KIND_BAD))
    typed = with_discount(classified, lines)
    (typed.select(*PARSED_COLUMNS, "value", "kind")
     .write.mode("errorifexists").partitionBy("kind").parquet(target))
    return {"order_lines": f"{target}/kind={KIND_VALID}", "quarantine": f"{target}/kind={KIND_BAD}"}


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Bad lines as written by :func:`write_parsed_order_lines`: file, line and raw text."""
    return spark.read.parquet(path).select("file_name", "line_number", "value")


def order_line_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per valid line: file, line number, product and amount in cents."""
    return valid_lines(load_lines(spark, data_dir)).select(
        "file_name", "line_number", F.col("product_code").alias("product"),
        money(F.col("amount")).alias("amount"))


def product_amount_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product, every line amount in an ascending list and their rounded sum."""
    amounts = valid_lines(load_lines(spark, data_dir)).select(
        F.col("product_code").alias("product"), "amount")
    lists = collect_by_key(amounts, "product", "amount", "amounts_exact", total="total_exact")
    return lists.select("product", F.transform("amounts_exact", lambda a: a.cast("double")).alias("amounts"),
                        round_cents(F.col("total_exact")).alias("total"))


def product_amount_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product, the fold of its line amounts into count, sum, minimum and maximum."""
    amounts = valid_lines(load_lines(spark, data_dir))
    return amounts.groupBy(F.col("product_code").alias("product")).agg(
        F.count(F.lit(1)).alias("line_count"),
        round_cents(F.sum("amount")).alias("total"),
        F.min("amount").cast("double").alias("min_amount"),
        F.max("amount").cast("double").alias("max_amount"),
    )


def discounted_product_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product, gross and net-of-discount revenue and the number of discounted lines."""
    lines = load_lines(spark, data_dir)
    valid = with_discount(valid_lines(lines), lines)
    return valid.groupBy(F.col("product_code").alias("product")).agg(
        round_cents(F.sum("amount")).alias("gross"),
        round_cents(F.sum(net_amount())).alias("net"),
        F.count(F.when(F.col("discount_exact") > 0, True)).alias("discounted_lines"),
    )


def order_line_sample(spark: SparkSession, data_dir: str, n: int = 1000, seed: int = 17) -> DataFrame:
    """``n`` valid lines drawn uniformly without replacement, repeatable for ``seed``."""
    valid = valid_lines(load_lines(spark, data_dir))
    picked = sample_exact(valid, n, ["file_name", "line_number"], seed)
    return picked.select("file_name", "line_number", "product_code", "quantity", "price_each")


def largest_line_amount(spark: SparkSession, data_dir: str, fn=max) -> DataFrame:
    """The caller's binary function (default ``max``) reduced over all valid line amounts,
    with the number of valid lines."""
    amounts = valid_lines(load_lines(spark, data_dir)).select("amount")
    reduced = reduce_by_function(amounts, "amount", fn, alias="max_amount")
    lines = amounts.agg(F.count(F.lit(1))).scalar()
    return reduced.select(money(F.col("max_amount")).alias("max_amount"), lines.alias("lines"))


def duplicate_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid lines whose raw text occurs more than once within the same file."""
    valid = valid_lines(load_lines(spark, data_dir))
    return (valid.groupBy("file_name", "value")
            .agg(F.count(F.lit(1)).alias("copies"), F.min("line_number").alias("first_line"))
            .filter(F.col("copies") >= 2))


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order number of valid lines: line count, total quantity, gross and net value."""
    lines = load_lines(spark, data_dir)
    valid = with_discount(valid_lines(lines), lines)
    return valid.groupBy("order_number").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("quantity").cast("bigint")).alias("quantity"),
        money(F.sum("amount")).alias("gross"),
        money(F.sum(net_amount())).alias("net"),
    )


def heavy_hitter_products(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Products on more than ``share`` of all valid lines, with their line counts.

    Counting per product is one partial hash aggregate (a single pass over the lines
    that shuffles one row per product per task), so the counts are exact, well inside
    the allowed error; the threshold needs the total, taken from the same counts.
    """
    counts = valid_lines(load_lines(spark, data_dir)).groupBy(
        F.col("product_code").alias("product")).agg(F.count(F.lit(1)).alias("lines"))
    total = counts.agg(F.sum("lines")).scalar()
    return (counts.filter(F.col("lines") > total * share)
            .select("product", "lines", (F.col("lines") / total).alias("share")))


def _add_amounts(acc: tuple, amount) -> tuple:
    """Fold step of the keyed route: add one line amount to the running total."""
    return (acc[0] + amount,)


def _merge_totals(a: tuple, b: tuple) -> tuple:
    """Fold merge of the keyed route: add two partial totals."""
    return (a[0] + b[0],)


def revenue_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per product by the three routes side by side, and whether they agree.

    The sum route is a hash aggregate; the grouping route collects each product's
    amounts and sums the list; the keyed route folds amounts with a Python step and merge
    function (``aggregate_by_key``). All three use exact decimals and round once, so
    ``agree`` must be true for every product. Lines are read once, and equal amounts of a
    product are added up first, so that the list of the most sold product stays short.
    """
    exact = "decimal(38,6)"
    amounts = cut_lineage(
        valid_lines(load_lines(spark, data_dir))
        .groupBy(F.col("product_code").alias("product"), F.col("amount").alias("_each"))
        .agg(F.sum("amount").cast(exact).alias("amount")).drop("_each"))
    by_sum = sum_by_key(amounts, "product", "amount", "_sum").select(
        "product", round_cents("_sum").alias("by_sum"))
    lists = collect_by_key(amounts, "product", "amount", "_amounts")
    by_lists = lists.select("product", round_cents(sum_collected("_amounts", exact)).alias("by_lists"))
    folded = aggregate_by_key(amounts, "product", "amount", (0,), _add_amounts, _merge_totals,
                              f"_total {exact}")
    by_fold = folded.select("product", round_cents(F.col("_total")).alias("by_fold"))
    joined = by_sum.join(by_lists, "product").join(by_fold, "product")
    return joined.withColumn("agree", (F.col("by_sum") == F.col("by_lists")) & (F.col("by_sum") == F.col("by_fold")))


def reject_reason():
    """Why a non-header, non-blank line is not valid (NULL for valid lines)."""
    fields = F.split(F.col("value"), ",", -1)
    integer, number = r"\A *[+-]?[0-9]+ *\z", r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *\z"
    return (F.when(F.size(fields) < 5, F.lit("too_few_fields"))
            .when(~F.get(fields, 0).rlike(integer) | F.get(fields, 0).try_cast("bigint").isNull(),
                  F.lit("bad_order_number"))
            .when(~F.get(fields, 2).rlike(integer) | F.get(fields, 2).try_cast("int").isNull(),
                  F.lit("bad_quantity"))
            .when(~F.get(fields, 3).rlike(number) | F.get(fields, 3).try_cast(MONEY).isNull(),
                  F.lit("bad_price"))
            .when(~F.get(fields, 4).rlike(integer) | F.get(fields, 4).try_cast("int").isNull(),
                  F.lit("bad_line_number")))


def order_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined order lines per file and first failing field, with the first such line."""
    bad = classify_lines(load_lines(spark, data_dir)).filter(F.col("kind") == KIND_BAD)
    return bad.groupBy("file_name", reject_reason().alias("reason")).agg(
        F.count(F.lit(1)).alias("lines"), F.min("line_number").alias("first_line"))
