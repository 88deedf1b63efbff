"""Customer sheet jobs: the customer filter, CSV round trip, cleaning and rep checks.

The sheet arrives with types inferred from a spreadsheet export: missing values are the
text ``null``, names carry trailing spaces and backslash-escaped apostrophes, and some
rows repeat exactly (rows equal in customer_number are copies).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.numeric import parse_integer
from quarry.operators.filters import filter_prefix
from quarry.operators.joins import small_side
from quarry.operators.user_functions import map_by_function
from quarry.session import scratch_path
from quarry.sources.files import read_table
from quarry.sources.nested_xml import read_xml, trimmed_text, write_xml, xml_text
from quarry.sources.sinks import write_csv

CUSTOMER_COLUMNS = ["customer_number", "customer_name", "contact_last_name", "contact_first_name",
                    "phone", "address_line1", "address_line2", "city", "state", "postal_code",
                    "country", "sales_rep_employee_number", "credit_limit"]


def load_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "customer_records")


def customer_names_by_user_function(spark: SparkSession, data_dir: str,
                                    fn: Callable[[str], str] = str.upper) -> DataFrame:
    """The caller's function applied to every customer name (default: Unicode upper case)."""
    customers = load_customers(spark, data_dir).select("customer_number", "customer_name")
    return map_by_function(customers, "customer_name", fn, "name_upper", "string",
                           keep_input=False)


def customers_first_name_prefix(spark: SparkSession, data_dir: str, prefix: str = "S") -> DataFrame:
    """Customers whose contact first name starts with ``prefix`` (case-sensitive, untrimmed)."""
    customers = load_customers(spark, data_dir)
    return filter_prefix(customers, "contact_first_name", prefix).select(
        "customer_number", "customer_name", "contact_first_name", "contact_last_name", "country")


# ------------------------------------------------------------------ CSV round trip

# The writer puts an empty string as "" and NULL as nothing. Spark's reader returns its
# null marker for both unless quoted empties get their own value: this character, which a
# text sheet never holds, is read for "" and turned back into an empty string.
EMPTY_MARKER = "\u0000"
# Reader options that match what ``write_csv`` produces: quotes are doubled inside quoted
# fields (not backslash-escaped), quoted fields may span lines, and "" is kept apart from NULL.
CSV_READ_OPTIONS = {"escape": '"', "multiLine": "true", "emptyValue": EMPTY_MARKER}


def read_csv_keeping_text(spark: SparkSession, uri: str, options: dict | None = None) -> DataFrame:
    """Read a headed CSV folder with inferred types, keeping as text every column whose
    inferred type would change how its values read (such as codes with leading zeros).

    Inference runs once over the data; a second pass checks, for all inferred non-text
    columns at once, that each value converts and prints back unchanged. Only one row of
    flags reaches the driver.
    """
    opts = dict(options or {})
    inferred = (spark.read.option("header", "true").option("inferSchema", "true")
                .options(**opts).csv(uri).schema)
    text_schema = T.StructType([T.StructField(f.name, T.StringType(), True) for f in inferred])
    raw = spark.read.option("header", "true").options(**opts).schema(text_schema).csv(uri)
    typed = [f for f in inferred if not isinstance(f.dataType, T.StringType)]
    if not typed:
        return raw.select(*[_unmark_empty(f.name, opts) for f in inferred])
    checks = []
    for f in typed:
        back = F.col(f.name).try_cast(f.dataType).cast("string")
        same = F.col(f.name).isNull() | (back == F.col(f.name))
        checks.append(F.min(F.coalesce(same, F.lit(False))).alias(f.name))
    flags = raw.agg(*checks).first().asDict()
    keep = {f.name: f.dataType for f in typed if flags.get(f.name) in (True, None)}
    return raw.select(*[F.col(f.name).cast(keep[f.name]).alias(f.name) if f.name in keep
                        else _unmark_empty(f.name, opts) for f in inferred])


def _unmark_empty(name: str, options: dict):
    """A text column with the reader's empty-value marker turned back into ''."""
    marker = options.get("emptyValue")
    if not marker:
        return F.col(name)
    return F.when(F.col(name) == marker, F.lit("")).otherwise(F.col(name)).alias(name)


def customer_csv_roundtrip(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write the customers as a headed CSV folder and read them back with inferred types.

    Values come back equal to the input: text stays text (``null`` included), and the
    numeric columns are widened to the source's declared types.
    """
    customers = load_customers(spark, data_dir)
    path = target or scratch_path(spark, "customer_csv")
    write_csv(customers, path)
    back = read_csv_keeping_text(spark, path, CSV_READ_OPTIONS)
    declared = {f.name: f.dataType for f in customers.schema}
    return back.select(*[F.col(c).cast(declared[c]).alias(c) for c in customers.columns])


# ------------------------------------------------------------------ cleaning

_EDGE_SPACES = r"^ +| +\z"


def clean_text(c: str):
    """Trim U+0020 from both ends, unescape ``\\'`` and turn the text ``null`` into NULL."""
    cleaned = F.replace(F.regexp_replace(F.col(c), _EDGE_SPACES, ""), F.lit("\\'"), F.lit("'"))
    return F.when(cleaned == "null", F.lit(None).cast("string")).otherwise(cleaned)


def cleaned_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per customer number with text cleaned and the sales rep as a number."""
    customers = load_customers(spark, data_dir).dropDuplicates(["customer_number"])
    text_cols = [f.name for f in customers.schema
                 if isinstance(f.dataType, T.StringType)]
    out = customers.select(*[clean_text(c).alias(c) if c in text_cols else F.col(c)
                             for c in customers.columns])
    rep = parse_integer(F.col("sales_rep_employee_number"), "bigint")
    return out.withColumn("sales_rep_employee_number", rep)


def _with_rep_known(spark: SparkSession, data_dir: str, customers: DataFrame) -> DataFrame:
    staff = small_side(read_table(spark, data_dir, "staff").select(
        F.col("employee_number").alias("_rep"), F.lit(True).alias("_known")))
    joined = customers.join(staff, customers["sales_rep_employee_number"] == staff["_rep"], "left")
    known = F.when(F.col("sales_rep_employee_number").isNull(), F.lit(None).cast("boolean")) \
        .otherwise(F.coalesce(F.col("_known"), F.lit(False)))
    return joined.withColumn("rep_known", known).drop("_rep", "_known")


def cleaned_customer_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deduplicated, normalised customer table with ``rep_known`` (not written)."""
    customers = cleaned_customers(spark, data_dir)
    return _with_rep_known(spark, data_dir, customers).select(*CUSTOMER_COLUMNS, "rep_known")


def clean_customer_records(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write the cleaned customer table as Parquet (under ``target``, or a new folder in the
    shared checkpoint folder) and return it as written."""
    path = target or scratch_path(spark, "clean_customers")
    cleaned_customer_table(spark, data_dir).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def customers_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customers, total credit and customers without credit per country."""
    customers = load_customers(spark, data_dir).dropDuplicates(["customer_number"])
    country = F.regexp_replace(F.col("country"), r" +\z", "")
    return customers.groupBy(country.alias("country")).agg(
        F.count_distinct("customer_number").alias("customers"),
        F.sum(F.col("credit_limit").cast("long")).alias("total_credit"),
        F.count(F.when(F.col("credit_limit") == 0, True)).alias("without_credit"))


def customers_without_rep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose sales rep is missing or names no staff member, with the reason."""
    customers = cleaned_customer_table(spark, data_dir)
    reason = F.when(F.col("sales_rep_employee_number").isNull(), F.lit("missing")) \
        .otherwise(F.lit("unknown"))
    return (customers.filter(F.col("sales_rep_employee_number").isNull() | ~F.col("rep_known"))
            .select("customer_number", "customer_name", reason.alias("reason")))


# ------------------------------------------------------------------ nested XML

PERSON_SCHEMA = ("_id bigint, firstname string, lastname string, "
                 "addresses struct<address: array<struct<street string, city string, state string>>>")


def write_persons(customers: DataFrame, uri: str) -> None:
    """Write one ``person`` element per customer number, with the contact's name and one or two
    addresses. The second has the second address line as its street, and is left out without one.
    Missing values, ``null`` spelled out among them, become empty elements."""
    text = lambda c: F.when(F.btrim(F.col(c), F.lit(" ")) != "null", F.col(c))
    address = lambda street: F.struct(xml_text(text(street)).alias("street"),
                                      xml_text(text("city")).alias("city"),
                                      xml_text(text("state")).alias("state"))
    second = F.coalesce(F.btrim(text("address_line2"), F.lit(" ")), F.lit("")) != ""
    addresses = F.when(second, F.array(address("address_line1"), address("address_line2"))) \
        .otherwise(F.array(address("address_line1")))
    persons = customers.dropDuplicates(["customer_number"]).select(
        F.col("customer_number").alias("_id"),
        xml_text(text("contact_first_name")).alias("firstname"),
        xml_text(text("contact_last_name")).alias("lastname"),
        F.struct(addresses.alias("address")).alias("addresses"))
    write_xml(persons, uri, root="persons", row="person")


def read_person_addresses(spark: SparkSession, uri: str) -> DataFrame:
    """One row per address of the ``person`` elements at ``uri``, numbered from 1 per person."""
    persons = read_xml(spark, uri, "person", PERSON_SCHEMA)
    rows = persons.select(F.col("_id").alias("id"), "firstname", "lastname",
                          F.posexplode("addresses.address").alias("at", "address"))
    return rows.select(
        "id", *(trimmed_text(F.col(c)).alias(c) for c in ("firstname", "lastname")),
        (F.col("at") + 1).alias("address_no"),
        *(trimmed_text(F.col("address")[c]).alias(c) for c in ("street", "city", "state")))


def customer_address_xml(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Hand the customers' addresses over as nested XML (under ``target``, or a new folder in the
    shared checkpoint folder), and return them as read back: one row per address."""
    path = target or scratch_path(spark, "persons")
    write_persons(load_customers(spark, data_dir), path)
    return read_person_addresses(spark, path)
