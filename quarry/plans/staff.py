"""Staff and offices: the directory, the reporting tree and revenue per rep and office.

Staff and offices are small fixed lookup tables; they are still processed as
DataFrames so that the jobs run unchanged on a larger organisation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators.joins import small_side
from quarry.plans.customers import cleaned_customers
from quarry.plans.orders import revenue_per_customer
from quarry.session import cut_lineage, scratch_path
from quarry.sources.files import read_table
from quarry.sources.fixed_width import read_fixed_width, write_fixed_width

# Spellings of a missing value in the office sheet.
NULL_SPELLINGS = ("null", "NULL")


def load_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "staff")


def cleaned_offices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offices with the text ``null`` or ``NULL`` in any text column turned into NULL."""
    offices = read_table(spark, data_dir, "offices")
    cols = []
    for f in offices.schema:
        if isinstance(f.dataType, T.StringType):
            cols.append(F.when(F.col(f.name).isin(list(NULL_SPELLINGS)), F.lit(None).cast("string"))
                        .otherwise(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return offices.select(*cols)


def staff_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every employee with office city, country, state, territory and manager name."""
    staff = load_staff(spark, data_dir)
    offices = small_side(cleaned_offices(spark, data_dir).select(
        "office_code", F.col("city").alias("office_city"), F.col("country").alias("office_country"),
        F.col("state").alias("office_state"), "territory"))
    managers = small_side(staff.select(
        F.col("employee_number").alias("_manager"),
        F.concat_ws(" ", "first_name", "last_name").alias("manager_name")))
    return (staff.join(offices, "office_code", "left")
            .join(managers, F.col("reports_to") == F.col("_manager"), "left")
            .select("employee_number", "first_name", "last_name", "job_title", "office_code",
                    "office_city", "office_country", "office_state", "territory", "manager_name"))


def reporting_chains(staff: DataFrame, max_steps: int | None = None) -> DataFrame:
    """Walk ``reports_to`` from every employee up to a root, a broken link or a cycle.

    One join per step for all employees at once; the walk state is checkpointed every
    step so the plan does not grow with the depth of the tree. Returns employee_number,
    level, chain (managers, nearest first), top and broken.
    """
    edges = staff.select(F.col("employee_number").alias("_at"),
                         F.col("reports_to").alias("_next")).dropDuplicates(["_at"])
    state = staff.select(
        "employee_number",
        F.col("employee_number").alias("_at"),
        F.array().cast("array<bigint>").alias("chain"),
        F.lit(False).alias("_done"),
        F.lit(False).alias("broken"))
    step = 0
    while True:
        active = state.filter(~F.col("_done"))
        if active.isEmpty() or (max_steps is not None and step >= max_steps):
            break
        moved = active.join(edges, "_at", "left").join(
            edges.select(F.col("_at").alias("_next"), F.lit(True).alias("_exists")), "_next", "left")
        root = F.col("_next").isNull()
        dangling = ~root & F.col("_exists").isNull()
        cycle = ~root & (F.array_contains("chain", F.col("_next"))
                         | (F.col("_next") == F.col("employee_number")))
        stop = root | dangling | cycle
        advanced = moved.select(
            "employee_number",
            F.when(stop, F.col("_at")).otherwise(F.col("_next")).alias("_at"),
            F.when(stop, F.col("chain")).otherwise(F.concat("chain", F.array(F.col("_next"))))
            .alias("chain"),
            stop.alias("_done"),
            (dangling | cycle).alias("broken"))
        state = cut_lineage(state.filter(F.col("_done")).unionByName(advanced))
        step += 1
    return state.select("employee_number", F.size("chain").cast("int").alias("level"), "chain",
                        F.col("_at").alias("top"), "broken")


def reporting_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depth in the reporting tree, chain of managers, top of the chain and broken flag."""
    return reporting_chains(load_staff(spark, data_dir))


def management_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Direct reports, all reports and the deepest report distance of every employee."""
    staff = load_staff(spark, data_dir)
    chains = reporting_chains(staff)
    links = chains.select(F.posexplode("chain").alias("_pos", "manager"))
    per_manager = links.groupBy("manager").agg(
        F.count(F.when(F.col("_pos") == 0, True)).alias("direct"),
        F.count(F.lit(1)).alias("total"),
        (F.max("_pos") + 1).cast("int").alias("depth"))
    return (staff.select("employee_number")
            .join(per_manager, F.col("employee_number") == F.col("manager"), "left")
            .select("employee_number",
                    F.coalesce("direct", F.lit(0)).cast("long").alias("direct"),
                    F.coalesce("total", F.lit(0)).cast("long").alias("total"),
                    F.coalesce("depth", F.lit(0)).cast("int").alias("depth")))


def rep_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per staff employee with at least one cleaned customer: customers and their revenue."""
    customers = cleaned_customers(spark, data_dir).select(
        "customer_number", F.col("sales_rep_employee_number").alias("employee_number"))
    revenue = revenue_per_customer(spark, data_dir).select("customer_number", "revenue_exact")
    staff = small_side(load_staff(spark, data_dir).select("employee_number"))
    return (customers.join(staff, "employee_number")
            .join(revenue, "customer_number", "left")
            .groupBy("employee_number").agg(
                F.count(F.lit(1)).alias("customers"),
                F.coalesce(F.sum("revenue_exact"), F.lit(0).cast("decimal(38,6)")).alias("_revenue")))


def sales_rep_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and revenue per sales representative."""
    return rep_revenue(spark, data_dir).select(
        "employee_number", "customers", F.col("_revenue").cast("double").alias("revenue"))


def office_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per office: territory, number of staff and revenue through its reps' customers."""
    offices = cleaned_offices(spark, data_dir).select("office_code", "territory")
    staff = load_staff(spark, data_dir).select("employee_number", "office_code")
    reps = staff.groupBy("office_code").agg(F.count(F.lit(1)).alias("reps"))
    revenue = (rep_revenue(spark, data_dir).join(staff, "employee_number")
               .groupBy("office_code").agg(F.sum("_revenue").alias("_revenue")))
    return (offices.join(reps, "office_code", "left").join(revenue, "office_code", "left")
            .select("office_code", "territory", F.coalesce("reps", F.lit(0)).cast("long").alias("reps"),
                    F.coalesce(F.col("_revenue").cast("double"), F.lit(0.0)).alias("revenue")))


# Fields of the employee file and their widths in characters.
STAFF_FILE = {"employee_number": (8, "bigint"), "last_name": (10, "string"), "first_name": (14, "string"),
              "email": (32, "string"), "job_title": (20, "string")}


def write_staff_file(staff: DataFrame, target: str) -> dict[str, str]:
    """Write the employees as fixed-width text, and those whose number is too long for its field,
    which would turn them into somebody else, to a quarantine table. Returns both folders."""
    paths = {"staff": f"{target}/staff", "quarantine": f"{target}/quarantine"}
    fits = F.coalesce(F.char_length(F.col("employee_number").cast("string"))
                      <= STAFF_FILE["employee_number"][0], F.lit(True))
    write_fixed_width(staff.where(fits), paths["staff"], {c: w for c, (w, _) in STAFF_FILE.items()})
    staff.where(~fits).write.mode("errorifexists").parquet(paths["quarantine"])
    return paths


def fixed_width_staff(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Hand the employees over as a fixed-width file (under ``target``, or a new folder in the
    shared checkpoint folder), and return them as read back by position."""
    written = write_staff_file(load_staff(spark, data_dir), target or scratch_path(spark, "staff_file"))
    return read_fixed_width(spark, written["staff"], STAFF_FILE)
