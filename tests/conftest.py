import os
import tempfile
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import SparkSession
from pyspark.sql import types as T

TEST_DATA_DIR = os.environ["TEST_DATA_DIR"]

SOURCE_TABLES = ("fact_purchases", "dim_date", "dim_location", "dim_customer", "dim_product",
                 "dim_discount", "dim_socio", "dim_demo")


def data_folder(name: str) -> str:
    return os.path.join(TEST_DATA_DIR, name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="starkit-tests-")
    builder = (SparkSession.builder.master("local[*]")
               .appName("starkit-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse")))
    session = builder.getOrCreate()
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(session.conf.get("spark.checkpoint.dir"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="starkit-run-")


def duck_over(folder: str, tables=SOURCE_TABLES):
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def normalized(rows, digits: int = 9):
    out = []
    for r in rows:
        vals = []
        for v in r:
            if isinstance(v, float):
                v = round(v, digits)
            elif isinstance(v, list):
                v = tuple(v)
            elif isinstance(v, Decimal):
                v = Decimal(v)
            vals.append(v)
        out.append(tuple(vals))
    return out


def as_bag(rows):
    return sorted(normalized(rows), key=repr)


def plan_text(df):
    """The physical plan of ``df``, last step first."""
    return df._jdf.queryExecution().executedPlan().toString()


# ---------------------------------------------------------------- hand-checked star
# Seven purchase rows and tiny dimensions whose KPIs are worked out by hand.
FACT_SCHEMA = T.StructType([
    T.StructField("fact_id", T.LongType()), T.StructField("date_key", T.LongType()),
    T.StructField("location_key", T.LongType()), T.StructField("customer_key", T.LongType()),
    T.StructField("product_key", T.LongType()), T.StructField("discount_key", T.LongType()),
    T.StructField("socio_key", T.LongType()), T.StructField("demo_key", T.LongType()),
    T.StructField("quantity", T.LongType()), T.StructField("revenue", T.DecimalType(12, 2)),
    T.StructField("spend_per_txn", T.DecimalType(12, 2)),
    T.StructField("views_before_purchase", T.LongType()),
    T.StructField("discount_amount", T.DecimalType(12, 2)), T.StructField("visits", T.LongType()),
    T.StructField("membership_txn_count", T.LongType()),
    T.StructField("demo_customer_count", T.LongType()), T.StructField("return_rate", T.DoubleType()),
])

# fact_id, date_key, customer_key, discount_key, socio_key, demo_key, revenue, spend, visits
FIXTURE_FACTS = [
    (1, 20230115, 1, 1, 1, 1, 10, 10, 4),
    (2, 20230115, 2, 0, 2, 2, 40, 20, 6),
    (3, 20230210, 2, 1, 3, 2, 30, 30, 0),
    (4, 20230210, 2, 0, 1, 3, 50, None, 0),
    (5, 20240105, 3, 1, None, 1, 60, 50, 1),
    (6, 20240105, 4, 9, 2, None, 80, 40, None),
    (7, None, None, 0, 2, 2, 80, 60, 14),
]


def _money(v):
    return None if v is None else Decimal(v).quantize(Decimal("0.01"))


def fixture_tables(spark, duplicate_discount: bool = False, empty_fact: bool = False):
    from datetime import date
    facts = [] if empty_fact else [
        (fid, dk, 1, ck, 1, disc, soc, dem, 1, _money(rev), _money(sp), 0, _money(0), vis, 1, 1, 0.0)
        for fid, dk, ck, disc, soc, dem, rev, sp, vis in FIXTURE_FACTS]
    discounts = [(0, "No"), (1, "Yes")] + ([(1, "Yes")] if duplicate_discount else [])
    return {
        "fact_purchases": spark.createDataFrame(facts, FACT_SCHEMA),
        "dim_date": spark.createDataFrame(
            [(20230115, date(2023, 1, 15), 7, 2, 1, 2023), (20230210, date(2023, 2, 10), 5, 6, 2, 2023),
             (20240105, date(2024, 1, 5), 5, 1, 1, 2024)],
            "date_key long, full_date date, day_of_week int, week int, month int, year int"),
        "dim_location": spark.createDataFrame([(1, "Slovenia", "Ljubljana")],
                                              "location_key long, country string, city string"),
        "dim_customer": spark.createDataFrame(
            [(1, "New", 1), (2, "Returning", 3), (3, "Returning", 1)],
            "customer_key long, customer_status string, customer_txn_count long"),
        "dim_product": spark.createDataFrame(
            [(1, "P1", "Widget", "Tools", Decimal("9.99"))],
            "product_key long, product_code string, product_name string, category string, "
            "product_price decimal(12,2)"),
        "dim_discount": spark.createDataFrame(discounts, "discount_key long, discount_used string"),
        "dim_socio": spark.createDataFrame(
            [(1, "Primary", "Employed"), (2, "Tertiary", "Employed"), (3, "Tertiary", "Student")],
            "socio_key long, education string, employment_status string"),
        "dim_demo": spark.createDataFrame(
            [(1, "F", "18-24"), (2, "M", "25-34"), (3, "Total", "25-34")],
            "demo_key long, sex string, age_group string"),
    }
