"""Jobs over the flower, passenger, flight and person tables.

Each job takes a SparkSession and the folder holding the tables, and returns
a lazy DataFrame.  Scans read only the columns a job needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.functions.text import flag_nan
from orchard.operators import frames, profiling
from orchard.operators.models import linear_regression
from orchard.session import scratch_path
from orchard.sources import catalog, files

FLOWER_COLUMNS = ["flower_id", "Sepal_Length", "Sepal_Width", "Petal_Length", "Petal_Width", "Species"]
PASSENGER_COLUMNS = [
    "PassengerId", "Survived", "Pclass", "Name", "Sex", "Age",
    "SibSp", "Parch", "Ticket", "Fare", "Cabin", "Embarked",
]


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return files.read_parquet(spark, f"{data_dir.rstrip('/')}/{name}.parquet")


def flower_filter_species(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flowers whose species is exactly ``setosa``."""
    return frames.filter_equals(table(spark, data_dir, "flowers"), "Species", "setosa")


def flower_filter_petal_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flowers whose petal length is strictly above 1.5 (NaN and null dropped)."""
    return frames.filter_greater(table(spark, data_dir, "flowers"), "Petal_Length", 1.5)


def flower_select_sepal_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flower table projected onto its key and sepal length."""
    return frames.select_columns(table(spark, data_dir, "flowers"), ["flower_id", "Sepal_Length"])


def flower_species_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flowers per species, ranked from the largest count (ties by species)."""
    counts = profiling.group_count(table(spark, data_dir, "flowers"), "Species", "Species")
    return frames.sort_rows(counts, "n", descending=True, tie="Species").select(
        "Species", "n", "rank"
    )


def flower_sepal_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least squares of sepal length on sepal width and species (setosa as base)."""
    flowers = table(spark, data_dir, "flowers").select("Sepal_Length", "Sepal_Width", "Species")
    fit = linear_regression(flowers, "Sepal_Length ~ Sepal_Width + Species")
    return fit.coefficients


def passenger_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """All passenger rows, nulls included."""
    return profiling.row_count(table(spark, data_dir, "passengers"))


def passenger_ticket_nan_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per passenger, whether the ticket read as a number is NaN."""
    p = table(spark, data_dir, "passengers")
    return p.select("PassengerId", "Ticket", flag_nan("Ticket").alias("is_nan"))


def passenger_ticket_sql_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count of the rows that ``SELECT Ticket`` returns over the passenger view."""
    view = "passengers_view"
    selected = catalog.query_view(table(spark, data_dir, "passengers"), view, f"SELECT Ticket FROM {view}")
    return profiling.row_count(selected)


def passenger_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample sd, min and max of every passenger column."""
    return profiling.describe_columns(table(spark, data_dir, "passengers"))


def passenger_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, columns, and per column its type and distinct count."""
    return profiling.table_profile(table(spark, data_dir, "passengers"))


def passenger_json_write(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write passengers as a JSON folder (refusing an existing path) and read it back."""
    passengers = table(spark, data_dir, "passengers")
    target = target or scratch_path(spark, "passengers.json")
    files.write_json(passengers, target)
    return files.read_json(spark, target, schema=passengers.schema)


def flights_first_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 20 flight records in scheduled time order, numbered 1..20."""
    flights = table(spark, data_dir, "flights")
    order = [
        F.col(c).asc_nulls_last()
        for c in ("time_hour", "sched_dep_time", "flight_id", "recorded_at")
    ]
    return frames.first_rows(flights, order, n=20)


def csv_records(spark: SparkSession, csv_path: str) -> DataFrame:
    """Every record of a headered CSV folder, with column types inferred from the files."""
    return files.read_csv(spark, csv_path, header=True, infer=True)


def json_records(spark: SparkSession, json_path: str, columns: list[str] | None = None) -> DataFrame:
    """Every record of a JSON-lines folder with its inferred schema."""
    df = files.read_json(spark, json_path)
    return df.select(*columns) if columns else df


def csv_to_parquet_roundtrip(spark: SparkSession, csv_path: str, target: str | None = None) -> DataFrame:
    """Read a CSV export with inferred types, store it as Parquet and read that back."""
    target = target or scratch_path(spark, "converted.parquet")
    files.write_parquet(files.read_csv(spark, csv_path, header=True, infer=True), target)
    return files.read_parquet(spark, target)


def local_frame_table(spark: SparkSession, frame) -> DataFrame:
    """Distribute a local frame, turning dots in its column names into underscores."""
    return files.from_local(spark, frame)


def load_key_value_table(
    spark: SparkSession, text_path: str, database: str | None = None, table_name: str = "src"
) -> DataFrame:
    """Create ``src(key INT, value STRING)`` if absent, append the text file, query it.

    The table lives in ``database`` (a fresh one under the checkpoint folder by
    default); loading appends, so a second load doubles the rows.
    """
    if database is None:
        import uuid

        database = f"orchard_kv_{uuid.uuid4().hex[:12]}"
        catalog.create_database(spark, database, scratch_path(spark, database))
    name = f"{database}.{table_name}"
    catalog.create_table(spark, name, "key INT, value STRING")
    catalog.load_into_table(spark, text_path, name, sep="\x01")
    return catalog.query_table(spark, name, ["key", "value"])


# Expected-result SQL (DuckDB, tables registered as views by name) stating what
# the jobs above return, used by the tests.

SETOSA_FLOWERS_SQL = "SELECT * FROM flowers WHERE Species = 'setosa'"

LONG_PETAL_FLOWERS_SQL = (
    "SELECT * FROM flowers WHERE Petal_Length > 1.5 AND NOT isnan(Petal_Length)"
)

SEPAL_LENGTHS_SQL = "SELECT flower_id, Sepal_Length FROM flowers"

SPECIES_COUNT_RANKING_SQL = """
SELECT Species, count(Species) AS n,
       (row_number() OVER (ORDER BY count(Species) DESC, Species ASC NULLS LAST))::INTEGER AS rank
FROM flowers GROUP BY Species
"""

PASSENGER_COUNT_SQL = "SELECT count(*) AS n FROM passengers"

TICKET_NAN_FLAGS_SQL = """
SELECT PassengerId, Ticket, coalesce(isnan(TRY_CAST(trim(Ticket) AS DOUBLE)), false) AS is_nan
FROM passengers
"""

SELECTED_TICKET_COUNT_SQL = "SELECT count(*) AS n FROM (SELECT Ticket FROM passengers)"

PASSENGER_TYPES = [
    ("PassengerId", "bigint"), ("Survived", "int"), ("Pclass", "int"), ("Name", "string"),
    ("Sex", "string"), ("Age", "double"), ("SibSp", "int"), ("Parch", "int"),
    ("Ticket", "string"), ("Fare", "double"), ("Cabin", "string"), ("Embarked", "string"),
]

PASSENGER_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {i + 1} AS position, '{t}' AS data_type, "
    f"count(DISTINCT {c}) AS n_distinct, count(*) AS n_rows, {len(PASSENGER_TYPES)} AS n_columns FROM passengers"
    for i, (c, t) in enumerate(PASSENGER_TYPES)
)

PASSENGER_ROUNDTRIP_SQL = "SELECT * FROM passengers"

FIRST_FLIGHTS_SQL = """
SELECT * FROM (
  SELECT *, (row_number() OVER (ORDER BY time_hour, sched_dep_time, flight_id, recorded_at))::INTEGER AS rank
  FROM flights)
WHERE rank <= 20
"""
