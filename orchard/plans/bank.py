"""Bank customer jobs: cleaning, profiling, splits and the card-holding models.

Raw customer exports carry exact duplicate rows and the token ``.`` for
missing cells.  Cleaning keeps one row per customer, turns the token into
null, imputes the four incomplete columns from their nearest neighbours,
recasts numeric text, drops unusable columns and merges a rare level.  The
cleaned table is written once per session and read by the model jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.operators import cleaning, frames, profiling
from orchard.session import scratch_path
from orchard.sources import files

TARGETS = ["departem", "codeqlt", "agemvt", "nbpaiecb"]
UNUSABLE = ["nbimpaye", "mtbon", "mteparte", "nbeparte", "nbbon", "cartevp"]
CATEGORICAL = ["departem", "ptvente", "sexe", "sitfamil", "csp", "codeqlt", "agemvt", "nbpaiecb", "cartevp"]
ENCODED = ["sexe", "sitfamil", "csp", "codeqlt", "cartevp"]
RARE_CSP = {"Pagri": "Pinc"}
LABEL = "cartevpr"
ID = "matricul"

_written: dict[tuple[int, str, str, str], str] = {}


def raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return files.read_parquet(spark, f"{data_dir.rstrip('/')}/bank_customers.parquet")


def customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per customer (exact copies removed)."""
    return raw(spark, data_dir).dropDuplicates([ID])


def nulled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with the ``.`` token as null in the four incomplete columns."""
    return cleaning.sentinel_to_null(customers(spark, data_dir), TARGETS, ".")


def _memo(spark: SparkSession, data_dir: str, name: str, build) -> DataFrame:
    # A rewritten source has other files, so its results are made anew.
    source = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(f"{data_dir.rstrip('/')}/bank_customers.parquet")
    state = source.agg(F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))).first()[0]
    key = (id(spark), data_dir, name, str(state))
    path = _written.get(key)
    if path is None:
        path = scratch_path(spark, name)
        files.write_parquet(build(), path)
        _written[key] = path
    return files.read_parquet(spark, path)


def stored_nulled(spark: SparkSession, data_dir: str) -> DataFrame:
    """``nulled``, written once for jobs that read it many times: copies are looked for only once."""
    return _memo(spark, data_dir, "bank_nulled", lambda: nulled(spark, data_dir))


def imputed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers after nearest-neighbour imputation, with ``<col>_imp`` flags (written once)."""
    return _memo(
        spark, data_dir, "bank_imputed",
        lambda: cleaning.knn_impute(stored_nulled(spark, data_dir), ID, TARGETS, k=5),
    )


def clean_table(imputed_df: DataFrame) -> DataFrame:
    """Imputed customers to the modelling table: drop flags, recast, drop columns, merge csp."""
    plain = imputed_df.drop(*[f"{t}_imp" for t in TARGETS])
    recast, _ = cleaning.cast_numeric_categories(plain, 10)
    kept = frames.drop_columns(recast, UNUSABLE)
    return cleaning.merge_levels(kept, "csp", RARE_CSP)


def cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """The modelling table: one row per customer, 25 columns (written once per session)."""
    return _memo(spark, data_dir, "bank_cleaned", lambda: clean_table(imputed(spark, data_dir)))


def bank_sentinel_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns holding the tokens ``.`` or ``NA``, with counts."""
    return cleaning.find_sentinel_columns(raw(spark, data_dir), (".", "NA"))


def bank_sentinel_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``.`` token as null in the four incomplete columns; other columns pass through."""
    return cleaning.sentinel_to_null(raw(spark, data_dir), TARGETS, ".")


def bank_numeric_category_cast(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Which text columns have more than ten levels and are recast to int.

    The recast table is written as Parquet under ``out_dir``.
    """
    df = cleaning.sentinel_to_null(raw(spark, data_dir), TARGETS, ".")
    recast, report = cleaning.cast_numeric_categories(df, 10)
    files.write_parquet(recast, out_dir or scratch_path(spark, "bank_recast"))
    return report


def bank_drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rows without the columns that block model fitting."""
    return frames.drop_columns(raw(spark, data_dir), UNUSABLE)


def bank_category_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alphabetical level indices of the categorical columns, with level counts."""
    _, levels = cleaning.encode_categories(nulled(spark, data_dir), ENCODED)
    return levels


def bank_merge_rare_csp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Level counts of csp after folding Pagri into Pinc."""
    merged = cleaning.merge_levels(customers(spark, data_dir), "csp", RARE_CSP)
    return merged.filter(F.col("csp").isNotNull()).groupBy("csp").agg(F.count(F.lit(1)).alias("n"))


def bank_knn_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four incomplete columns after imputation, with fill flags."""
    return imputed(spark, data_dir).select(ID, *TARGETS, *[f"{t}_imp" for t in TARGETS])


def bank_customer_cleaning(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The modelling table; missing rates and patterns are written beside it."""
    out_dir = out_dir or scratch_path(spark, "bank_cleaning")
    files.write_parquet(profiling.missing_rates(imputed(spark, data_dir)), f"{out_dir}/missing_rates")
    files.write_parquet(profiling.missing_patterns(stored_nulled(spark, data_dir), TARGETS), f"{out_dir}/missing_patterns")
    files.write_parquet(cleaned(spark, data_dir), f"{out_dir}/cleaned")
    return files.read_parquet(spark, f"{out_dir}/cleaned")


def bank_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of every value of the categorical columns (``.`` is a value)."""
    return profiling.value_counts(customers(spark, data_dir), CATEGORICAL)


def _numeric_view(spark: SparkSession, data_dir: str) -> DataFrame:
    df = nulled(spark, data_dir)
    return df.withColumns({c: F.col(c).try_cast("double") for c in ("agemvt", "nbpaiecb")})


def bank_column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min, quartiles, median, mean, max and missing count of each numeric column."""
    return profiling.summarize_columns(_numeric_view(spark, data_dir))


def bank_column_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """As the column summary, with sketch-based quartiles for tables too large to sort."""
    return profiling.summarize_columns(_numeric_view(spark, data_dir), approx=True)


def bank_missing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing share before imputation and imputed share after it, per column."""
    return profiling.missing_rates(imputed(spark, data_dir))


def bank_missing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per combination of missing incomplete columns."""
    return profiling.missing_patterns(nulled(spark, data_dir), TARGETS)


def bank_position_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """First 650 customers by matricul train, the rest test."""
    split = frames.split_by_position(customers(spark, data_dir).select(ID), [F.col(ID)], 650)
    return split.select(ID, "position", "part")


def bank_fold_split(spark: SparkSession, data_dir: str, fold: int = 3) -> DataFrame:
    """Train/test roles for one fold of ``matricul mod 10``."""
    df = customers(spark, data_dir).select(ID, F.pmod(F.col(ID), F.lit(10)).cast("int").alias("fold"))
    return frames.fold_split(df, fold).select(ID, "fold", "role")


def bank_stratified_folds(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Ten folds balanced within each label class, from a seed."""
    from orchard.operators.evaluation import stratified_folds

    c = customers(spark, data_dir).select(ID, LABEL)
    return stratified_folds(c, ID, LABEL, 10, seed).select(ID, LABEL, "fold")


# Expected-result SQL (DuckDB, tables registered as views by name) stating what
# the jobs above return, used by the tests.

BANK_COLUMNS = [
    ("matricul", "num"), ("departem", "txt"), ("ptvente", "txt"), ("sexe", "txt"), ("age", "num"),
    ("sitfamil", "txt"), ("anciente", "num"), ("csp", "txt"), ("codeqlt", "txt"), ("agemvt", "txt"),
    ("nbpaiecb", "txt"), ("nbimpaye", "num"), ("mtrejet", "num"), ("nbopguic", "num"), ("moycredi", "num"),
    ("nbop", "num"), ("mtfactur", "num"), ("mtvie", "num"), ("nbeparlt", "num"), ("mteparlt", "num"),
    ("nbcb", "num"), ("nbcbptar", "num"), ("aveparfi", "num"), ("engagemm", "num"), ("engageml", "num"),
    ("mtbon", "num"), ("nbbon", "num"), ("mteparte", "num"), ("nbeparte", "num"), ("cartevp", "txt"),
    ("cartevpr", "num"),
]

CUSTOMERS_SQL = "SELECT DISTINCT * FROM bank_customers"

NULLED_CUSTOMERS_SQL = (
    "SELECT * REPLACE (" + ", ".join(f"nullif({t}, '.') AS {t}" for t in TARGETS) + f") FROM ({CUSTOMERS_SQL})"
)

SENTINEL_COLUMNS_SQL = "SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count_if({c}::VARCHAR = '.') AS n_dot, count_if({c}::VARCHAR = 'NA') AS n_na "
    "FROM bank_customers"
    for c, _ in BANK_COLUMNS
) + ") WHERE n_dot > 0 OR n_na > 0"

SENTINEL_NULLED_SQL = (
    "SELECT * REPLACE (" + ", ".join(f"nullif({t}, '.') AS {t}" for t in TARGETS) + ") FROM bank_customers"
)

LEVEL_COUNT_CAST_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(DISTINCT {c}) AS n_levels, count(DISTINCT {c}) > 10 AS \"cast\" "
    f"FROM ({SENTINEL_NULLED_SQL})"
    for c, kind in BANK_COLUMNS if kind == "txt"
)

FITTING_COLUMNS_SQL = "SELECT * EXCLUDE (" + ", ".join(UNUSABLE) + ") FROM bank_customers"

CATEGORY_LEVELS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS level, "
    f"(row_number() OVER (ORDER BY {c}) - 1)::INTEGER AS level_index, n FROM "
    f"(SELECT {c}, count(*) AS n FROM ({NULLED_CUSTOMERS_SQL}) WHERE {c} IS NOT NULL GROUP BY {c})"
    for c in ENCODED
)

MERGED_CSP_COUNTS_SQL = f"""
SELECT CASE WHEN csp = 'Pagri' THEN 'Pinc' ELSE csp END AS csp, count(*) AS n
FROM ({CUSTOMERS_SQL}) WHERE csp IS NOT NULL GROUP BY 1
"""

CATEGORY_VALUE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c}::VARCHAR AS value, count(*) AS n FROM ({CUSTOMERS_SQL}) GROUP BY {c}"
    for c in CATEGORICAL
)

_NUMERIC_VIEW_SQL = (
    f"SELECT * REPLACE (TRY_CAST(agemvt AS DOUBLE) AS agemvt, TRY_CAST(nbpaiecb AS DOUBLE) AS nbpaiecb) "
    f"FROM ({NULLED_CUSTOMERS_SQL})"
)

NUMERIC_COLUMN_SUMMARY_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, min({c})::DOUBLE AS min, quantile_cont({c}, 0.25)::DOUBLE AS q1, "
    f"quantile_cont({c}, 0.5)::DOUBLE AS median, avg({c})::DOUBLE AS mean, quantile_cont({c}, 0.75)::DOUBLE AS q3, "
    f"max({c})::DOUBLE AS max, count(*) - count({c}) AS n_missing FROM ({_NUMERIC_VIEW_SQL})"
    for c, kind in BANK_COLUMNS if kind == "num" or c in ("agemvt", "nbpaiecb")
)

MISSING_SHARES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, avg(({c} IS NULL)::INTEGER)::DOUBLE AS missing_share, "
    + (f"avg(({c} IS NULL)::INTEGER)::DOUBLE" if c in TARGETS else "0.0::DOUBLE")
    + f" AS imputed_share FROM ({NULLED_CUSTOMERS_SQL})"
    for c, _ in BANK_COLUMNS
)

MISSING_PATTERNS_SQL = (
    "SELECT " + ", ".join(f"{t} IS NULL AS {t}_imp" for t in TARGETS)
    + f", count(*) AS n FROM ({NULLED_CUSTOMERS_SQL}) GROUP BY ALL"
)

POSITION_SPLIT_SQL = f"""
SELECT matricul, row_number() OVER (ORDER BY matricul) AS position,
       CASE WHEN row_number() OVER (ORDER BY matricul) <= 650 THEN 'train' ELSE 'test' END AS part
FROM ({CUSTOMERS_SQL})
"""

FOLD_THREE_SPLIT_SQL = f"""
SELECT matricul, (matricul % 10)::INTEGER AS fold, CASE WHEN matricul % 10 = 3 THEN 'test' ELSE 'train' END AS role
FROM ({CUSTOMERS_SQL})
"""


def _gower_sql(target: str) -> str:
    others = [(c, k) for c, k in BANK_COLUMNS if c not in ("matricul", target)]
    parts, valid = [], []
    for c, k in others:
        if k == "num":
            parts.append(
                f"CASE WHEN (SELECT max({c}) - min({c}) FROM d) > 0 "
                f"THEN abs(r.{c} - o.{c}) / (SELECT max({c}) - min({c}) FROM d) ELSE 0 END"
            )
            valid.append("1")
        else:
            parts.append(f"CASE WHEN r.{c} IS NULL OR o.{c} IS NULL THEN 0 ELSE (r.{c} <> o.{c})::INTEGER END")
            valid.append(f"CASE WHEN r.{c} IS NULL OR o.{c} IS NULL THEN 0 ELSE 1 END")
    return f"""
SELECT matricul, value FROM (
  SELECT matricul, value, row_number() OVER (PARTITION BY matricul ORDER BY count(*) DESC, value) AS rk
  FROM (
    SELECT r.matricul, o.{target} AS value,
           row_number() OVER (PARTITION BY r.matricul
             ORDER BY ({' + '.join(parts)})::DOUBLE / ({' + '.join(valid)}), o.matricul) AS nn
    FROM d r JOIN d o ON r.{target} IS NULL AND o.{target} IS NOT NULL)
  WHERE nn <= 5 GROUP BY matricul, value)
WHERE rk = 1
"""


KNN_IMPUTATION_SQL = (
    f"WITH d AS ({NULLED_CUSTOMERS_SQL}), "
    + ", ".join(f"f_{t} AS ({_gower_sql(t)})" for t in TARGETS)
    + " SELECT d.matricul, "
    + ", ".join(f"coalesce(d.{t}, f_{t}.value) AS {t}" for t in TARGETS)
    + ", "
    + ", ".join(f"d.{t} IS NULL AS {t}_imp" for t in TARGETS)
    + " FROM d "
    + " ".join(f"LEFT JOIN f_{t} ON f_{t}.matricul = d.matricul" for t in TARGETS)
)
