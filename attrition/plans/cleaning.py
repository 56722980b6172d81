"""Landing, cleaning and outlier jobs over the raw customer export.

Every job takes the Spark session and the folder holding the input tables
and returns a DataFrame; jobs that publish tables replace them in the catalog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from attrition.functions import columns as C
from attrition.operators import clean, outliers, split
from attrition.sources import files, tables, warehouse

CHARGE_COLUMNS = ["totalcharges", "monthlycharges", "tenure"]


def charge_values(raw: DataFrame) -> DataFrame:
    """customerid and the three numeric silver values (charges filled with 0)."""
    return raw.select(
        F.col("customerID").alias("customerid"),
        F.col("tenure"),
        F.col("MonthlyCharges").alias("monthlycharges"),
        C.parse_decimal_filled("TotalCharges").alias("totalcharges"),
    )


def normalize_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The export with every column name stripped, lower-cased and underscored."""
    return clean.normalize_column_names(tables.extract(spark, data_dir))


def parse_total_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total-charges text read as a number, NULL when unreadable, then filled."""
    return clean.parse_total_charges(tables.extract(spark, data_dir))


def encode_churn_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn text to 1 for exactly 'Yes', 0 otherwise."""
    return clean.encode_churn_label(tables.extract(spark, data_dir))


def decode_senior_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Senior flag 1 to 'Yes', anything else to 'No'."""
    return clean.decode_senior_flag(tables.extract(spark, data_dir))


def clean_string_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every text value trimmed; blank text becomes NULL."""
    return clean.clean_string_values(tables.extract(spark, data_dir))


def rows_missing_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows whose total charges are not a readable number."""
    return clean.rows_missing_charges(tables.extract(spark, data_dir))


def dedupe_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The export with exact repeated rows kept once."""
    return clean.dedupe_rows(tables.extract(spark, data_dir))


def standardize_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The export with one spelling per id and category value, and the repeated rows this reveals dropped."""
    return clean.standardize(tables.extract(spark, data_dir))


def key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer ids on several rows, also after trimming and upper-casing."""
    from attrition.operators.profile import key_conflicts as conflicts

    return conflicts(tables.extract(spark, data_dir), "customerID")


def sample_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """A repeatable 10% Bernoulli sample of raw rows, seed 42."""
    return split.sample_rows(tables.extract(spark, data_dir), 0.1, seed=42)


def outlier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose filled total charges lie outside the exact fences."""
    values = charge_values(tables.extract(spark, data_dir)).select("customerid", "totalcharges")
    fence = outliers.fit_fences(values, ["totalcharges"], "exact")["totalcharges"]
    return values.where(outliers.is_outside("totalcharges", fence)).select(
        "customerid",
        "totalcharges",
        F.lit(fence.lower).cast("double").alias("lower_fence"),
        F.lit(fence.upper).cast("double").alias("upper_fence"),
    )


def charge_fences_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fences of the three numeric columns from exact interpolated quartiles."""
    values = charge_values(tables.extract(spark, data_dir))
    return outliers.fences_frame(spark, outliers.fit_fences(values, CHARGE_COLUMNS, "exact"))


def charge_fences_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fences of the three numeric columns from sketch quartiles (rank error 0.05)."""
    values = charge_values(tables.extract(spark, data_dir))
    return outliers.fences_frame(spark, outliers.fit_fences(values, CHARGE_COLUMNS, "approx", 0.05))


def outlier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outliers per numeric column before and after capping to exact fences."""
    values = charge_values(tables.extract(spark, data_dir))
    fences = outliers.fit_fences(values, CHARGE_COLUMNS, "exact")
    return outliers.outlier_counts(values, fences)


def winsorize_column(spark: SparkSession, data_dir: str, lower: float = 18.0, upper: float = 120.0) -> DataFrame:
    """Monthly charges clamped to fixed bounds; no row dropped, gaps kept."""
    raw = tables.extract(spark, data_dir)
    return raw.select(
        F.col("customerID").alias("customerid"),
        F.col("MonthlyCharges").alias("monthly_raw"),
        outliers.clamp("MonthlyCharges", lower, upper).alias("monthlycharges"),
    )


def cap_model_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three numeric columns clamped, as doubles, to their exact fences."""
    values = charge_values(tables.extract(spark, data_dir))
    fences = outliers.fit_fences(values, CHARGE_COLUMNS, "exact")
    return outliers.winsorize(values, fences).select("customerid", "tenure", "monthlycharges", "totalcharges")


# ---- silver -------------------------------------------------------------


def clean_to_silver(raw: DataFrame, method: str = "approx", relative_error: float = 0.05) -> tuple[DataFrame, outliers.Fence, Observation]:
    """Silver rows with total charges capped, the fence, and the outliers.

    The fill with 0 comes before the fences, so the zeros of new customers
    take part in the quartiles. Outliers are counted while the rows are written.
    """
    silver = clean.silver_rows(raw)
    fence = outliers.fit_fences(silver.select("totalcharges"), ["totalcharges"], method, relative_error)["totalcharges"]
    counted = Observation()
    seen = silver.observe(counted, F.count_if(outliers.is_outside("totalcharges", fence)).alias("outliers"))
    return seen.withColumn("totalcharges", outliers.clamp("totalcharges", fence.lower, fence.upper)), fence, counted


def publish_silver(spark: SparkSession, capped: DataFrame, fence: outliers.Fence, counted: Observation, name: str) -> DataFrame:
    """Replace the silver table and the warehouse fact table, and report the outliers.

    The fact table is fed from the written silver rows, not by running the
    cleaning plan a second time.
    """
    silver = warehouse.publish(capped, f"silver_{name}")
    warehouse.publish(silver, f"fact_{name}")
    report = spark.createDataFrame(
        [("totalcharges", fence.lower, fence.upper, counted.get["outliers"])],
        "column_name string, lower_fence double, upper_fence double, outliers_before long",
    )
    warehouse.publish(report, f"{name}_outliers")
    return silver


def silver_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze export to typed silver rows, total charges capped to sketch fences."""
    capped, fence, counted = clean_to_silver(tables.extract(spark, data_dir), "approx", 0.05)
    return publish_silver(spark, capped, fence, counted, "customers")


def silver_clean_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``silver_clean``, with fences from exact interpolated quartiles."""
    capped, fence, counted = clean_to_silver(tables.extract(spark, data_dir), "exact")
    return publish_silver(spark, capped, fence, counted, "customers_exact")


# ---- bronze -------------------------------------------------------------


def land_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """The export landed unchanged as headed CSV in the bronze table."""
    return files.land_csv(tables.extract(spark, data_dir), "bronze_churn_extract")


def scan_csv_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed CSV export with every column as delivered text."""
    files.land_csv(tables.extract(spark, data_dir), "bronze_churn_extract_text")
    return files.read_landed_csv(spark, "bronze_churn_extract_text")


def scan_csv_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed CSV export with column types found from its values."""
    files.land_csv(tables.extract(spark, data_dir), "bronze_churn_extract_inferred")
    return files.read_landed_csv(spark, "bronze_churn_extract_inferred", infer=True)


# ---- validation ---------------------------------------------------------

RULES = {
    "key_blank": lambda: F.trim(F.col("customerID")) == "",
    "key_untrimmed": lambda: F.col("customerID") != F.trim(F.col("customerID")),
    "tenure_invalid": lambda: F.col("tenure").isNull() | (F.col("tenure") < 0),
    "monthly_invalid": lambda: F.col("MonthlyCharges").isNull() | F.isnan("MonthlyCharges") | (F.col("MonthlyCharges") < 0),
    "total_invalid": lambda: F.col("TotalCharges").isNull()
    | (~C.is_decimal_text("TotalCharges") & ~(C.is_blank("TotalCharges") & (F.col("tenure") == 0)).eqNullSafe(True)),
    "label_invalid": lambda: ~F.col("Churn").isin("Yes", "No") | F.col("Churn").isNull(),
    "senior_invalid": lambda: ~F.col("SeniorCitizen").isin(0, 1) | F.col("SeniorCitizen").isNull(),
}


def broken_rules() -> F.Column:
    """Sorted names of the validation rules a raw row breaks."""
    names = sorted(RULES)
    flags = [F.when(F.coalesce(RULES[n](), F.lit(True)), F.lit(n)) for n in names]
    return F.filter(F.array(*flags), lambda x: x.isNotNull())


def quarantine_bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw row with the rules it breaks; valid and broken rows are
    written to separate folders, the broken ones with their reasons."""
    checked = tables.extract(spark, data_dir).withColumn("reasons", broken_rules())
    written = warehouse.publish(checked, "checked_extract")
    warehouse.publish(written.where(F.size("reasons") == 0).drop("reasons"), "valid_extract")
    warehouse.publish(written.where(F.size("reasons") > 0), "quarantined_extract")
    return written
