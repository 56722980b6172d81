"""Bronze-to-silver row rules: names, charges, label, flag and text values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from attrition.functions import columns as C


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Rename every column by ``normalize_name``; fail when two names collide."""
    names = [C.normalize_name(n) for n in df.columns]
    seen: dict[str, str] = {}
    for old, new in zip(df.columns, names):
        if new in seen:
            raise ValueError(f"columns {seen[new]!r} and {old!r} both normalize to {new!r}")
        seen[new] = old
    return df.toDF(*names)


def clean_string_values(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Trim every string value and turn blank text into NULL; other types pass."""
    targets = set(columns) if columns is not None else {
        f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)
    }
    return df.select(*[C.clean_text(c).alias(c) if c in targets else F.col(c) for c in df.columns])


def silver_rows(
    df: DataFrame,
    total: str = "totalcharges",
    label: str = "churn",
    flag: str = "seniorcitizen",
) -> DataFrame:
    """The silver row rules on an export: names normalized, charges parsed
    and filled with 0, label encoded 1/0, senior flag decoded Yes/No. Column
    order is kept; every other column passes unchanged."""
    named = normalize_column_names(df)
    replaced = {
        total: C.parse_decimal_filled(total).alias(total),
        label: C.encode_label(label).alias(label),
        flag: C.decode_flag(flag).alias(flag),
    }
    return named.select(*[replaced.get(c, F.col(c)) for c in named.columns])


def parse_total_charges(df: DataFrame, key: str = "customerID", text: str = "TotalCharges") -> DataFrame:
    parsed = C.parse_decimal(text)
    return df.select(
        F.col(key).alias("customerid"),
        F.col(text).alias("totalcharges_text"),
        parsed.alias("totalcharges"),
        F.coalesce(parsed, F.lit(0.0)).alias("totalcharges_filled"),
    )


def encode_churn_label(df: DataFrame, key: str = "customerID", label: str = "Churn") -> DataFrame:
    return df.select(
        F.col(key).alias("customerid"),
        F.col(label).alias("churn_text"),
        C.encode_label(label).alias("churn"),
    )


def decode_senior_flag(df: DataFrame, key: str = "customerID", flag: str = "SeniorCitizen") -> DataFrame:
    return df.select(
        F.col(key).alias("customerid"),
        F.col(flag).alias("senior_raw"),
        C.decode_flag(flag).alias("seniorcitizen"),
    )


def rows_missing_charges(df: DataFrame, text: str = "TotalCharges") -> DataFrame:
    """Rows whose charges text is NULL or not a decimal number."""
    return df.where(C.parse_decimal(text).isNull())


def dedupe_rows(df: DataFrame) -> DataFrame:
    """One row per distinct row; NULL equals NULL and NaN equals NaN.

    A hash aggregate with map-side combine, so a key that holds a third of
    the rows is reduced before the shuffle.
    """
    return df.distinct()


# The one spelling of each category value, whatever its case.
SPELLINGS = [
    "Female", "Male", "Yes", "No", "No phone", "No internet", "Fiber", "DSL",
    "Monthly", "One year", "Two year", "E-check", "Mail check", "Bank transfer", "Card",
]
# Other texts for these values, in lower case, by column.
SHORT_FORMS = {
    "gender": {"f": "Female", "m": "Male"},
    "Churn": {"y": "Yes", "1": "Yes", "n": "No", "0": "No"},
    "Contract": {"month-to-month": "Monthly"},
}


def standard_spelling(column: str) -> Column:
    """Trimmed text; blank becomes NULL, and a known category value takes its one spelling."""
    known = {s.lower(): s for s in SPELLINGS} | SHORT_FORMS.get(column, {})
    text = C.clean_text(column)
    pairs = F.create_map(*[F.lit(x) for pair in known.items() for x in pair])
    return F.coalesce(F.try_element_at(pairs, F.lower(text)), text)


def standardize(df: DataFrame) -> DataFrame:
    """Export rows with one spelling for ids and category values, repeated rows dropped."""
    categories = [f.name for f in df.schema.fields if f.dataType.typeName() == "string" and f.name not in ("customerID", "TotalCharges")]
    changed = {c: standard_spelling(c) for c in categories} | {"customerID": F.upper(F.trim("customerID"))}
    return df.withColumns(changed).distinct()
