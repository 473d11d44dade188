"""Product catalog: NULL profiles, cleaning, validation, aggregates and derived columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.nested import drop_nested_fields
from tidemark.functions.udfs import halve, lowercase, square
from tidemark.operators.aggregates import aggregate_by, aggregate_by_spec, column_max
from tidemark.operators.quality import (count_nulls_in, drop_null_rows, fill_nulls, null_audit,
                                        null_counts, nulls_per_row, replace_values, validate_non_empty,
                                        validate_numeric)
from tidemark.sources.readers import read_dataset, read_json_multiline

PRODUCT_COLUMNS = ["ProductID", "Name", "ProductNumber", "Color", "StandardCost", "ListPrice", "Size",
                   "Weight", "ProductCategoryID", "ProductModelID", "SellStartDate", "SellEndDate"]

# Coded values and their long forms, per column.
LONG_FORMS = {
    "Color": {"Multi": "Multicolour"},
    "Size": {"S": "Small", "M": "Medium", "L": "Large", "XL": "Extra Large"},
}


def _products(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "product_catalog")


def product_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row with the NULL count of every product column."""
    return null_counts(_products(spark, data_dir))


PRODUCT_NULL_COUNTS_SQL = "SELECT " + ", ".join(
    f"CAST(COUNT(*) - COUNT({c}) AS BIGINT) AS {c}" for c in PRODUCT_COLUMNS) + " FROM product_catalog"


def audit_nulls(spark: SparkSession, data_dir: str,
                tables: tuple[str, ...] = ("product_catalog", "person_names", "movie_titles")) -> DataFrame:
    """NULL counts of every column of several tables as ``(table_name, column_name, null_count)``."""
    return null_audit({t: read_dataset(spark, data_dir, t) for t in tables})


NULL_AUDIT_SQL = """
SELECT 'product_catalog' AS table_name, column_name, CAST(null_count AS BIGINT) AS null_count
FROM (UNPIVOT (SELECT COUNT(*) - COUNT(COLUMNS(*)) FROM product_catalog)
      ON COLUMNS(*) INTO NAME column_name VALUE null_count)
UNION ALL
SELECT 'person_names', column_name, CAST(null_count AS BIGINT)
FROM (UNPIVOT (SELECT COUNT(*) - COUNT(COLUMNS(*)) FROM person_names)
      ON COLUMNS(*) INTO NAME column_name VALUE null_count)
UNION ALL
SELECT 'movie_titles', column_name, CAST(null_count AS BIGINT)
FROM (UNPIVOT (SELECT COUNT(*) - COUNT(COLUMNS(*)) FROM movie_titles)
      ON COLUMNS(*) INTO NAME column_name VALUE null_count)
"""


def product_nulls_per_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of NULL cells in each product row."""
    df = _products(spark, data_dir)
    return nulls_per_row(df).select("ProductID", "null_cells")


PRODUCT_NULLS_PER_ROW_SQL = "SELECT ProductID, CAST(" + " + ".join(
    f"({c} IS NULL)::INTEGER" for c in PRODUCT_COLUMNS) + " AS INTEGER) AS null_cells FROM product_catalog"


def color_null_count(spark: SparkSession, data_dir: str, column: str = "Color") -> DataFrame:
    """NULL count of one named column; an unknown column is an error."""
    return count_nulls_in(_products(spark, data_dir), column)


COLOR_NULL_COUNT_SQL = """
SELECT 'Color' AS column_name, CAST(COUNT(*) - COUNT(Color) AS BIGINT) AS null_count FROM product_catalog
"""


def product_fill_nulls(spark: SparkSession, data_dir: str, value: str = "0") -> DataFrame:
    """NULLs of text columns replaced by ``value``; other columns keep their NULLs."""
    return fill_nulls(_products(spark, data_dir), value)


PRODUCT_FILL_NULLS_SQL = """
SELECT ProductID, COALESCE(Name, '0') AS Name, COALESCE(ProductNumber, '0') AS ProductNumber,
       COALESCE(Color, '0') AS Color, StandardCost, ListPrice, COALESCE(Size, '0') AS Size, Weight,
       ProductCategoryID, ProductModelID, SellStartDate, SellEndDate
FROM product_catalog
"""


def product_drop_null_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product rows without any NULL."""
    return drop_null_rows(_products(spark, data_dir))


PRODUCT_DROP_NULL_ROWS_SQL = "SELECT * FROM product_catalog WHERE COLUMNS(*) IS NOT NULL"


def product_replace_values(spark: SparkSession, data_dir: str, mapping=None) -> DataFrame:
    """Colour and size with coded values replaced by their long forms."""
    mapping = mapping or LONG_FORMS
    return replace_values(_products(spark, data_dir).select("ProductID", "Color", "Size"), mapping)


PRODUCT_REPLACE_VALUES_SQL = """
SELECT ProductID,
       CASE Color WHEN 'Multi' THEN 'Multicolour' ELSE Color END AS Color,
       CASE Size WHEN 'S' THEN 'Small' WHEN 'M' THEN 'Medium' WHEN 'L' THEN 'Large'
                 WHEN 'XL' THEN 'Extra Large' ELSE Size END AS Size
FROM product_catalog
"""


def size_numeric_validation(spark: SparkSession, data_dir: str, columns=("Size",)) -> DataFrame:
    """Per column: unsigned decimal values, other values and NULLs."""
    return validate_numeric(_products(spark, data_dir), list(columns))


SIZE_NUMERIC_SQL = """
SELECT 'Size' AS column_name,
       CAST(COUNT(*) FILTER (WHERE regexp_full_match(Size, '[0-9]+(\\.[0-9]+)?')) AS BIGINT) AS numeric,
       CAST(COUNT(*) FILTER (WHERE NOT regexp_full_match(Size, '[0-9]+(\\.[0-9]+)?')) AS BIGINT) AS non_numeric,
       CAST(COUNT(*) FILTER (WHERE Size IS NULL) AS BIGINT) AS nulls
FROM product_catalog
"""


def size_non_empty_validation(spark: SparkSession, data_dir: str, columns=("Size",)) -> DataFrame:
    """Per column: empty strings, NULLs and other values."""
    return validate_non_empty(_products(spark, data_dir), list(columns))


SIZE_NON_EMPTY_SQL = """
SELECT 'Size' AS column_name,
       CAST(COUNT(*) FILTER (WHERE length(Size) = 0) AS BIGINT) AS empty,
       CAST(COUNT(*) FILTER (WHERE Size IS NULL) AS BIGINT) AS nulls,
       CAST(COUNT(*) FILTER (WHERE length(Size) > 0) AS BIGINT) AS filled
FROM product_catalog
"""


def max_list_price(spark: SparkSession, data_dir: str, column: str = "ListPrice") -> DataFrame:
    """Largest value of one numeric column; missing and text columns are refused."""
    return column_max(_products(spark, data_dir), column)


MAX_LIST_PRICE_SQL = "SELECT 'ListPrice' AS column_name, MAX(ListPrice) AS max_value FROM product_catalog"

MODEL_KEYS = ["ProductModelID", "Color", "ProductCategoryID"]


def cost_price_by_model(spark: SparkSession, data_dir: str, as_spec: bool = False) -> DataFrame:
    """Minimum standard cost and average list price per model, colour and category.

    ``as_spec`` states the aggregates as a column-to-function map instead of
    expressions; both give the same rows.
    """
    df = _products(spark, data_dir)
    if as_spec:
        out = aggregate_by_spec(df, MODEL_KEYS, {"StandardCost": "min", "ListPrice": "avg"},
                                {"StandardCost": "min_standard_cost", "ListPrice": "avg_list_price"})
    else:
        out = aggregate_by(df, MODEL_KEYS, F.min("StandardCost").alias("min_standard_cost"),
                           F.avg("ListPrice").alias("avg_list_price"))
    return out.withColumn("avg_list_price", F.col("avg_list_price").cast("double"))


COST_PRICE_BY_MODEL_SQL = """
SELECT ProductModelID, Color, ProductCategoryID, MIN(StandardCost) AS min_standard_cost,
       CAST(AVG(ListPrice) AS DOUBLE) AS avg_list_price
FROM product_catalog GROUP BY ProductModelID, Color, ProductCategoryID
"""


CATEGORY_SUMMARY = {"ListPrice": "max", "StandardCost": "min", "Weight": "avg", "Color": "count"}
SUMMARY_FUNCTIONS = {"min", "max", "avg", "sum", "count"}


def category_report(spark: SparkSession, data_dir: str, keys: tuple[str, ...] = ("ProductCategoryID",),
                    summary: dict[str, str] | None = None) -> DataFrame:
    """Products per category, summarised by a map from column to function.

    Each entry gives one column, such as ``max_ListPrice``.  Unknown columns
    and functions are refused; an average is a double.
    """
    summary = CATEGORY_SUMMARY if summary is None else summary
    df = _products(spark, data_dir)
    unknown = sorted({*keys, *summary} - set(df.columns)) + sorted(set(summary.values()) - SUMMARY_FUNCTIONS)
    if unknown:
        raise ValueError(f"unknown columns or functions: {', '.join(unknown)}")
    values = {f"{fn}_{c}": fn for c, fn in summary.items()}
    inputs = [(F.col(c).cast("double") if fn == "avg" else F.col(c)).alias(f"{fn}_{c}") for c, fn in summary.items()]
    return aggregate_by_spec(df.select(*keys, *inputs), keys, values, {name: name for name in values})


CATEGORY_REPORT_SQL = """
SELECT ProductCategoryID, MAX(ListPrice) AS max_ListPrice, MIN(StandardCost) AS min_StandardCost,
       AVG(CAST(Weight AS DOUBLE)) AS avg_Weight, COUNT(Color) AS count_Color
FROM product_catalog GROUP BY ProductCategoryID
"""


def derived_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Squared id, halved id and lower-cased colour, safe for NULLs and large ids."""
    df = _products(spark, data_dir)
    return df.select("ProductID", square("ProductID").alias("id_squared"),
                     halve("ProductID").alias("id_divided"), lowercase("Color").alias("lower_color"))


DERIVED_COLUMNS_SQL = """
SELECT ProductID, CAST(ProductID AS BIGINT) * CAST(ProductID AS BIGINT) AS id_squared,
       ProductID / 2 AS id_divided, lower(Color) AS lower_color
FROM product_catalog
"""


def nested_documents(spark: SparkSession, path: str) -> DataFrame:
    """Whole-file JSON product documents: details promoted to columns, pricing without cost."""
    docs = read_json_multiline(spark, path)
    return docs.select(
        F.col("ProductID").cast("long").alias("ProductID"),
        F.col("details.Name").alias("Name"),
        F.col("details.ProductNumber").alias("ProductNumber"),
        F.col("details.Color").cast("string").alias("Color"),
        drop_nested_fields(
            F.col("details.pricing").withField("ListPrice",
                                               F.col("details.pricing.ListPrice").cast("double")),
            "StandardCost").alias("pricing"),
    )

