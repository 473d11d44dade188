"""Flight route counts: busiest routes and the command-line threshold filter.

Run as an application::

    spark-submit -m tidemark.plans.flights INPUT_CSV OUTPUT_CSV [THRESHOLD]
    python -m tidemark.plans.flights INPUT_CSV OUTPUT_CSV [THRESHOLD]
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.columns import conform_to_schema, filter_above
from tidemark.sources.readers import read_csv_inferred, read_dataset
from tidemark.sources.writers import write_csv

# The route record: destination, origin and a 64-bit flight count.
ROUTE_SCHEMA = "DEST_COUNTRY_NAME string, ORIGIN_COUNTRY_NAME string, count bigint"
DEFAULT_THRESHOLD = 150


def routes_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """All routes from busiest to least busy, NULL counts last."""
    # Route names break ties, so a very common count can span several sort ranges.
    return read_dataset(spark, data_dir, "flight_routes").orderBy(
        F.col("count").desc_nulls_last(), F.col("DEST_COUNTRY_NAME").asc_nulls_first(),
        F.col("ORIGIN_COUNTRY_NAME").asc_nulls_first())


ROUTES_BY_COUNT_SQL = """
SELECT DEST_COUNTRY_NAME, ORIGIN_COUNTRY_NAME, count FROM flight_routes ORDER BY count DESC NULLS LAST
"""


def routes_above(spark: SparkSession, input_path: str, output_path: str | None,
                 threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Read route CSV, bind it to the route record, keep counts above ``threshold``, write CSV.

    The output CSV has a header; writing fails if the target exists.
    """
    routes = conform_to_schema(read_csv_inferred(spark, input_path), ROUTE_SCHEMA)
    busy = filter_above(routes, "count", threshold)
    if output_path is not None:
        write_csv(busy, output_path)
    return busy



def main(argv: list[str] | None = None) -> int:
    """Command-line entry point: ``INPUT_CSV OUTPUT_CSV [THRESHOLD]``."""
    args = list(sys.argv[1:] if argv is None else argv)
    if len(args) not in (2, 3):
        print(__doc__, file=sys.stderr)
        return 2
    spark = SparkSession.builder.appName("flight-routes").getOrCreate()
    threshold = int(args[2]) if len(args) == 3 else DEFAULT_THRESHOLD
    routes_above(spark, args[0], args[1], threshold)
    return 0


if __name__ == "__main__":
    sys.exit(main())
