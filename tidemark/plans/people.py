"""Film people and titles: cleaning, enrichment and simple profiles."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.temporal import (age_in_years, as_utc_instant, parse_bare_year, parse_date,
                                         stamp_run_epoch, years_since)
from tidemark.functions.text import convert_length, parse_amount
from tidemark.operators.aggregates import count_by, first_token_counts
from tidemark.operators.columns import drop_columns, rename_pascal_case
from tidemark.operators.quality import drop_null_rows
from tidemark.sources.readers import read_dataset

# Default run time of the enrichment jobs, so repeated runs agree.
RUN_TIME = "2026-03-01 12:00"
RUN_EPOCH = int(as_utc_instant(RUN_TIME).timestamp())
RUN_DATE = as_utc_instant(RUN_TIME).date().isoformat()


def with_heights(df: DataFrame, col: str = "height") -> DataFrame:
    """Add ``height_in`` and ``height_ft`` from centimetres."""
    return df.withColumns({"height_in": convert_length(col, "in"), "height_ft": convert_length(col, "ft")})


def enrich_people(people: DataFrame, run_time: str | _dt.datetime = RUN_TIME) -> DataFrame:
    """Run stamps, heights, parsed birth and death dates and age; text columns dropped; by name."""
    t = as_utc_instant(run_time)
    out = drop_columns(people, "bio", "death_details")
    out = stamp_run_epoch(out, t).withColumn("run_date", F.lit(t.date()))
    out = with_heights(out).withColumns({
        "birth": parse_date("date_of_birth"),
        "death": parse_date("date_of_death"),
    })
    out = out.withColumn("age", age_in_years("birth", "death", F.lit(t.date())))
    # The unique id breaks ties, so a very common name can span several sort ranges.
    return out.orderBy(F.col("name").asc_nulls_first(), F.col("imdb_name_id").asc_nulls_first())


def people_enrichment(spark: SparkSession, data_dir: str, run_time: str = RUN_TIME) -> DataFrame:
    """The enriched people table."""
    return enrich_people(read_dataset(spark, data_dir, "person_names"), run_time)


def _months_sql(e: str, b: str) -> str:
    return (f"((year({e}) - year({b})) * 12 + month({e}) - month({b}) + CASE "
            f"WHEN day({e}) = day(last_day({e})) AND day({b}) = day(last_day({b})) THEN 0.0 "
            f"ELSE (day({e}) - day({b})) / 31.0 END)")


def _date_sql(c: str) -> str:
    return (f"COALESCE(CAST(try_strptime({c}, '%d.%m.%Y') AS DATE), "
            f"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}') THEN make_date(CAST({c} AS INTEGER), 1, 1) END)")


PEOPLE_ENRICHMENT_SQL = f"""
WITH p AS (
  SELECT *, {_date_sql('date_of_birth')} AS birth, {_date_sql('date_of_death')} AS death
  FROM person_names
)
SELECT imdb_name_id, name, birth_name, height, date_of_birth, place_of_birth, date_of_death,
       spouses, divorces, children,
       CAST({RUN_EPOCH} AS BIGINT) AS run_epoch, DATE '{RUN_DATE}' AS run_date,
       height / 2.54 AS height_in, height / 30.48 AS height_ft, birth, death,
       CAST(CASE WHEN birth IS NULL THEN NULL
                 WHEN death IS NOT NULL THEN floor({_months_sql('death', 'birth')} / 12)
                 ELSE round({_months_sql(f"DATE '{RUN_DATE}'", 'birth')} / 12) END AS INTEGER) AS age
FROM p
ORDER BY name NULLS FIRST
"""


def first_name_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """People per first name (text before the first space), most common first."""
    return first_token_counts(read_dataset(spark, data_dir, "person_names"), "name")


FIRST_NAME_SQL = """
SELECT split_part(name, ' ', 1) AS firstName, COUNT(*) AS count
FROM person_names GROUP BY 1 ORDER BY count DESC, firstName
"""


def pascal_case_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The people table with every column renamed to Pascal case."""
    return rename_pascal_case(read_dataset(spark, data_dir, "person_names"))


PASCAL_CASE_SQL = """
SELECT imdb_name_id AS ImdbNameId, name AS Name, birth_name AS BirthName, height AS Height,
       bio AS Bio, date_of_birth AS DateOfBirth, place_of_birth AS PlaceOfBirth,
       death_details AS DeathDetails, date_of_death AS DateOfDeath, spouses AS Spouses,
       divorces AS Divorces, children AS Children
FROM person_names
"""


def count_by_divorces(spark: SparkSession, data_dir: str) -> DataFrame:
    """People per number of divorces (NULL is a group)."""
    return count_by(read_dataset(spark, data_dir, "person_names"), "divorces")


COUNT_BY_DIVORCES_SQL = "SELECT divorces, COUNT(*) AS count FROM person_names GROUP BY divorces"


def height_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heights in centimetres, inches and feet."""
    return with_heights(read_dataset(spark, data_dir, "person_names").select("imdb_name_id", "height"))


HEIGHT_UNITS_SQL = """
SELECT imdb_name_id, height, height / 2.54 AS height_in, height / 30.48 AS height_ft FROM person_names
"""


def enrich_movies(movies: DataFrame, run_time: str | _dt.datetime = RUN_TIME) -> DataFrame:
    """Run epoch, publication year as a date, years since it, numeric budget; incomplete rows dropped."""
    t = as_utc_instant(run_time)
    out = stamp_run_epoch(movies, t).withColumn("publishing_year", parse_bare_year("year"))
    out = out.withColumns({
        "years_since": years_since("publishing_year", F.lit(t.date())),
        "budget_amount": parse_amount("budget"),
    })
    return drop_null_rows(out)


def movies_enrichment(spark: SparkSession, data_dir: str, run_time: str = RUN_TIME) -> DataFrame:
    """The enriched, complete movie titles."""
    return enrich_movies(read_dataset(spark, data_dir, "movie_titles"), run_time)


MOVIES_ENRICHMENT_SQL = f"""
WITH m AS (
  SELECT *, CAST({RUN_EPOCH} AS BIGINT) AS run_epoch,
         CASE WHEN regexp_full_match(year, '[0-9]{{4}}') THEN make_date(CAST(year AS INTEGER), 1, 1) END
           AS publishing_year,
         TRY_CAST(NULLIF(regexp_replace(budget, '[^0-9]', '', 'g'), '') AS BIGINT) AS budget_amount
  FROM movie_titles
), e AS (
  SELECT imdb_title_id, title, original_title, year, date_published, genre, duration, country,
         language, director, budget, description, run_epoch, publishing_year,
         CAST(round({_months_sql(f"DATE '{RUN_DATE}'", 'publishing_year')} / 12) AS INTEGER) AS years_since,
         budget_amount
  FROM m
)
SELECT * FROM e
WHERE COLUMNS(*) IS NOT NULL
"""


def budget_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Money texts reduced to their digits as whole numbers."""
    mv = read_dataset(spark, data_dir, "movie_titles")
    return mv.select("imdb_title_id", "budget", parse_amount("budget").alias("budget_amount"))


BUDGET_AMOUNTS_SQL = """
SELECT imdb_title_id, budget,
       TRY_CAST(NULLIF(regexp_replace(budget, '[^0-9]', '', 'g'), '') AS BIGINT) AS budget_amount
FROM movie_titles
"""
