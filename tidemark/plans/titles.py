"""The film warehouse table: one row per title, from titles, ratings, credits and people."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.distance import distances_from
from tidemark.sources.writers import save_table

DIRECTOR = "director"
CAST = ("actor", "actress")


def title_crew(credits: DataFrame, people: DataFrame) -> DataFrame:
    """Per title with known people: its ``directors`` in credit order, and the size of its cast.

    A person counts once per title, however often they are credited.
    """
    role = F.col("category")
    persons = (credits.where(role.isin(DIRECTOR, *CAST)).groupBy("imdb_title_id", "imdb_name_id")
               .agg(F.max(role == DIRECTOR).alias("directs"), F.min(F.when(role == DIRECTOR, F.col("ordering"))).alias("place"),
                    F.max(role.isin(*CAST)).alias("acts")))
    known = persons.join(people.select("imdb_name_id", "name").dropDuplicates(["imdb_name_id"]), "imdb_name_id")
    directors = F.collect_list(F.when(F.col("directs"), F.struct("place", "imdb_name_id", "name")))
    return known.groupBy("imdb_title_id").agg(F.transform(F.array_sort(directors), lambda d: d["name"]).alias("directors"),
                                              F.count_if("acts").alias("cast_size"))


def title_mart(titles: DataFrame, ratings: DataFrame, credits: DataFrame, people: DataFrame) -> DataFrame:
    """One row per title with its release year, genres, rating, directors and size of cast.

    The year is the last four characters of ``year``, if they are digits.  Titles
    without a rating or credits stay.  Repeated ratings are copies.
    """
    rating = ratings.select("imdb_title_id", "weighted_average_vote", "total_votes").dropDuplicates(["imdb_title_id"])
    year = F.when(F.col("year").rlike(r"[0-9]{4}\z"), F.substring("year", -4, 4).cast("int"))
    genres = F.filter(F.transform(F.split("genre", ","), lambda g: F.trim(g)), lambda g: g != "")
    return (titles.join(rating, "imdb_title_id", "left").join(title_crew(credits, people), "imdb_title_id", "left")
            .select("imdb_title_id", "title", year.alias("release_year"), genres.alias("genres"), "duration", "weighted_average_vote", "total_votes",
                    F.coalesce("directors", F.array().cast("array<string>")).alias("directors"), F.coalesce("cast_size", F.lit(0)).alias("cast_size")))


def build_title_mart(titles: DataFrame, ratings: DataFrame, credits: DataFrame, people: DataFrame, table: str) -> DataFrame:
    """Write the film warehouse table as ``table`` and read it."""
    save_table(title_mart(titles, ratings, credits, people), table)
    return titles.sparkSession.table(table)


def people_distance(credits: DataFrame, people: DataFrame, start: str | None = None) -> DataFrame:
    """Degrees of separation: how many shared titles lie between ``start`` and everybody who can be reached.

    By default ``start`` is the person credited to the most titles, the least id of several.
    """
    if start is None:
        titles = credits.select("imdb_title_id", "imdb_name_id").dropna().distinct().groupBy("imdb_name_id").count()
        busiest = titles.orderBy(F.desc("count"), "imdb_name_id").first()
        start = busiest and busiest["imdb_name_id"]
    found = distances_from(credits, "imdb_title_id", "imdb_name_id", start).where("imdb_name_id is not null")
    return found.join(people.select("imdb_name_id", "name"), "imdb_name_id", "left").select("imdb_name_id", "name", "distance")
