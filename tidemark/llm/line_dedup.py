"""Drop lines that repeat an earlier line of the corpus, exactly or but for one word.

Lines within one word edit of each other share a deletion variant: the line
with one word left out.  Variants are hashed and joined as keys, so no two
lines are compared unless they share one, and each group of equal variants is
reduced to its earliest line first.  A line can only have a partner if one half
of it occurs in another line as well; only such lines get variants.

Everything here is a DataFrame expression; no text leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.llm import membership
from tidemark.llm.tables import ROW_KEY, row_key, saved, table

#: Unless told otherwise, shorter lines (in characters without outer white space) always stay.
MIN_CHARS = 10
#: Unless told otherwise, lines with fewer words go only if they repeat exactly: in them, one word is over a tenth of what they say.
MIN_WORDS = 10
DROPPED = "dropped_lines"


def _lines(documents: DataFrame, min_chars: int) -> DataFrame:
    """Lines with their place: ``at`` orders them by document id, then by line number."""
    line = F.posexplode(F.split(F.col("text"), "\n")).alias("number", "line")
    lines = documents.select("doc_id", F.xxhash64(ROW_KEY).alias("row"), line).withColumn("line", F.btrim("line"))
    return (lines.where(F.length("line") >= min_chars)
            .select(F.struct("doc_id", "row", "number").alias("at"), F.xxhash64("line").alias("hash"), "line"))


def _half_keys(words: Column, min_words: int) -> Column:
    """Hashes of the outer halves that a line shares with any line within one word edit.

    The edit leaves a run of half the shorter line's words in place at one end;
    a line of even length can be the longer one, and so also gives its shorter halves.
    """
    size = F.size(words)
    half = F.floor(size / 2).cast("int")
    shorter = F.when(size % 2 == 0, half - 1).otherwise(half)
    keys = [F.xxhash64(F.lit(end), n, F.slice(words, F.lit(1) if end == "first" else size - n + 1, n))
            for n in (half, shorter) for end in ("first", "last")]
    return F.when(size >= min_words - 1, F.array_distinct(F.array(*keys)))


def _variants(texts: DataFrame) -> DataFrame:
    """Every line as itself (``whole``) and with one word left out, as hashes.

    A ``longer`` variant equals the shorter line that it turns into; ``equal``
    ones, which also tell the word's place, meet where one word was replaced.
    A line's hash combines those of its words at their places, so a variant
    costs the same in a line of any length.
    """
    line = Window.partitionBy("place")
    before, after = (line.orderBy("i").rowsBetween(*rows) for rows in (
        (Window.unboundedPreceding, -1), (1, Window.unboundedFollowing)))
    words = (texts.select("place", "line").repartition("place")
             .select("place", F.posexplode(F.split("line", " ")).alias("i", "word"))
             .select("place", "i", F.xxhash64("i", "word").alias("here"), F.xxhash64(F.col("i") - 1, "word").alias("moved"))
             .withColumns({"whole": F.bit_xor("here").over(line),
                           "longer": F.coalesce(F.bit_xor("here").over(before), F.lit(0)).bitwiseXOR(
                               F.coalesce(F.bit_xor("moved").over(after), F.lit(0)))}))
    replaced = F.xxhash64(F.col("whole").bitwiseXOR(F.col("here")), "i")
    return (words.select("place", "i", F.explode(F.create_map(
        F.lit("w"), "whole", F.lit("l"), "longer", F.lit("e"), replaced)).alias("kind", "key"))
        .where("kind <> 'w' or i = 0").drop("i"))


def _one_edit_apart(a: Column, b: Column) -> Column:
    """Whether two lists of words differ by one word inserted, deleted or replaced."""
    same = F.zip_with(a, b, lambda x, y: x.eqNullSafe(y))
    at = F.coalesce(F.nullif(F.array_position(same, F.lit(False)), F.lit(0)).cast("int"), F.size(same))
    rest = lambda words, start: F.slice(words, start, F.size(words) + 1)
    return ((rest(a, at + 1) == rest(b, at + 1)) | (rest(a, at + 1) == rest(b, at)) | (rest(a, at) == rest(b, at + 1)))


def _near_repeats(lines: DataFrame, distinct: DataFrame, min_words: int) -> DataFrame:
    """Hashes of lines that are one word edit away from an earlier line."""
    keys = distinct.select("hash", F.explode("halves").alias("key"))
    shared = saved(keys.groupBy("key").agg(F.min("hash").alias("low"), F.max("hash").alias("high"))
                   .where("low <> high").select("key"), "shared-halves")
    candidates = saved(membership.with_possible(keys, "key", shared).join(shared, "key").select("hash").distinct(), "near-lines")
    firsts = membership.with_possible(distinct.select("hash", "first"), "hash", candidates).join(candidates, "hash")
    texts = (membership.with_possible(lines, "hash", candidates).join(firsts, "hash").where(F.col("at") == F.col("first"))
             .groupBy("hash", "first").agg(F.min("line").alias("line")).orderBy("first", "hash"))
    texts = saved(texts.select("hash", "line", F.monotonically_increasing_id().alias("place")), "near-line-texts")  # in corpus order

    variants = _variants(texts)
    groups = saved(variants.groupBy("key").agg(
        *(F.min(F.when(F.col("kind") == kind, F.col("place"))).alias(kind) for kind in ("w", "l", "e")),
        F.min("place").alias("low"), F.max("place").alias("high")).where("low <> high").drop("low", "high"), "equal-variants")
    earliest = F.when(F.col("kind") == "w", F.col("l")).when(F.col("kind") == "l", F.col("w")).otherwise(F.col("e"))
    pairs = (membership.with_possible(variants, "key", groups).join(groups, "key").select("place", earliest.alias("other"))
             .where("other < place").groupBy("place").agg(F.min("other").alias("other")))
    words = F.split("line", " ")
    own, other = texts.select("place", "hash", words.alias("a")), texts.select(F.col("place").alias("other"), words.alias("b"))
    return (pairs.join(own, "place").join(other, "other").where(_one_edit_apart(F.col("a"), F.col("b")))
            .where(F.least(F.size("a"), F.size("b")) >= min_words - 1).select("hash"))


def repeated_lines(documents: DataFrame, min_chars: int = MIN_CHARS, min_words: int = MIN_WORDS) -> DataFrame:
    """(``row``, ``dropped``): for rows with such lines, the numbers (from 0) of the lines to drop.

    ``documents`` has ``doc_id``, ``text`` and the key of ``row_key``.  Lines are
    judged on the input: a line goes if any earlier line is equal or one word edit away.
    """
    if min_words < 4:
        raise ValueError("min_words has to be 4 at least: halves of shorter lines tell nothing")
    lines = _lines(documents, min_chars)
    skeleton = saved(lines.withColumn("words", F.split("line", " "))
                     .select("at", "hash", _half_keys(F.col("words"), min_words).alias("halves")), "line-hashes")
    distinct = saved(skeleton.groupBy("hash").agg(F.min("at").alias("first"), F.count("*").alias("n"),
                                                  F.first("halves").alias("halves")), "distinct-lines")
    near = _near_repeats(lines, distinct, min_words).withColumn("near", F.lit(True))
    repeated = (distinct.select("hash", "first", "n").join(near, "hash", "left")
                .where((F.col("n") > 1) | F.col("near")).select("hash", "first", "near"))
    return (skeleton.select("at", "hash").join(repeated, "hash").where((F.col("at") > F.col("first")) | F.col("near"))
            .groupBy(F.col("at.row").alias("row")).agg(F.array_sort(F.collect_set("at.number")).alias("dropped")))


def _cut(keyed: DataFrame, dropped: DataFrame) -> DataFrame:
    """Rows with their key, without the lines in ``dropped``, whose other columns are added."""
    dropped = dropped.withColumnsRenamed({"row": "__row", "dropped": DROPPED})
    joined = keyed.join(dropped, F.xxhash64(ROW_KEY) == F.col("__row"), "left").drop(ROW_KEY, "__row")
    kept = F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains(DROPPED, i))
    return joined.withColumns({"text": F.when(F.col(DROPPED).isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")),
                               DROPPED: F.coalesce(DROPPED, F.array().cast("array<int>"))})


def without_repeated_lines(documents: DataFrame, min_chars: int = MIN_CHARS, min_words: int = MIN_WORDS) -> DataFrame:
    """The documents with repeated lines cut out of ``text``, and ``dropped_lines``: their numbers.

    The earliest of equal or nearly equal lines stays, by ``doc_id`` (NULL
    first) and line number.  Rows with equal id and text keep the same lines.  NULL and
    empty texts stay as they are; a text may lose all of its lines.  Lines under
    ``min_chars`` always stay, and those under ``min_words`` go only if they repeat exactly.
    """
    keyed = documents.withColumn(ROW_KEY, row_key(documents))
    return _cut(keyed, repeated_lines(keyed, min_chars, min_words))


def _with_new_short_lines(documents: DataFrame) -> DataFrame:
    """(``row``): rows that are the first to hold some line that is too short to be cut."""
    lines = F.transform(F.split("text", "\n"), lambda line: F.btrim(line))
    short = F.filter(lines, lambda line: (F.length(line) < MIN_CHARS) & line.rlike(r"\S"))
    return (documents.select(F.struct("doc_id", F.xxhash64(ROW_KEY).alias("row")).alias("at"), F.explode(F.array_distinct(short)).alias("line"))
            .groupBy("line").agg(F.min("at").alias("first")).select("first.row").distinct())


def without_repeated_text(documents: DataFrame) -> DataFrame:
    """As ``without_repeated_lines``, but documents that only had repeated lines go as a whole.

    Short lines are never cut, so a copy would leave them behind.  A document that
    lost lines stays if it still has a longer line, or a short one that no earlier document has.
    """
    keyed = documents.withColumn(ROW_KEY, row_key(documents))
    new = _with_new_short_lines(keyed).withColumn("__new", F.lit(True))
    left = _cut(keyed, repeated_lines(keyed).join(new, "row", "left"))
    long = F.exists(F.split("text", "\n"), lambda line: (F.length(F.btrim(line)) >= MIN_CHARS) & line.rlike(r"\S"))
    return left.where((F.size(DROPPED) == 0) | long | F.col("__new")).drop("__new")


def line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how many lines went, how many stayed, and a digest of the text that is left."""
    kept = without_repeated_lines(table(spark, data_dir, "documents").select("doc_id", "text"))
    n = F.size(F.split(F.coalesce("text", F.lit("")), "\n"))
    return kept.select("doc_id", F.size(DROPPED).alias("n_dropped"), DROPPED,
                       F.when(F.coalesce("text", F.lit("")) == "", 0).otherwise(n).alias("n_kept"),
                       F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))
