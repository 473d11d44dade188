"""Find credentials in texts, scanning every distinct text once per rule version.

Texts are addressed by the SHA-256 of their content.  A ledger in a shared
folder says which rule versions have seen which content, and what they found.
A scan reads only content that some rule version has not seen, whether it is
new or the rule is, and appends to the ledger.  Findings are then joined back to
every row with that content, so old versions and copies cost no further scan.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import membership
from tidemark.llm.skew import SALT, salted
from tidemark.llm.tables import saved, table
from tidemark.session import work_path


class Rule(NamedTuple):
    """What a kind of secret looks like.  A change of the other fields needs a new ``version``."""

    kind: str
    version: int
    pattern: str
    #: A match only counts if this group of it has at least so many characters.
    group: int = 0
    least: int = 1
    any_case: bool = False

    @property
    def name(self) -> str:
        return f"{self.kind}@{self.version}"


RULES = (
    Rule("assign", 1, r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", group=2, least=6, any_case=True),
    Rule("access", 1, r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", 1, r"[0-9a-f]{24,}"),
    Rule("private_key", 1, r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----"),
    Rule("signed_token", 1, r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    Rule("url_password", 1, r"://[^\s/:@]+:[^\s/:@]+@"),
)
_PLACES = "array<struct<rule: string, start: int, end: int>>"
LEDGER = f"content binary, rules array<string>, places {_PLACES}"


def _find(text: str, rule: Rule, pattern: re.Pattern) -> Iterator[dict]:
    """Leftmost matches that don't overlap, in code points; one that is too short is left out, but still takes its place."""
    for match in pattern.finditer(text):
        if match.end(rule.group) - match.start(rule.group) >= rule.least:
            yield {"rule": rule.name, "start": match.start(), "end": match.end()}


def _scanned(contents: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """(content, text, rules) rows, as ledger rows."""
    places = pa.list_(pa.struct([("rule", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = [(r, re.compile(r.pattern, re.ASCII | (re.IGNORECASE if r.any_case else 0))) for r in rules]
        for batch in batches:
            texts, wanted = batch.column(1), batch.column(2).to_pylist()
            found = [[] for _ in wanted]
            for rule, pattern in known:
                # Arrow looks through all texts at once; only those with a match are searched for places.
                matched = pc.match_substring_regex(texts, rule.pattern, ignore_case=rule.any_case)
                for i in pc.indices_nonzero(matched).to_pylist():
                    if rule.name in wanted[i]:
                        found[i] += _find(texts[i].as_py(), rule, pattern)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(found, places)], ["content", "rules", "places"])

    return contents.select("content", "text", "rules").mapInArrow(run, LEDGER)


def update(versions: DataFrame, ledger: str, rules: Sequence[Rule] = RULES, text: str = "text") -> int:
    """Scan what the ledger lacks of the given texts, and return how many distinct contents that was.

    ``ledger`` is a folder that all machines can reach; it is made if it does not
    exist.  If a scan fails, nothing of it counts, and the next one does it again.
    A NULL text is empty.
    """
    spark = versions.sparkSession
    spark.createDataFrame([], LEDGER).write.mode("ignore").parquet(ledger)
    texts = versions.select(F.coalesce(text, F.lit("")).alias("text")).withColumn("content", F.unhex(F.sha2("text", 256)))
    wanted = F.lit([r.name for r in rules])
    seen = spark.read.schema(LEDGER).parquet(ledger).groupBy("content").agg(F.flatten(F.collect_set("rules")).alias("seen"))
    todo = saved(texts.groupBy("content").agg(F.count("*").alias("n")).join(seen, "content", "left")
                 .select("content", F.xxhash64("content").alias("hash"), F.array_except(wanted, F.coalesce("seen", F.array().cast("array<string>"))).alias("rules"))
                 .where(F.size("rules") > 0), "unseen-contents")
    unseen = membership.with_possible(texts.withColumn("hash", F.xxhash64("content")), "hash", todo)
    once = unseen.groupBy("content").agg(F.first("text").alias("text"))  # copies are alike
    _scanned(once.join(todo, "content"), rules).write.mode("append").parquet(ledger)
    return todo.count()


def findings(versions: DataFrame, ledger: str, rules: Sequence[Rule] = RULES, text: str = "text") -> DataFrame:
    """``versions`` with ``secrets``: what the ledger has for their content, by start and then in the order of ``rules``.

    Places count code points, the end exclusive.  A NULL text is empty.  Findings
    of other rules or versions stay in the ledger, but are left out.
    """
    names, kinds = F.lit([r.name for r in rules]), F.lit([r.kind for r in rules])
    places = (versions.sparkSession.read.schema(LEDGER).parquet(ledger).select("content", F.inline("places")).distinct()
              .withColumn("rank", F.array_position(names, F.col("rule")).cast("int")).where("rank > 0")
              .groupBy("content").agg(F.array_sort(F.collect_list(F.struct("start", "rank", "end"))).alias("places")))
    spans = F.transform("places", lambda s: F.struct(F.element_at(kinds, s["rank"]).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    secrets = saved(places.select(F.col("content").alias("__content"), spans.alias("secrets")), "content-secrets")
    addressed = versions.withColumn("__content", F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256)))
    counts = addressed.groupBy("__content").agg(F.count("*").alias("n")).join(secrets, "__content", "left_semi")
    left, right = salted(addressed, secrets, "__content", counts, F.struct(*[c for c in versions.columns if c != text]))
    return left.join(right, ["__content", SALT], "left").drop("__content", SALT).withColumn("secrets", F.coalesce("secrets", F.array().cast("array<struct<kind: string, start: int, end: int>>")))


def secret_report(spark: SparkSession, data_dir: str, ledger: str | None = None) -> DataFrame:
    """Per document: assigned passwords, access keys and long hexadecimal strings, and the places of all secrets."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text")
    ledger = ledger or work_path(spark, "secret-ledger")
    update(documents, ledger)
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    basic = F.filter("secrets", lambda s: s["kind"].isin("assign", "access", "hex"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return findings(documents, ledger).select("doc_id", *(count(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
                                              F.sha2(listed(basic), 256).alias("base_sha256"), listed("secrets").alias("spans"))
