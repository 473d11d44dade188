"""Link documents whose sets of word shingles have a high Jaccard similarity.

Shingles have one global order, in which frequent ones come last.  Two similar sets must agree early in that order, so only a prefix of
each set is indexed: rare shingles as they are, and frequent ones, of which many
sets have some, as pairs.  As a pair says less about what is missing, frequent
shingles are dealt into classes, and the prefix is extended until its shingles
and pairs cover every way in which two similar sets can differ.

Documents with the same set are one node.  Nodes that share an index key are
first compared with one of them, the hub, which connects groups of copies without
comparing all their members; nodes of a key that are still apart are then
compared with each other, so no link between components is missed.

Before two sets are compared, the sizes of 64 parts of them are: these bound
what the sets can share, and tell most unlike documents with a common passage
apart.  Only pairs that can be similar by this bound ever become rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import membership, spans
from tidemark.llm.components import components
from tidemark.llm.skew import SALT, salted
from tidemark.llm.tables import ROW_KEY, row_key, saved, table

#: A shingle is frequent if it occurs more often than this in all documents.
OFTEN = 32
_FREQUENT_BIT = np.uint64(1 << 63)
_PARTS = 64
_FULL = 65_535
#: Sets with so many shingles get one more class of frequent shingles.
_PER_CLASS = 16
_BLOCK_NODES = 2_048
_COUNT_AT_ONCE = 8 << 20
_GROUP_BYTES = 8 << 20
_MAX_BITS = 30


class _Frequent(NamedTuple):
    """A bitmap of frequent shingles, of 128 MB at most; where it takes a rare one for frequent, it does so in all sets."""

    marks: np.ndarray
    bits: int


def _frequent_shingles(documents: DataFrame, text: str, size: int) -> _Frequent:
    """Count all shingles: tasks exchange sorted runs of them, cut into ranges that grow in number with the texts."""
    limit = OFTEN
    groups = 1 + (documents.select(F.sum(F.octet_length(text))).first()[0] or 0) // _GROUP_BYTES

    def counted(held: list[np.ndarray]) -> pa.RecordBatch:
        found, n = np.unique(np.concatenate(held), return_counts=True)
        group = (found >> np.uint64(32)) * np.uint64(groups) >> np.uint64(32)
        own = np.unique(group)
        cuts = np.searchsorted(group, own)[1:]
        packed = lambda values: pa.array([x.tobytes() for x in np.split(values, cuts)] if len(own) else [], pa.binary())
        return pa.RecordBatch.from_arrays([pa.array(own.astype(np.int64)), packed(found), packed(np.minimum(n, _FULL).astype(np.uint16))],
                                          ["range", "shingles", "counts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, read = [], 0
        for batch in batches:
            for chunk in spans.chunks(batch.column(0)):
                held.append(spans.gram_hashes(spans.words(chunk, spans.NOT_SPACE).hash, size))
                read += len(chunk.data)
                if read >= _COUNT_AT_ONCE:
                    yield counted(held)
                    held, read = [], 0
        if held:
            yield counted(held)

    def frequent(runs: pa.Table) -> pa.Table:
        found, n = (np.frombuffer(b"".join(runs.column(c).to_pylist()), kind) for c, kind in (("shingles", np.uint64), ("counts", np.uint16)))
        order = np.argsort(found)
        found = found[order]
        opens = np.flatnonzero(np.append(True, found[1:] != found[:-1]))
        return pa.table({"shingle": found[opens][np.add.reduceat(n[order].astype(np.int64), opens) > limit].view(np.int64)})

    often = saved(documents.select(text).mapInArrow(run, "range bigint, shingles binary, counts binary")
                  .groupBy("range").applyInArrow(frequent, "shingle bigint"), "frequent-shingles")
    bits = min(_MAX_BITS, max(membership.BITS, (8 * often.count()).bit_length()))
    return _Frequent(membership.bitmap(often, "shingle", bits), bits)


def _sets(chunk: spans.Chunk, size: int, frequent: _Frequent) -> Iterator[np.ndarray]:
    """The sorted shingles of each text; frequent ones have the highest bit set."""
    words = spans.words(chunk, spans.NOT_SPACE)
    grams = spans.gram_hashes(words.hash, size)
    grams = grams >> np.uint64(1) | membership.possible(frequent.marks, grams, frequent.bits).astype(np.uint64) << np.uint64(63)
    for first, last in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
        if last - first >= size:
            yield np.unique(grams[first:last - size + 1])
        else:
            yield spans.gram_hashes(words.hash[first:last], last - first)[:1] >> np.uint64(1) if last > first else grams[:0]


def _node(shingles: np.ndarray) -> int:
    """One number for a set."""
    return int(spans.mix(spans.mix(shingles).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(shingles))).view(np.int64)[0])


def _index_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Keys of which any two sets with at least ``percent`` % Jaccard similarity share one."""
    n = len(shingles)
    cover = n - -(-percent * n // 100) + 1  # one more than a similar set can lack
    rare = int(np.searchsorted(shingles, _FREQUENT_BIT))
    if rare >= cover:
        return shingles[:cover]
    keys, often = [shingles[:rare]], shingles[rare:]
    smallest = max(1, -(-percent * n // 100))
    # Similar sets deal their frequent shingles alike if they do so by a size both may have.
    for band in range(smallest.bit_length() - 1, n.bit_length()):
        classes = max(1, (1 << band) // _PER_CLASS)
        own = often % np.uint64(classes)
        opens = np.zeros(len(often), bool)
        opens[np.unique(own, return_index=True)[1]] = True
        enough = int(np.searchsorted(np.cumsum(~opens), cover - rare)) + 1  # the first of a class covers nothing
        part, own = often[:enough], own[:enough]
        for c in np.unique(own):
            of_class = part[own == c]
            a, b = np.triu_indices(len(of_class), 1)
            keys.append(spans.mix(of_class[a] * np.uint64(3) + spans.mix(of_class[b]) + np.uint64(band)))
    return np.unique(np.concatenate(keys))


def _part_sizes(shingles: np.ndarray) -> bytes:
    counts = np.bincount((shingles % np.uint64(_PARTS)).astype(np.int64), minlength=_PARTS)
    return np.minimum(counts, _FULL).astype(np.uint16).tobytes()


def _described(documents: DataFrame, doc_id: str, text: str, size: int, percent: int, frequent) -> DataFrame:
    """(id, source, n_shingles, n_rare, node, parts, keys) per row; ``source`` names the text, and node is NULL for an empty set."""
    id_type = documents.schema[doc_id].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in spans.chunks(batch.column(1)):
                counts, rare, nodes, parts, keys = [], [], [], [], []
                for own in _sets(chunk, size, frequent.value):
                    counts.append(len(own))
                    rare.append(int(np.searchsorted(own, _FREQUENT_BIT)))
                    nodes.append(_node(own) if len(own) else None)
                    parts.append(_part_sizes(own))
                    keys.append(_index_keys(own, percent) if len(own) else own)
                bounds = np.cumsum([0, *map(len, keys)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(i).slice(chunk.first, len(counts)) for i in (0, 2)), pa.array(counts, pa.int64()), pa.array(rare, pa.int64()), pa.array(nodes, pa.int64()),
                     pa.array(parts, pa.binary()), pa.ListArray.from_arrays(bounds, np.concatenate(keys).view(np.int64))],
                    ["id", "source", "n_shingles", "n_rare", "node", "parts", "keys"])

    return documents.select(doc_id, text, F.xxhash64(text)).mapInArrow(run, f"id {id_type}, source bigint, n_shingles bigint, n_rare bigint, node bigint, parts binary, keys array<bigint>")


def _sets_of(documents: DataFrame, text: str, size: int, frequent, nodes: DataFrame) -> DataFrame:
    """(node, shingles) of the given (node, source) rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in spans.chunks(batch.column(0)):
                found = {_node(own): own.tobytes() for own in _sets(chunk, size, frequent.value) if len(own)}
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64()), pa.array(found.values(), pa.binary())], ["node", "shingles"])

    texts = membership.with_possible(documents.select(text, F.xxhash64(text).alias("source")), "source", nodes)
    sets = texts.select(text).mapInArrow(run, "node bigint, shingles binary")
    return saved(sets.join(nodes, "node", "left_semi").groupBy("node").agg(F.first("shingles").alias("shingles")), "shingle-sets")


def _joined(pairs: DataFrame, values: DataFrame, column: str) -> DataFrame:
    """(a, b) pairs with the value of each node."""
    value = lambda node: values.select(F.col("node").alias(node), F.col(column).alias(f"of_{node}"))
    return pairs.join(value("a"), "a").join(value("b"), "b").select("a", "b", "of_a", "of_b")


def _may_be_similar(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Those of the (a, b) pairs that can be similar by the sizes of their parts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (np.frombuffer(b"".join(c.to_pylist()), np.uint16).reshape(-1, _PARTS).astype(np.int64) for c in batch.columns[2:])
            both, all_of = np.minimum(a, b).sum(1), (a + b).sum(1)
            keep = (100 * both >= percent * (all_of - both)) | (a == _FULL).any(1) | (b == _FULL).any(1)
            yield batch.select([0, 1]).filter(pa.array(keep))

    return saved(_joined(pairs, nodes, "parts").mapInArrow(run, "a bigint, b bigint"), "candidate-pairs")


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the (a, b) pairs whose sets are similar."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = len(x) + len(y) - len(np.union1d(x, y))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return saved(_joined(pairs, sets, "shingles").mapInArrow(run, "a bigint, b bigint"), "similar-pairs")


def _apart(members: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """(a, b) nodes of one key but of different components that can be similar by the sizes of their parts.

    The nodes of a very frequent key are dealt into blocks, and every two blocks
    meet in one place, so that no task holds more than two of them.
    """
    blocks = F.ceil(F.col("size") / _BLOCK_NODES).cast("int")
    dealt = (members.withColumn("own", F.pmod(F.xxhash64("node"), blocks).cast("int"))
             .select("*", F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
             .select("key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "node", "root"))
    place = ["key", "low", "high"]

    def pairs(own: np.ndarray, node: np.ndarray, root: np.ndarray, parts: np.ndarray, apart: bool) -> Iterator[np.ndarray]:
        sizes, full = parts.sum(1), (parts == _FULL).any(1)
        for i in range(len(node) - 1):
            rest = np.flatnonzero((root[i + 1:] != root[i]) & ((own[i + 1:] != own[i]) | ~apart)) + i + 1
            rest = rest[(100 * np.minimum(sizes[rest], sizes[i]) >= percent * np.maximum(sizes[rest], sizes[i])) | full[rest] | full[i]]
            both = np.minimum(parts[rest], parts[i]).sum(1)
            found = node[rest[((100 + percent) * both >= percent * (sizes[rest] + sizes[i])) | full[rest] | full[i]]]
            if len(found):
                yield np.column_stack([np.minimum(found, node[i]), np.maximum(found, node[i])])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def compared(held: list[tuple]) -> pa.RecordBatch:
            key, low, high, *columns = (np.concatenate(x) for x in zip(*held))
            edges = np.flatnonzero((np.diff(key) != 0) | (np.diff(low) != 0) | (np.diff(high) != 0)) + 1
            bounds = [0, *edges.tolist(), len(key)]
            found = [p for start, end in zip(bounds[:-1], bounds[1:]) for p in pairs(*(c[start:end] for c in columns), low[start] != high[start])]
            found = np.unique(np.concatenate(found), axis=0) if found else np.zeros((0, 2), np.int64)
            return pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["a", "b"])

        held = []
        for batch in batches:
            columns = [batch.column(i).to_numpy() for i in range(6)]
            columns.append(np.frombuffer(b"".join(batch.column(6).to_pylist()), np.uint16).reshape(-1, _PARTS).astype(np.int32))
            # The last group of a batch can go on in the next one.
            of_last = np.logical_and.reduce([c == c[-1:] for c in columns[:3]])
            start = 0 if of_last.all() else len(of_last) - int(of_last[::-1].argmin())
            if start:
                yield compared([*held, tuple(c[:start] for c in columns)])
                held = []
            elif held and batch.num_rows and any(c[-1] != x[-1] for c, x in zip(held[-1][:3], columns)):
                yield compared(held)
                held = []
            if batch.num_rows:
                held.append(tuple(c[start:] for c in columns))
        if held:
            yield compared(held)

    return saved(dealt.join(nodes.select("node", "parts"), "node").select(*place, "own", "node", "root", "parts")
                 .repartition(*place).sortWithinPartitions(*place).mapInArrow(run, "a bigint, b bigint").distinct(), "pairs-apart")


def similar_documents(documents: DataFrame, shingle: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document row: id, ``n_shingles`` and ``component_id``.

    Words are separated by ASCII white space, with A-Z in lower case.  A text
    with fewer words than a shingle has is one shingle.  Documents are linked if
    their shingle sets have a Jaccard similarity of ``percent`` % or more;
    ``component_id`` is the smallest id that links lead to, the own one
    included.  NULL and empty texts are linked with nothing.  NULL ids count only
    where a component has no other.
    """
    frequent = documents.sparkSession.sparkContext.broadcast(_frequent_shingles(documents, text, shingle))
    rows = saved(_described(documents, doc_id, text, shingle, percent, frequent), "shingle-prefixes")
    nodes = saved(rows.where("node is not null").groupBy("node").agg(
        F.min("id").alias("id"), F.min("source").alias("source"), F.max("n_shingles").alias("n"), F.max("n_rare").alias("n_rare"), F.first("parts").alias("parts"), F.first("keys").alias("keys")), "shingle-nodes")
    sets_of = lambda wanted: _sets_of(documents, text, shingle, frequent, wanted)
    entries = nodes.select("node", "n", "n_rare", F.explode("keys").alias("key"))
    # The hub is the node with the fewest shingles of its own: in a group of edited copies, that nearest to all others.
    # Of keys that the same nodes have, such as those of one passage, one is enough.
    shared = saved(entries.groupBy("key").agg(F.min_by("node", F.struct("n_rare", "node")).alias("hub"), F.count("*").alias("size"),
                                              F.bit_xor(F.xxhash64("node")).alias("members"))
                   .where("size > 1").groupBy("hub", "size", "members").agg(F.min("key").alias("key")).select("key", "hub"), "shared-keys")
    members = saved(membership.with_possible(entries, "key", shared).join(shared, "key"), "key-members")

    pairs = _may_be_similar(members.where("node <> hub").select(F.col("node").alias("a"), F.col("hub").alias("b")).distinct(), nodes, percent)
    wanted = lambda df: nodes.join(df, "node", "left_semi").select("node", "source")
    links = _similar(pairs, sets_of(wanted(pairs.select(F.explode(F.array("a", "b")).alias("node")))), percent)

    roots = saved(components(links), "first-components")
    placed = members.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    apart = placed.where("node <> hub").groupBy("key").agg(F.countDistinct("root").alias("roots"), F.count("*").alias("size")).where("roots > 1")
    placed = saved(placed.where("node <> hub").join(apart, "key").select("key", "node", "root", "size"), "members-apart")
    pairs = _apart(placed, nodes, percent)
    sets = sets_of(wanted(pairs.select(F.explode(F.array("a", "b")).alias("node"))))
    more = _similar(pairs, sets, percent)

    roots = saved(components(links.unionAll(more)), "components")
    ids = saved(rows.where("node is not null").groupBy("node").agg(F.min("id").alias("id"), F.count("*").alias("n")), "node-ids")
    least = roots.join(ids, "node").groupBy("root").agg(F.min("id").alias("least"))
    left, right = salted(roots, least, "root", roots.groupBy("root").agg(F.count("*").alias("n")), "node")
    of_node = ids.join(left.join(right, ["root", SALT]).select("node", "least"), "node", "left").select("node", F.coalesce("least", "id").alias("least"))
    left, right = salted(rows.select("id", "n_shingles", "node"), of_node, "node", ids, F.struct("id"))
    return left.join(right, ["node", SALT], "left").select(
        F.col("id").alias(doc_id), "n_shingles", F.coalesce("least", "id").alias("component_id"))


def one_of_each(documents: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """One document of each component, the one with the smallest id, with all its columns.

    Of rows with the same id and text one stays.  A document without an id only
    stays if no other of its component has one.
    """
    keyed = documents.withColumn(ROW_KEY, row_key(documents))
    named = keyed.select(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", ROW_KEY).alias("name"), "text")
    found = similar_documents(named, shingle, percent, doc_id="name")
    gone = (found.groupBy(F.col(f"name.{ROW_KEY}").alias(ROW_KEY)).agg(
        F.count("*").alias("n"), F.max(~F.col("name").eqNullSafe(F.col("component_id"))).alias("other"))
        .where("n > 1 or other"))
    gone = saved(gone, "documents-gone")
    repeated = gone.where("n > 1 and not other").select(ROW_KEY)
    once = keyed.join(repeated, ROW_KEY, "left_semi").dropDuplicates([ROW_KEY])
    return keyed.join(gone.select(ROW_KEY), ROW_KEY, "left_anti").unionByName(once).drop(ROW_KEY)


def similarity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents that share nine tenths of their three-word shingles."""
    return similar_documents(table(spark, data_dir, "documents"), shingle=3, percent=90)
