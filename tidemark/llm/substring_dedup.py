"""Remove long byte strings that also occur in an earlier document, by merging sorted suffixes.

Of the 20-byte grams in every 50-byte window, the one with the smallest hash is
the window's anchor.  Equal windows have equal anchors, so instead of every
suffix only those that start at an anchor are sorted, each with the bytes before
it.  Anchors whose gram occurs in one document only are left out.

Tasks sort their suffixes into runs and exchange them front-coded: each as the
length of the prefix it shares with the one before, and the rest.  A loser tree
merges the runs.  It knows how long a prefix each candidate shares with the last
suffix that left the tree, and compares bytes behind that prefix only.  The
shared prefixes of the merged suffixes then tell which windows around an anchor
are equal, and so the first document of each.  These answers go back to the run
that a suffix came from.  A run has each suffix once, with the places of all its
copies, so a passage costs one answer per run, however many documents hold it.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import membership, spans
from tidemark.llm.tables import kept_meanwhile, row_key, saved, table

LENGTH = 50
GRAM = 20
_BEFORE = LENGTH - GRAM
_WIDTH = LENGTH + _BEFORE + 2  # bytes from the anchor on, bytes before it (nearest first), and how many of each
_BITS = 27
_CHUNK_BYTES = 1 << 19  # so that passes over a chunk stay in the cache
_RUN_BYTES = 8 << 20
_PART_SUFFIXES = 300_000
_PART_BYTES = 32 << 20  # of text whose grams are counted in one task
_BLOCK = 50_000  # suffixes whose windows are compared at once
_BASE = 0x9E3779B97F4A7C15
_NONE = np.iinfo(np.int64).max


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    """A number for each run of ``GRAM`` bytes, put together from those of shorter runs."""
    hashes, size = np.zeros(len(data) + 1, np.uint64), 0
    part, length = data.astype(np.uint64), 1
    while length <= GRAM:
        factor = np.uint64(pow(_BASE, length, 1 << 64))
        if GRAM & length:
            hashes = hashes[:len(part) - size] * factor + part[size:]
            size += length
        part = part[:-length] * factor + part[length:]
        length *= 2
    return hashes


def _anchors(chunk: spans.Chunk) -> tuple[np.ndarray, np.ndarray]:
    """Places of the anchors in the chunk, and hashes of their grams."""
    data, offsets = chunk.data, chunk.offsets
    if len(data) < LENGTH:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    hashes = spans.mix(_gram_hashes(data))
    # The smallest of each run of 31 hashes, by doubling; the place in the low bits finds it again.
    ranked = hashes & ~np.uint64((1 << 24) - 1) | np.arange(len(hashes), dtype=np.uint64) & np.uint64((1 << 24) - 1)
    low, span = ranked, 1
    while 2 * span <= _BEFORE + 1:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    low = np.minimum(low[:len(ranked) - _BEFORE], low[_BEFORE + 1 - span:])
    whole = np.ones(len(low), bool)  # windows that don't run into the next text
    for end in offsets[1:-1].tolist():
        whole[max(0, end - LENGTH + 1):end] = False
    starts = np.flatnonzero(whole)
    places = starts + ((low[starts] - starts.astype(np.uint64)) & np.uint64((1 << 24) - 1)).astype(np.int64)
    places = np.unique(places)
    return places, hashes[places]


def _contexts(chunk: spans.Chunk, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One row of ``_WIDTH`` bytes per anchor, and the text that it is in."""
    text_of = np.searchsorted(chunk.offsets, places, side="right") - 1
    after = np.minimum(chunk.offsets[text_of + 1] - places, LENGTH)
    before = np.minimum(places - chunk.offsets[text_of], _BEFORE)
    padded = np.concatenate([np.zeros(_BEFORE, np.uint8), chunk.data, np.zeros(LENGTH, np.uint8)])
    rows = np.empty((len(places), _WIDTH), np.uint8)
    view = np.lib.stride_tricks.sliding_window_view(padded, LENGTH)
    rows[:, :LENGTH] = view[places + _BEFORE] * (np.arange(LENGTH) < after[:, None])
    rows[:, LENGTH:-2] = view[places][:, _BEFORE - 1::-1] * (np.arange(_BEFORE) < before[:, None])
    rows[:, -2], rows[:, -1] = after, before
    return rows, text_of


def merged(runs: list[tuple[Iterable[int], Iterable[bytes], Iterable]]) -> Iterator[tuple[int, bytes, object]]:
    """Merge sorted runs of (shared prefix, key, value) into one, with the same kind of prefixes.

    All keys have the same length.  A loser tree holds, for each run's next key,
    how much it shares with the last key that left; a longer share is the smaller key.
    """
    size = 1 << max(0, len(runs) - 1).bit_length()
    end = (-1, b"", None, 0)
    nexts = [zip(*run, repeat(i)) for i, run in enumerate(runs)]

    def play(a, b):
        """(winner, loser) of two candidates; the loser then says what it shares with the winner."""
        if a[0] != b[0]:
            return (a, b) if a[0] > b[0] else (b, a)
        at = a[0]
        if at < 0:
            return a, b
        x, y = a[1], b[1]
        if x == y:
            return a, (len(x), *b[1:])
        rest = len(x) - at
        shared = len(x) - ((int.from_bytes(x[at:]) ^ int.from_bytes(y[at:])).bit_length() + 7) // 8 if rest else at
        return (a, (shared, *b[1:])) if x[shared] < y[shared] else (b, (shared, *a[1:]))

    losers, winners = [end] * size, [end] * (2 * size)
    for i, run in enumerate(nexts):
        winners[size + i] = next(run, end)
    for node in range(size - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    best = winners[1]
    while best[0] >= 0:
        yield best[:3]
        run = best[3]
        best, node = next(nexts[run], end), (size + run) >> 1
        while node:
            other = losers[node]
            if best[0] < other[0]:
                best, losers[node] = other, best
            elif best[0] == other[0]:
                best, losers[node] = play(best, other)
            node >>= 1


def _shared_grams(texts: DataFrame) -> DataFrame:
    """(``gram``, ``n``): anchor grams that several documents hold, by 32 bits of their hash, and how often they occur."""
    parts = 1 + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // _PART_BYTES

    def pack(held: list) -> pa.RecordBatch:
        grams, docs = (np.concatenate(x) for x in zip(*held))
        part = (grams >> np.uint64(32)).astype(np.int64) % parts
        order = np.lexsort((grams, part))
        grams, part, docs = grams[order], part[order], docs[order]
        starts = np.flatnonzero(np.append(True, grams[1:] != grams[:-1])[:len(grams)])
        low, high = (f.reduceat(docs, starts) if len(starts) else docs for f in (np.minimum, np.maximum))
        columns = grams[starts].astype(np.uint32), low, high - low, np.diff(np.append(starts, len(grams))).astype(np.int32)
        cuts = np.flatnonzero(np.append(True, np.diff(part[starts]) != 0)[:len(starts)])
        ends = np.append(cuts[1:], len(starts))
        return pa.RecordBatch.from_arrays(
            [pa.array(part[starts][cuts], pa.int64()), *(pa.array([c[i:j].tobytes() for i, j in zip(cuts, ends)], pa.binary()) for c in columns)],
            ["part", "gram", "low", "more", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for chunk in spans.chunks(batch.column(1), _CHUNK_BYTES):
                places, found = _anchors(chunk)
                held.append((found, ids[chunk.first + np.searchsorted(chunk.offsets, places, side="right") - 1]))
                size += len(chunk.data)
                if size >= _RUN_BYTES:
                    yield pack(held)
                    held, size = [], 0
        if held:
            yield pack(held)

    def count(table: pa.Table) -> pa.Table:
        gram, low, more, n = (np.frombuffer(b"".join(table.column(c).to_pylist()), kind)
                              for c, kind in (("gram", np.uint32), ("low", np.int64), ("more", np.int64), ("n", np.int32)))
        order = np.argsort(gram, kind="stable")
        starts = np.flatnonzero(np.append(True, np.diff(gram[order]) != 0)[:len(gram)])
        shared = np.minimum.reduceat(low[order], starts) < np.maximum.reduceat((low + more)[order], starts)
        return pa.table({"gram": gram[order][starts][shared].astype(np.int64), "n": np.add.reduceat(n[order].astype(np.int64), starts)[shared]})

    packed = texts.select("doc_id", "text").mapInArrow(run, "part bigint, gram binary, low binary, more binary, n binary")
    return packed.groupBy("part").applyInArrow(count, "gram bigint, n bigint")


_RUN_SCHEMA = pa.schema([("run", pa.int64()), ("part", pa.int64()), ("shared", pa.binary()), ("rest", pa.binary()), ("docs", pa.binary()),
                         ("copies", pa.binary()), ("texts", pa.binary()), ("places", pa.binary()), ("ids", pa.binary()), ("rows", pa.binary())])


def _runs(documents: DataFrame, repeated, parts: int) -> DataFrame:
    """(id, text, row) rows as front-coded sorted runs, one per part and about ``_RUN_BYTES`` of text.

    ``docs`` has the first and last document of each suffix, ``copies`` how often
    it occurs, ``texts`` and ``places`` where.  The first part of a run also has
    the ``ids`` and ``rows`` of its texts.
    """
    def pack(number: int, held: list, ids: np.ndarray, keys: np.ndarray) -> pa.RecordBatch:
        rows, part, text, at = (np.concatenate(x) for x in zip(*held))
        order = np.argsort(rows.view(f"S{_WIDTH}").ravel(), kind="stable")
        order = order[np.argsort(part[order], kind="stable")]
        rows, part, text, at = rows[order], part[order], text[order].astype(np.int32), at[order].astype(np.int32)
        starts = np.flatnonzero(np.append(True, (rows[1:] != rows[:-1]).any(axis=1))[:len(rows)])
        if not len(starts):
            return pa.RecordBatch.from_pylist([], _RUN_SCHEMA)
        docs = np.column_stack([f.reduceat(ids[text], starts) for f in (np.minimum, np.maximum)])
        bounds, rows, part = np.append(starts, len(rows)), rows[starts], part[starts]
        cuts = np.flatnonzero(np.append(True, np.diff(part) != 0)).tolist()
        out = []
        for i, j in zip(cuts, [*cuts[1:], len(part)]):
            own, held_at = rows[i:j], slice(bounds[i], bounds[j])
            shared = np.append(0, (own[1:] != own[:-1]).argmax(axis=1)).astype(np.uint8)
            out.append({"run": number, "part": int(part[i]), "shared": shared.tobytes(), "rest": pa.compress(own[np.arange(_WIDTH) >= shared[:, None]].tobytes(), "zstd", asbytes=True),
                        "docs": docs[i:j].tobytes(), "copies": np.diff(bounds[i:j + 1]).astype(np.int32).tobytes(),
                        "texts": text[held_at].tobytes(), "places": at[held_at].tobytes()})
        out[0] |= {"ids": ids.tobytes(), "rows": keys.tobytes()}
        return pa.RecordBatch.from_pylist(out, _RUN_SCHEMA)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        held, texts, size, count = [], [], 0, 0
        for batch in batches:
            ids, keys = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 2))
            for chunk in spans.chunks(batch.column(1), _CHUNK_BYTES):
                places, grams = _anchors(chunk)
                keep = membership.possible(repeated.value, grams, _BITS)
                rows, text_of = _contexts(chunk, places[keep])
                held.append((rows, (grams[keep] >> np.uint64(32)).astype(np.int64) % parts, count + text_of, places[keep] - chunk.offsets[text_of]))
                texts.append((ids[chunk.first:chunk.last], keys[chunk.first:chunk.last]))
                count += chunk.last - chunk.first
                size += len(chunk.data)
                if size >= _RUN_BYTES:
                    yield pack(number, held, *(np.concatenate(x) for x in zip(*texts)))
                    number += 1
                    held, texts, size, count = [], [], 0, 0
        if held:
            yield pack(number, held, *(np.concatenate(x) for x in zip(*texts)))

    return documents.mapInArrow(run, "run bigint, part bigint, shared binary, rest binary, docs binary, copies binary, texts binary, "
                                     "places binary, ids binary, rows binary")


def _keys(shared: bytes, rest: bytes) -> Iterator[bytes]:
    """The suffixes of a front-coded run, one at a time."""
    rest = pa.decompress(rest, _WIDTH * len(shared) - sum(shared), "zstd", asbytes=True)
    at, key = 0, b""
    for n in shared:
        key = key[:n] + rest[at:at + _WIDTH - n]
        at += _WIDTH - n
        yield key


def _reach(rows: np.ndarray, shared: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, ...]:
    """(suffix, doc, low, high): windows that start ``low`` to ``high`` bytes before the anchor also start in ``doc`` or an earlier one."""
    after, before, left = rows[:, -2], rows[:, -1], np.zeros(len(rows), np.uint64)
    first = np.full((len(rows), _BEFORE + 1), _NONE)
    for o in range(_BEFORE + 1):  # windows that start ``o`` bytes before the anchor
        if o:
            left = left * np.uint64(_BASE) + rows[:, LENGTH + o - 1] + np.uint64(1)
        valid = np.flatnonzero((after >= LENGTH - o) & (before >= o))
        if not len(valid):
            continue
        window = spans.mix(np.cumsum(shared < LENGTH - o).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93) + spans.mix(left))[valid]
        order = np.argsort(window)
        opens = np.append(True, np.diff(window[order]) != 0)
        first[valid[order], o] = np.minimum.reduceat(docs[valid[order], 0], np.flatnonzero(opens))[np.cumsum(opens) - 1]
    again = np.flatnonzero(first.min(axis=1) < docs[:, 1])
    first, last, steps = first[again], docs[again, 1], []
    for o in range(_BEFORE + 1):
        doc = first[:, o]
        new = np.flatnonzero(doc < last)
        new = new[(first[new, :o] != doc[new, None]).all(axis=1)]
        reach = first[new] <= doc[new, None]
        steps.append((again[new], doc[new], reach.argmax(axis=1), _BEFORE - reach[:, ::-1].argmax(axis=1)))
    return tuple(np.concatenate(x) for x in zip(*steps))


def _firsts(table: pa.Table) -> pa.Table:
    """Merge the runs of a part; tell each run which windows around its suffixes start in which document first."""
    runs, ends = [], [0]
    for shared, rest in zip(*(table.column(c).to_pylist() for c in ("shared", "rest"))):
        ends.append(ends[-1] + len(shared))
        runs.append((shared, _keys(shared, rest), range(ends[-2], ends[-1])))
    prefixes, rows, source = bytearray(), bytearray(), array("q")
    for n, key, number in merged(runs):
        prefixes.append(n)
        rows += key
        source.append(number)
    shared, rows, source = np.frombuffer(prefixes, np.uint8), np.frombuffer(rows, np.uint8).reshape(-1, _WIDTH), np.frombuffer(source, np.int64)
    docs = np.frombuffer(b"".join(table.column("docs").to_pylist()), np.int64).reshape(-1, 2)
    steps, start = [], 0
    grams = np.append(np.flatnonzero(shared < GRAM), len(shared))  # windows are never equal across grams
    while start < len(shared):
        end = int(grams[min(np.searchsorted(grams, start + _BLOCK), len(grams) - 1)])
        which, *reach = _reach(rows[start:end], shared[start:end], docs[source[start:end]])
        steps.append((source[start + which], *reach))
        start = end
    suffix, doc, low, high = (np.concatenate(x) for x in zip(*steps))
    order = np.argsort(suffix, kind="stable")
    suffix, columns = suffix[order], (doc[order], low[order].astype(np.uint8), high[order].astype(np.uint8))
    cuts = np.searchsorted(suffix, ends)
    own = np.flatnonzero(np.diff(cuts))
    columns = ((suffix - np.repeat(ends[:-1], np.diff(cuts))).astype(np.int32), *columns)
    return pa.table({"run": table.column("run").combine_chunks().take(pa.array(own)), "part": table.column("part").combine_chunks().take(pa.array(own)),
                     **{name: pa.array([c[cuts[i]:cuts[i + 1]].tobytes() for i in own], pa.binary())
                        for name, c in zip(("suffix", "doc", "low", "high"), columns)}})


_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def _repeats(run: pa.Table, answers: pa.Table) -> pa.Table:
    """(``row``, ``spans``): the byte ranges of a run's texts that start in an earlier document, merged and in order."""
    parts = {part: i for i, part in enumerate(run.column("part").to_pylist())}
    ids, keys = (np.frombuffer(b"".join(x or b"" for x in run.column(c).to_pylist()), np.int64) for c in ("ids", "rows"))
    found = [(np.zeros(0, np.int64),) * 3]
    for part, *packed in zip(*(answers.column(c).to_pylist() for c in ("part", "suffix", "doc", "low", "high"))):
        suffix, doc, low, high = (np.frombuffer(x, kind) for x, kind in zip(packed, (np.int32, np.int64, np.uint8, np.uint8)))
        copies, texts, places = (np.frombuffer(run.column(c)[parts[part]].as_py(), np.int32).astype(np.int64) for c in ("copies", "texts", "places"))
        n = copies[suffix]
        step = np.repeat(np.arange(len(n)), n)
        at = np.arange(len(step)) + np.repeat((np.cumsum(copies) - copies)[suffix] - (np.cumsum(n) - n), n)
        keep = doc[step] < ids[texts[at]]
        step, at = step[keep], at[keep]
        found.append((texts[at], places[at] - high[step], places[at] - low[step] + LENGTH))
    text, start, end = (np.concatenate(x) for x in zip(*found))
    order = np.lexsort((start, text))
    text, start, end = text[order], start[order], end[order]
    furthest = np.maximum.accumulate((text << 32) + end)
    opens = np.flatnonzero(np.append(True, (text[1:] << 32) + start[1:] > furthest[:-1])[:len(text)])
    closes = np.append(opens[1:], len(text))[:len(opens)] - 1
    text, start, end = text[opens], start[opens], furthest[closes] & 0xFFFFFFFF
    bounds = np.flatnonzero(np.append(True, np.diff(text) != 0)[:len(text)])
    ranges = pa.StructArray.from_arrays([pa.array(start), pa.array(end)], ["start", "end"])
    return pa.table({"row": keys[text[bounds]], "spans": pa.ListArray.from_arrays(pa.array(np.append(bounds, len(text)).astype(np.int32)), ranges)})


def repeated_spans(documents: DataFrame) -> DataFrame:
    """(``row``, ``spans``): [start, end) byte ranges per (``doc_id``, ``text``, ``row``) row that an earlier document holds."""
    texts = documents.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long"), "text", "row")
    shared = saved(_shared_grams(texts), "shared-grams")
    repeated = documents.sparkSession.sparkContext.broadcast(membership.bitmap(shared, "gram", _BITS))  # 16 MB
    parts = 1 + (shared.agg(F.sum("n")).first()[0] or 0) // _PART_SUFFIXES
    with kept_meanwhile(_runs(texts, repeated, parts), "suffix-runs") as runs:
        answers = (runs.select("run", "part", "shared", "rest", "docs").groupBy("part")
                   .applyInArrow(_firsts, "run bigint, part bigint, suffix binary, doc binary, low binary, high binary"))
        found = (runs.select("run", "part", "copies", "texts", "places", "ids", "rows").groupBy("run").cogroup(answers.groupBy("run"))
                 .applyInArrow(_repeats, "row bigint, spans array<struct<start: bigint, end: bigint>>"))
        return saved(found.groupBy("row").agg(F.first("spans").alias("spans")), "repeated-spans")  # equal rows have equal spans


def without_repeats(documents: DataFrame) -> DataFrame:
    """One row per document row: ``doc_id``, ``n_bytes``, ``spans`` removed (merged, in order) and ``kept``, the bytes left.

    A byte goes if a string of 50 bytes around it also starts in a document with
    a smaller id.  Strings are judged on the input and never cross documents.  A
    NULL text is empty; a document without an id neither loses bytes nor
    takes them from others; rows with the same id don't either.
    """
    keyed = documents.select("doc_id", "text", F.xxhash64(row_key(documents)).alias("row"))
    joined = keyed.join(repeated_spans(keyed), "row", "left").select("doc_id", "text", "spans")
    id_type = documents.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, kept, sizes = [], [], []
            for text, found in zip(batch.column(1).cast(pa.binary()), batch.column(2)):
                data, runs = text.as_py() or b"", []
                for start, end in sorted((s["start"], s["end"]) for s in found.as_py() or ()):
                    if runs and start <= runs[-1][1]:
                        runs[-1][1] = max(end, runs[-1][1])
                    else:
                        runs.append([start, end])
                edges = [0, *(x for r in runs for x in r), len(data)]
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
                removed.append([{"start": a, "end": b} for a, b in runs])
                sizes.append(len(data))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(removed, _SPANS), pa.array(kept, pa.binary())],
                                             ["doc_id", "n_bytes", "spans", "kept"])

    return joined.mapInArrow(run, f"doc_id {id_type}, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, kept binary")


def repeat_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its size, what repeats earlier documents, and a digest of the rest."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return without_repeats(table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
