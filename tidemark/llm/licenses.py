"""Find licence notices in documents.

Documents and notices are cut into word shingles.  For each size of notice,
overlapping windows run over a document, long enough that one of them holds the
whole notice.  MinHash bands of the windows retrieve notices that may be in
them; a notice counts if the window holds at least 80 % of its shingles, and the
words that tell it from related ones.  The
number of bands follows from how similar such a window is at least, so that a
notice that is there is retrieved with near certainty.

Only windows with a shingle of some notice are hashed: others share no band.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tidemark.llm import spans
from tidemark.llm.licence_notices import NOTICES, named
from tidemark.llm.tables import table

SHINGLE = 5
MIN_HELD = 0.8
BAND_ROWS = 2
#: The chance to miss a notice that is just similar enough.
MISS = 1e-4


class Notice(NamedTuple):
    """Its distinct shingles in order of their hashes, and the place of each.

    Of every array in ``needed``, a text has to hold one shingle.
    """

    name: str
    words: int
    shingles: np.ndarray
    places: np.ndarray
    needed: list[np.ndarray]


class Found(NamedTuple):
    """A notice in a text: its first word, the one after its last, about how many it has there, and the share of its shingles."""

    name: str
    first: int
    end: int
    n: int
    held: float


def _notice(name: str, text: str) -> Notice | None:
    """The notice with the runs of ``SHINGLE`` words of its text; with all its words if there are fewer."""
    hashes = lambda part: [h for c in spans.chunks(pa.array([part])) for h in spans.words(c, spans.ALPHANUMERIC).hash]
    parts = [hashes(part) for part in re.split(r"\[\[|\]\]", text)]
    words = np.array([h for part in parts for h in part], np.uint64)
    if not len(words):
        return None
    size = min(SHINGLE, len(words))
    grams = spans.gram_hashes(words, size)[:len(words) - size + 1]
    ends = np.cumsum([len(part) for part in parts]).tolist()
    needed = []
    for first, end in zip(ends[::2], ends[1::2]):
        if end - first <= size:  # any shingle around the marked words
            needed.append(grams[max(0, end - size):first + 1])
        else:
            needed.extend(grams[i:i + 1] for i in range(first, end - size + 1))
    return Notice(name, len(words), *np.unique(grams, return_index=True), needed)


class Notices:
    """Notices of one window size: their shingles, and a table from band hashes to notices."""

    def __init__(self, size: int, shingle: int, notices: list[Notice]):
        self.shingle, self.notices = shingle, notices
        self.step = max(1, size // 4)
        self.window = size + self.step  # in shingles; one of the windows holds any run of ``size``
        held = min(math.ceil(MIN_HELD * len(x.shingles)) for x in notices)
        alike = held / (self.window + max(len(x.shingles) for x in notices) - held)
        self.bands = math.ceil(math.log(MISS) / math.log(1 - alike ** BAND_ROWS))
        self.seeds = spans.mix(np.arange(1, self.bands * BAND_ROWS + 1, dtype=np.uint64))
        self.known = np.unique(np.concatenate([x.shingles for x in notices]))
        self.by_band: dict[int, set[int]] = {}
        for i, notice in enumerate(notices):
            for key in self.band_keys(notice.shingles):
                self.by_band.setdefault(int(key), set()).add(i)

    def band_keys(self, shingles: np.ndarray) -> np.ndarray:
        smallest = spans.mix(shingles[None, :] ^ self.seeds[:, None]).min(axis=1).reshape(self.bands, BAND_ROWS)
        return spans.mix(smallest[:, 0] * np.uint64(31) + smallest[:, 1] + np.arange(self.bands, dtype=np.uint64))

    def find(self, grams: np.ndarray) -> Iterator[Found]:
        """Notices in the shingles of one text; windows that overlap may find one twice."""
        near = np.flatnonzero(np.isin(grams, self.known))
        last = max(0, -(-(len(grams) - self.window) // self.step))  # the last window reaches the end
        first = np.maximum(0, -(-(near - self.window + 1) // self.step))
        windows = {w for a, b in zip(first.tolist(), np.minimum(near // self.step, last).tolist()) for w in range(a, b + 1)}
        for start in sorted(w * self.step for w in windows):
            window = grams[start:start + self.window]
            retrieved = set().union(*(self.by_band.get(int(k), ()) for k in self.band_keys(np.unique(window))))
            for i in sorted(retrieved):
                notice = self.notices[i]
                at = _in_line(window, notice)
                inside = np.unique(window[at])
                if len(inside) >= MIN_HELD * len(notice.shingles) and all(np.isin(some, inside).any() for some in notice.needed):
                    yield Found(notice.name, start + int(at[0]), start + int(at[-1]) + self.shingle,
                                len(inside) + self.shingle - 1, len(inside) / len(notice.shingles))


def _in_line(window: np.ndarray, notice: Notice) -> np.ndarray:
    """Where a window has shingles of the notice, about as far from each other as there.

    This keeps two related notices, one after the other, from making up a third.
    """
    at = np.flatnonzero(np.isin(window, notice.shingles))
    shift = at - notice.places[np.searchsorted(notice.shingles, window[at])]
    if not len(at):
        return at
    ordered, most = np.sort(shift), len(notice.shingles) // 2
    low = ordered[(np.searchsorted(ordered, ordered + most, side="right") - np.arange(len(at))).argmax()]
    return at[(shift >= low) & (shift <= low + most)]


def _best(found: list[Found]) -> list[Found]:
    """In order of their place, without those that lie in a better one or overlap a better one of the same licence."""
    kept: list[Found] = []
    near: list[int] = []  # of ``kept``, those that reach the place at hand
    for x in sorted(set(found), key=lambda x: (x.first, -x.end, -x.n, x.name)):
        near = [i for i in near if kept[i].end > x.first]
        same = next((i for i in near if kept[i].name == x.name), None)
        if any(kept[i].end >= x.end and kept[i].n > x.n for i in near):
            continue
        if same is None:
            near.append(len(kept))
            kept.append(x)
        elif (x.held, x.n) > (kept[same].held, kept[same].n):
            kept[same] = x
    return sorted(kept, key=lambda x: (x.first, x.name))


def compiled(notices: Mapping[str, list[str]]) -> list[Notices]:
    """Group notices by their number of shingles (to the next power of two) and by shingle length."""
    groups: dict[tuple[int, int], list[Notice]] = {}
    for notice in (_notice(name, text) for name, texts in notices.items() for text in texts):
        if notice:
            shingle = min(SHINGLE, notice.words)
            groups.setdefault((1 << (notice.words - shingle).bit_length(), shingle), []).append(notice)
    return [Notices(size, shingle, group) for (size, shingle), group in sorted(groups.items())]


def licences(documents: DataFrame, notices: Mapping[str, list[str]] | None = None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document row: its id and ``licences``, the notices found in order of their place.

    Each has the licence's name, its first word, and the share of its shingles
    there.  A notice that lies in a longer one, such as a sentence that several
    licences have, doesn't count.
    Case and punctuation don't matter.  NULL and empty texts have none.  Without
    ``notices``, those of common licences count, and texts that name their licence.
    """
    if notices is None:
        short = named()
        notices = {name: [*NOTICES.get(name, ()), *short.get(name, ())] for name in {**NOTICES, **short}}
    id_type = documents.schema[doc_id].dataType.simpleString()
    groups = documents.sparkSession.sparkContext.broadcast(compiled(notices))  # the size of the notices
    found_type = pa.list_(pa.struct([("licence", pa.string()), ("first_word", pa.int64()), ("held", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in spans.chunks(batch.column(1)):
                words = spans.words(chunk, spans.ALPHANUMERIC)
                found: list[list[Found]] = [[] for _ in range(chunk.last - chunk.first)]
                for group in groups.value:
                    grams = spans.gram_hashes(words.hash, group.shingle)
                    texts = np.unique(np.searchsorted(words.bounds, np.flatnonzero(np.isin(grams, group.known)), side="right") - 1)
                    for t in texts.tolist():
                        found[t].extend(group.find(grams[words.bounds[t]:max(words.bounds[t], words.bounds[t + 1] - group.shingle + 1)]))
                rows = [[{"licence": x.name, "first_word": x.first, "held": x.held} for x in _best(own)] for own in found]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(chunk.first, len(rows)), pa.array(rows, found_type)], ["id", "licences"])

    return (documents.select(doc_id, text)
            .mapInArrow(run, f"id {id_type}, licences array<struct<licence: string, first_word: bigint, held: double>>")
            .withColumnRenamed("id", doc_id))


def licence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence notices in every document."""
    return licences(table(spark, data_dir, "documents"))
