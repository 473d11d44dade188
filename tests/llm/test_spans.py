"""Words and character n-grams of long texts, found piece by piece, against plain Python."""

import numpy as np
import pyarrow as pa

from tidemark.llm import spans, toxicity

LONG = "x" * (spans.PIECE_BYTES * 2 + 7)
TEXTS = ["ab Cd ab", None, "", " ", "ab", LONG + " ab " + "cd ef, é" * 50_000 + LONG.upper(), "cd"]


def _hash(word: bytes) -> int:
    total = sum(int(spans._BYTE_CODES[b]) * pow(int(spans._BASE), i, 1 << 64) for i, b in enumerate(word))
    return int(spans.mix(np.array([total % (1 << 64)], np.uint64))[0])


def test_hashes_do_not_depend_on_the_place():
    known = {}
    for size in (1, 1 << 30):
        for chunk in spans.chunks(pa.array(TEXTS), size):
            found = spans.words(chunk, spans.NOT_SPACE)
            for i, text in enumerate(TEXTS[chunk.first:chunk.last]):
                words = [w.lower().encode() if w.isascii() else w.encode() for w in (text or "").split()]
                hashes = found.hash[found.bounds[i]:found.bounds[i + 1]].tolist()
                assert len(words) == len(hashes)
                for word, value in zip(words, hashes):
                    assert known.setdefault(word, value) == value
    assert len(set(known.values())) == len(known) and all(_hash(w) == h for w, h in known.items())


def test_grams_of_each_text():
    texts = ["abcde", None, "abc", "", "ABCDEF", LONG + "abcdé" + LONG, "f"]
    chunk, = spans.chunks(pa.array(texts), 1 << 30)
    keys = toxicity._present(chunk, None)
    for i, text in enumerate(texts):
        data = bytes(toxicity._LOWER[list((text or "").encode())])
        grams = {data[j:j + n] for n in toxicity.GRAM_SIZES for j in range(len(data) - n + 1)}
        cells = {(int.from_bytes(g, "little") + len(g)) * 0x9E3779B97F4A7C15 % (1 << 64) >> 64 - toxicity.CELL_BITS for g in grams}
        assert set((keys[keys >> toxicity.CELL_BITS == i] & (1 << toxicity.CELL_BITS) - 1).tolist()) == cells
    wanted = np.zeros(1 << toxicity.CELL_BITS, dtype=bool)
    wanted[keys[::3] & (1 << toxicity.CELL_BITS) - 1] = True
    assert toxicity._present(chunk, wanted).tolist() == keys[wanted[keys & (1 << toxicity.CELL_BITS) - 1]].tolist()
