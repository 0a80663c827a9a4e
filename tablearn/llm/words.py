"""Words of whole texts as numbers, a batch at a time."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

END = 0  # stands for the end of a document among word hashes


def word_hash(word: bytes | str) -> int:
    unsigned = xxhash.xxh64_intdigest(word)
    return unsigned - (1 << 64) if unsigned >> 63 else unsigned


def coded_words(texts: pa.Array) -> tuple[np.ndarray, list[str], np.ndarray]:
    """The words of all texts in one array of places in a list of distinct words, and where each text stops.

    A-Z are lower-cased, words end at ASCII white space, and every text, NULL and
    empty ones too, closes with an end token, whose place is past the list."""
    if texts.offset:  # lower-casing part of a larger array would shift its strings
        texts = texts.take(pa.array(np.arange(len(texts))))
    lists = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts.cast(pa.large_string()), "")))
    coded = lists.flatten().dictionary_encode()
    words = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
    index = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    stops = lists.offsets.to_numpy()[1:] - lists.offsets[0].as_py()
    if "" in words:
        full = index != words.index("")
        stops = np.append(0, np.cumsum(full))[stops]
        index = index[full]
    return np.insert(index, stops, len(words)), words, stops + np.arange(1, len(stops) + 1)


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``coded_words`` with the words' hashes in place of the words, ``END`` the last of them."""
    index, words, stops = coded_words(texts)
    return index, np.array([xxhash.xxh64_intdigest(w) for w in words] + [END], np.uint64).view(np.int64), stops
