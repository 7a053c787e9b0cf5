"""Words of many texts at once, as Arrow arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def split_words(texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
    """The words between ASCII white space, dictionary-coded, and the bounds of each text's words
    among them. Null and blank texts have none."""
    split = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.fill_null(texts, "")))
    flat, bounds = split.flatten(), split.offsets.to_numpy() - split.offsets[0].as_py()
    some = pc.greater(pc.binary_length(flat), 0)  # a blank text is split into one empty word
    if pc.all(some).as_py() is False:
        bounds = np.concatenate([[0], np.cumsum(some.to_numpy(zero_copy_only=False))])[bounds]
        flat = flat.filter(some)
    return bounds.astype(np.int64), flat.dictionary_encode()
