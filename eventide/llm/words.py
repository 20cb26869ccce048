"""Words of many texts at once, as hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa


def in_parts(rows: pd.DataFrame, size: int = 500) -> Iterator[pd.DataFrame]:
    """A frame in slices of ``size`` rows."""
    return (rows.iloc[i:i + size] for i in range(0, len(rows), size))


def coded_words(texts: list[str | None], end: bytes | None = None) -> tuple[np.ndarray, list[bytes], np.ndarray]:
    """The words of all texts in a row as numbers, the distinct words these
    stand for, and each text's word count. Words are split at ASCII white space,
    with A-Z in lower case; ``end`` is added after each text."""
    parts = [(t or "").encode("utf-8", "replace").lower().split() for t in texts]
    if end is not None:
        for p in parts:
            p.append(end)
    words = pa.array([w for p in parts for w in p], pa.binary()).dictionary_encode()
    return words.indices.to_numpy(), words.dictionary.to_pylist(), np.array([len(p) for p in parts], np.int64)


def hash_words(names: list[bytes]) -> np.ndarray:
    """64-bit hashes, the same in every process."""
    return pd.util.hash_array(np.array([*names, b""], dtype=object), categorize=False)[:-1]
