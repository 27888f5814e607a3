"""Split Arrow text columns into size-bounded chunks and tokenize them."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tickmart.llm.arrays import run_ids, slices_by_size

END_TOKEN = ""
CHUNK_BYTES = 4 << 20

_PUNCTUATION_TO_SPACE = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else 0x20 for byte in range(256)
)


class Tokens(NamedTuple):
    """The flattened token sequence of several texts, each terminated by ``END_TOKEN``."""

    terms: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        """The token count of each text, including its ``END_TOKEN``."""
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        """The row index of the text that each token belongs to."""
        return run_ids(self.sizes)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def text_digest() -> Column:
    """Return the 128-bit MD5 digest of ``text`` for use as a join key."""
    return F.unhex(F.md5(text_or_empty()))


def byte_sizes(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy()


def chunks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield chunks with at most ``max_bytes`` of ``text``. A single text is never split."""
    for batch in batches:
        for row_slice in slices_by_size(byte_sizes(batch["text"]), max_bytes):
            yield batch[row_slice]


def map_chunks(
    function: Callable[[pa.Array], pa.Array],
    texts: pa.Array,
    max_bytes: int = CHUNK_BYTES,
) -> pa.Array:
    """Apply a function that returns one result per text to chunks of at most ``max_bytes``."""
    results = [
        function(texts[row_slice])
        for row_slice in slices_by_size(byte_sizes(texts), max_bytes)
    ]
    return pa.concat_arrays(results)


def tokenize(
    texts: pa.Array, *, fold_case: bool = True, split_punctuation: bool = False
) -> Tokens:
    """Split on ASCII whitespace and, optionally, on all other non-alphanumeric ASCII characters.

    ``fold_case`` lowercases A to Z. Null text has no words.
    """
    texts = texts.cast(pa.string()).fill_null("")
    if fold_case:
        texts = pc.ascii_lower(texts)
    if split_punctuation:
        _, offsets, data = texts.buffers()
        translated = pa.py_buffer(data.to_pybytes().translate(_PUNCTUATION_TO_SPACE))
        texts = pa.StringArray.from_buffers(
            len(texts), offsets, translated, offset=texts.offset
        )
    texts = pc.ascii_trim_whitespace(texts)
    # Append a space so the split ends with an empty END_TOKEN. Empty text already yields one.
    suffix = pc.if_else(pc.equal(texts, ""), "", " ")
    words = pc.ascii_split_whitespace(pc.binary_join_element_wise(texts, suffix, ""))
    encoded = words.values.dictionary_encode()
    offsets = words.offsets.to_numpy().astype(np.int64)
    return Tokens(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def hash_terms(terms: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each term that is deterministic across processes."""
    return pd.util.hash_array(terms.to_numpy(zero_copy_only=False), categorize=False)


def lookup_term_indices(terms: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Return the index of each term in ``vocabulary``, or -1 if it is missing."""
    return pc.index_in(terms, value_set=vocabulary).fill_null(-1).to_numpy()
