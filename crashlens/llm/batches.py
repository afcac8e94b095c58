"""Text as flat NumPy arrays inside tasks, in chunks that keep a worker's memory bounded."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

MAX_CHUNK_BYTES = 2**20

# Every text counts for this much more, so a chunk holds at most 8,193 texts however short.
_TEXT_OVERHEAD_BYTES = 128

# The odd numbers nearest to 2^32 and 2^64 over the golden ratio, for multiplicative hashing.
GOLDEN_RATIO_32 = np.uint32(0x9E3779B9)
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def iter_text_chunks(
    texts: pa.Array, limit: int = MAX_CHUNK_BYTES
) -> Iterator[pa.Array]:
    """Runs of whole texts, each of at most ``limit`` bytes plus one text."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + _TEXT_OVERHEAD_BYTES
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // limit)) + 1
    for start, stop in pairwise([0, *cuts, len(texts)]):
        if stop > start:
            yield texts[start:stop]


def sanitize_text(text: Column) -> Column:
    """The text as tasks need it: empty for null, with malformed UTF-8 replaced."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def apply_text_udf(
    text: Column, measure: Callable[[pa.Array], Sequence], schema: str
) -> Column:
    """A struct of ``schema`` for each text; ``measure`` gives a chunk's values, field by field."""
    struct = StructType.fromDDL(schema)
    arrow_struct = to_arrow_type(struct)

    def measure_chunk(chunk: pa.Array) -> pa.Array:
        fields = list(arrow_struct)
        columns = [
            pa.array(c, f.type) for c, f in zip(measure(chunk), fields, strict=True)
        ]
        return pa.StructArray.from_arrays(columns, fields=fields)

    def measure_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [pa.array([], arrow_struct), *map(measure_chunk, iter_text_chunks(texts))]
        )

    # The flag keeps Catalyst from copying the call into filters, which would run it twice.
    return F.arrow_udf(measure_batch, struct).asNondeterministic()(sanitize_text(text))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each run starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """For each element of consecutive runs, the number of its run."""
    return np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)


def to_list_array(lengths: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Consecutive runs of ``values`` as Arrow lists."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def utf8_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all strings end to end, and the number of bytes in each."""
    whole = pc.binary_join(
        to_list_array([len(strings)], strings), pa.scalar("", strings.type)
    )
    return (
        np.frombuffer(whole[0].as_buffer(), np.uint8),
        pc.binary_length(strings).to_numpy(),
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string."""
    spellings = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, spellings), np.uint64, len(spellings)
    )


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """A one-to-one mix of 64-bit values, in which every input bit affects every output bit."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * GOLDEN_RATIO_64
    return hashes ^ (hashes >> np.uint64(29))


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of some texts end to end, as ``ids`` into their distinct ``vocabulary``."""

    vocabulary: pa.Array
    ids: np.ndarray
    lengths: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> TokenizedTexts:
        """Split at ASCII white space."""
        parts = pc.ascii_split_whitespace(texts)
        flat = parts.flatten()
        is_word = pc.binary_length(flat).to_numpy() > 0
        owners = lengths_to_parent_indices(pc.list_value_length(parts).to_numpy())
        encoded = flat.filter(is_word).dictionary_encode()
        lengths = np.bincount(owners[is_word], minlength=len(texts))
        return cls(encoded.dictionary, encoded.indices.to_numpy(), lengths)

    def owners(self) -> np.ndarray:
        """For each word, the number of its text."""
        return lengths_to_parent_indices(self.lengths)


def character_ngrams(
    strings: pa.Array, orders: range, bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """The string number and a ``bits``-bit hash of each character n-gram of the given orders.

    Each string is padded with a space at both ends, so its first and last letters stand out.
    """
    edge = pa.scalar("", strings.type)
    space = pa.scalar(" ", strings.type)
    padded = pc.binary_join_element_wise(edge, strings, edge, space)
    characters = str(utf8_bytes(padded)[0].data, "utf-8").encode("utf-32-le")
    points = np.frombuffer(characters, np.uint32)
    owners = lengths_to_parent_indices(pc.utf8_length(padded).to_numpy())

    found_owners, found_hashes = [], []
    rolling = np.ones(len(points), np.uint32)
    for order in range(1, orders.stop):
        last_points = points[order - 1 :]
        size = len(last_points)
        rolling = (
            rolling[:size] ^ (rolling[:size] >> np.uint32(15)) ^ last_points
        ) * GOLDEN_RATIO_32
        if order in orders:
            inside = owners[:size] == owners[order - 1 :]
            found_owners.append(owners[:size][inside])
            found_hashes.append(rolling[inside] >> np.uint32(32 - bits))
    return np.concatenate(found_owners), np.concatenate(found_hashes)


def softmax(logits: np.ndarray) -> np.ndarray:
    """Each row of ``logits`` as probabilities."""
    powers = np.exp(logits - logits.max(axis=1, keepdims=True))
    return powers / powers.sum(axis=1, keepdims=True)
