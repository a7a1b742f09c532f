"""Encode and decode text with a byte-level BPE vocabulary."""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import count
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from tidemark.llm.batches import (
    batch_udf,
    concatenate_ranges,
    lengths_to_offsets,
    slice_by_bytes,
)
from tidemark.llm.corpus import to_valid_text, with_struct_fields
from tidemark.llm.merge_replay import MergeReplay, Vocabulary

# Pre-tokenization pattern of the common 50,000-token vocabularies. Merges never cross the resulting word boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Hex code points of letters and numbers added after Unicode 16. tiktoken sees them as unassigned, so they split words.
POST_UNICODE_16_CODE_POINTS = (
    "558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959 "
    "10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8 "
    "16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 "
    "1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED "
    "1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F"
)
POST_UNICODE_16_PATTERN = (
    "["
    + regex.sub(
        r"(\w+) ?", lambda match: chr(int(match[1], 16)), POST_UNICODE_16_CODE_POINTS
    )
    + "]"
)
NONCHARACTER = "\uffff"

SHARD_BYTES = 12 << 20


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    pattern: str = SPLIT_PATTERN,
    round_trip: bool = False,
    shard_bytes: int = SHARD_BYTES,
    text_column: str = "text",
) -> DataFrame:
    """Add a ``token_ids`` column and, if ``round_trip`` is set, a ``decoded`` column with the decoded bytes.

    Merges are applied once to the distinct words of each shard, which holds about ``shard_bytes`` of text. Words are
    tokenized independently, so sharding does not affect the ids and no shuffle is needed. There are no special tokens.
    Null and empty texts produce no tokens, and duplicate rows are each encoded. See the package docstring for other
    edge cases.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode_partition(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decode_table = _build_decode_table(broadcast_vocab.value)
        splitter = regex.compile(pattern)
        for shard in _iter_shards(batches, shard_bytes):
            for ids in _encode_shard(shard, broadcast_vocab.value, splitter):
                fields = {"token_ids": ids} | (
                    {"decoded": _decode(ids, decode_table)} if round_trip else {}
                )
                yield pa.StructArray.from_arrays(list(fields.values()), list(fields))

    schema = (
        "token_ids array<int>, decoded binary" if round_trip else "token_ids array<int>"
    )
    return with_struct_fields(
        docs, batch_udf(encode_partition, schema)(to_valid_text(text_column))
    )


def decode(
    df: DataFrame, vocabulary: Vocabulary, *, ids_column: str = "token_ids"
) -> DataFrame:
    """Decode each id list into a ``decoded`` column, which is null if the list is null or has a null or unknown id.

    The column is binary because a slice of a longer token sequence may end in the middle of a character.
    """
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(vocabulary)

    def decode_partition(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decode_table = _build_decode_table(broadcast_vocab.value)
        return (_decode(ids, decode_table) for ids in batches)

    return df.withColumn("decoded", batch_udf(decode_partition, "binary")(ids_column))


def _iter_shards(
    batches: Iterable[pa.Array], shard_bytes: int
) -> Iterator[list[pa.Array]]:
    """Regroup batches of texts into lists of slices that together hold about ``shard_bytes``."""
    shard, size = [], 0
    for texts in batches:
        for row_slice in slice_by_bytes(texts):
            shard.append(texts[row_slice])
            size += shard[-1].nbytes
            if size >= shard_bytes:
                yield shard
                shard, size = [], 0
    if shard:
        yield shard


def _encode_shard(
    shard: list[pa.Array], vocabulary: Vocabulary, splitter: regex.Pattern
) -> Iterator[pa.ListArray]:
    """Yield one array of token id lists for each slice of texts in the shard."""
    word_to_id: dict[str, int] = defaultdict(count().__next__)

    def to_word_ids(words: Iterator[str]) -> np.ndarray:
        return np.fromiter(map(word_to_id.__getitem__, words), np.int32)

    word_ids_by_slice = [
        list(map(to_word_ids, _pretokenize(texts, splitter))) for texts in shard
    ]
    words = [word.encode() for word in word_to_id]
    word_to_id.clear()
    tokens, word_offsets = MergeReplay(vocabulary, words).run()
    lengths = np.diff(word_offsets)
    for sequences in word_ids_by_slice:
        word_ids = np.concatenate(sequences)
        offsets = lengths_to_offsets(lengths[word_ids])[
            lengths_to_offsets([len(sequence) for sequence in sequences])
        ]
        ids = tokens[concatenate_ranges(word_offsets[word_ids], lengths[word_ids])]
        yield pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids)


def _pretokenize(texts: pa.Array, splitter: regex.Pattern) -> Iterator[Iterator[str]]:
    """Split each text into words using Unicode 16 character classes."""
    masked_texts = pc.replace_substring_regex(
        texts, POST_UNICODE_16_PATTERN, NONCHARACTER
    )
    for text, masked in zip(texts.to_pylist(), masked_texts.to_pylist()):
        matches = splitter.finditer(masked, concurrent=False)
        if masked == text:
            yield map(itemgetter(0), matches)
        else:
            yield map(text.__getitem__, (slice(*match.span()) for match in matches))


def _build_decode_table(vocabulary: Vocabulary) -> pa.Array:
    """Build a lookup table from token id to bytes, with a trailing null entry for unknown ids."""
    id_to_token = {rank: token for token, rank in vocabulary.ranks.items()}
    return pa.array(
        [id_to_token.get(rank) for rank in range(vocabulary.size + 1)], pa.binary()
    )


def _decode(ids: pa.ListArray, decode_table: pa.Array) -> pa.Array:
    unknown_id = len(decode_table) - 1
    flat_ids = ids.flatten().fill_null(unknown_id).to_numpy()
    token_bytes = decode_table.take(
        np.where((flat_ids < 0) | (flat_ids > unknown_id), unknown_id, flat_ids)
    )
    offsets = pa.array(
        lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy()), pa.int32()
    )
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets, token_bytes, mask=ids.is_null()), b""
    )
