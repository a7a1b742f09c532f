"""Compact storage format for parsed pages: block layout metadata plus all words as a single text."""

import pickle
from collections.abc import Sequence
from itertools import chain, pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from tidemark.llm.batches import lengths_to_offsets
from tidemark.llm.boilerplate import BoilerplateRule, Site
from tidemark.llm.html_blocks import Block


def serialize(value: Any) -> bytes:
    pickled = pickle.dumps(value)
    return len(pickled).to_bytes(8) + pa.Codec("zstd", 3).compress(
        pickled, asbytes=True
    )


def deserialize(payload: bytes) -> Any:
    return pickle.loads(pa.decompress(payload[8:], int.from_bytes(payload[:8]), "zstd"))


def join_words(site: Site) -> bytes:
    """Concatenate all words in page order, each followed by a space."""
    return "".join(
        [" ".join(block.words) + " " for block in chain.from_iterable(site.pages)]
    ).encode()


class SiteLayout:
    """The structure of a site's pages, without the words. A block tokenizes to a slot marker followed by its words."""

    def __init__(self, site: Site):
        blocks = list(chain.from_iterable(site.pages))
        self._slots = site.slots
        self._page_sizes = np.array([len(page) for page in site.pages], np.int32)
        self._block_sizes = np.array([len(block.words) for block in blocks], np.int32)
        self._block_slots = np.array([block.slot for block in blocks], np.int32)
        self._block_flags = np.array([block[2:] for block in blocks], bool)

    def page_starts(self) -> np.ndarray:
        """Return the offset of each page's first token, followed by the total token count."""
        return lengths_to_offsets(self._block_sizes + 1)[
            lengths_to_offsets(self._page_sizes)
        ]

    def tokens(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return positive token ids and token hashes. The hashes do not depend on which pages were read."""
        words = (
            pc.split_pattern(pa.array([text], pa.large_binary()), " ")
            .flatten()[:-1]
            .dictionary_encode()
        )
        slot_hashes = self._slots.digests()
        hashes = chain(
            [0],
            slot_hashes,
            map(xxh3_64_intdigest, words.dictionary.to_numpy(zero_copy_only=False)),
        )
        word_ids = words.indices.to_numpy() + 1 + len(slot_hashes)
        token_ids = np.insert(
            word_ids, lengths_to_offsets(self._block_sizes)[:-1], self._block_slots + 1
        )
        return token_ids, np.fromiter(hashes, np.uint64)[token_ids]

    def site(self, rule: BoilerplateRule, text: bytes | None = None) -> Site:
        """Reconstruct the site. Without ``text``, words are integer placeholders, sufficient to learn the template."""
        offsets = lengths_to_offsets(self._block_sizes).tolist()
        words: Sequence = (
            range(offsets[-1]) if text is None else text.decode().split(" ")
        )
        fields = zip(
            pairwise(offsets), self._block_slots.tolist(), self._block_flags.tolist()
        )
        blocks = [
            Block(words[start:stop], slot, *flags)
            for (start, stop), slot, flags in fields
        ]
        site = Site([], rule)
        site.slots = self._slots
        site.pages = [
            blocks[start:stop]
            for start, stop in pairwise(lengths_to_offsets(self._page_sizes))
        ]
        return site
