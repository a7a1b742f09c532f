"""Extract article text from a host's pages by removing the boilerplate repeated around and inside the articles."""

from collections import Counter, defaultdict
from collections.abc import Generator, Iterator
from dataclasses import dataclass
from itertools import compress, count
from math import ceil, sqrt
from typing import NamedTuple

import numpy as np

from tidemark.llm.html_blocks import Block, TemplateSlots, parse_blocks
from tidemark.llm.suffix_array import count_pages_sharing_substring

Page = list[Block]
SlotCounts = tuple[Counter, ...]

# A passage inside an article must appear on at least this many pages to count as boilerplate.
MIN_PAGES_IN_ARTICLE = 3


class ExtractedText(NamedTuple):
    """A page's main text, with the number of words removed first as repeated text and then based on markup."""

    text: str
    repeated_words: int
    marked_words: int


@dataclass(frozen=True)
class BoilerplateRule:
    """Thresholds for classifying a shared substring of ``min_tokens`` words and block markers as boilerplate.

    In a template slot that mostly holds such substrings, two distinct pages are enough. In content slots, the
    substring must appear on ``site_share`` of the pages, which preserves quotations and republished articles.
    """

    min_tokens: int = 8
    site_share: float = 0.6

    def __post_init__(self):
        if self.min_tokens < 1 or not 0 < self.site_share <= 1:
            raise ValueError(
                "min_tokens must be positive, and site_share above 0 and at most 1"
            )

    def extract(self, htmls: list[str]) -> list[ExtractedText]:
        site = Site(htmls, self)
        for _ in site.learn(*_count_page_frequencies(site.pages, self.min_tokens)):
            pass
        return site.extracts()


class Site:
    """Some or all pages of a host, with the page frequency of the substrings that cover each word."""

    def __init__(self, htmls: list[str], rule: BoilerplateRule):
        self.rule = rule
        self.slots = TemplateSlots()
        self.pages = [parse_blocks(html, self.slots) for html in htmls]

    def learn(
        self, page_frequencies: list[list[np.ndarray]], distinct_pages: int
    ) -> Iterator[SlotCounts]:
        """Detect the template, yielding per-slot counts before use so the caller can merge in other shards' counts."""
        rule, self._sharing = self.rule, page_frequencies
        self._site_wide = max(
            MIN_PAGES_IN_ARTICLE, ceil(rule.site_share * distinct_pages)
        )
        # To override the markup, a substring must exceed site_share by two standard errors or appear on every page.
        significance_threshold = min(
            distinct_pages,
            ceil(rule.site_share * distinct_pages + sqrt(distinct_pages)),
        )
        self._surely_site_wide = max(MIN_PAGES_IN_ARTICLE + 1, significance_threshold)
        self._tallies = [
            _count_words_by_slot(page, frequencies)
            for page, frequencies in zip(self.pages, self._sharing)
        ]
        self._main_slots = yield from self._find_main_slots()
        self._template_slots = yield from self._find_template_slots()

    def extracts(self) -> list[ExtractedText]:
        return [self._extract(page_index) for page_index in range(len(self.pages))]

    def _extract(self, page_index: int) -> ExtractedText:
        page = self.pages[page_index]
        unique_blocks = self._unique_runs(page_index)
        article = self._article(unique_blocks, self._main_slots[page_index])
        text = " ".join([" ".join(block.words) for block in article])
        return ExtractedText(
            text,
            _count_page_words(page) - _count_page_words(unique_blocks),
            _count_page_words(unique_blocks) - _count_page_words(article),
        )

    def _find_main_slots(self) -> Generator[SlotCounts, None, list[int | None]]:
        """Select each page's slot with the most unique words across the host, preferring article markup.

        Sites also mark up teasers as articles, so such a slot is chosen only if it holds a sizeable share of the words.
        """
        unique_counts, word_counts = Counter(), Counter()
        for page_unique_counts, page_word_counts in self._tallies:
            unique_counts.update(page_unique_counts)
            word_counts.update(page_word_counts)
        yield unique_counts, word_counts

        def score_block(block: Block) -> tuple[int, int]:
            boost = 4 if block.in_article else 1
            return boost * unique_counts[block.slot], boost * word_counts[block.slot]

        candidates = (
            [block for block in page if not block.in_furniture and not block.is_link]
            for page in self.pages
        )
        return [
            max(blocks, key=score_block).slot if blocks else None
            for blocks in candidates
        ]

    def _find_template_slots(self) -> Generator[SlotCounts, None, set[int]]:
        """Find the slots that mostly hold repeated text, excluding duplicate articles from the word counts."""
        unique_counts = Counter()
        word_counts = Counter()
        page_counts = Counter()
        article_counts = Counter()
        for page, main_slot, (page_unique_counts, page_word_counts) in zip(
            self.pages, self._main_slots, self._tallies
        ):
            article_slots = self._article_slots(page, main_slot)
            is_duplicate = (
                2 * page_unique_counts[main_slot] < page_word_counts[main_slot]
            )
            for slot in page_word_counts.keys() - (
                article_slots if is_duplicate else set()
            ):
                unique_counts[slot] += page_unique_counts[slot]
                word_counts[slot] += page_word_counts[slot]
                page_counts[slot] += 1
            article_counts.update(article_slots)
        headline_counts = Counter(
            block.slot for page in self.pages for block in page if block.is_headline
        )
        main_slot_counts = Counter(self._main_slots)
        yield unique_counts, word_counts, page_counts, article_counts, headline_counts, main_slot_counts
        rare_slots = {
            slot for slot in article_counts if page_counts[slot] < MIN_PAGES_IN_ARTICLE
        }
        return {
            slot for slot in word_counts if 2 * unique_counts[slot] <= word_counts[slot]
        }.difference(rare_slots, headline_counts, main_slot_counts)

    def _article_slots(self, page: Page, main_slot: int | None) -> set[int]:
        slots = {block.slot for block in page if not block.in_furniture}
        return (
            set()
            if main_slot is None
            else slots & self.slots.inside(self.slots.container(main_slot), slots)
        )

    def _unique_runs(self, page_index: int) -> Page:
        page = self.pages[page_index]
        main_slot = self._main_slots[page_index]
        repeat_masks = (
            counts >= self._pages_needed(block)
            for block, counts in zip(page, self._sharing[page_index])
        )
        filtered_blocks = list(map(self._without, page, repeat_masks))
        # If most of a marked-up article would be removed, the host's pages are duplicates of one article.
        is_main_article = [
            block.in_article and block.slot == main_slot for block in page
        ]
        if 2 * _count_page_words(
            list(compress(filtered_blocks, is_main_article))
        ) < _count_page_words(list(compress(page, is_main_article))):
            content_slots = self._article_slots(page, main_slot) - self._template_slots
            filtered_blocks = [
                block if block.slot in content_slots else filtered
                for block, filtered in zip(page, filtered_blocks)
            ]
        return [block for block in filtered_blocks if block.words]

    def _pages_needed(self, block: Block) -> int:
        if block.slot in self._template_slots:
            return 2
        return self._surely_site_wide if block.in_article else self._site_wide

    def _without(self, block: Block, repeat_mask: np.ndarray) -> Block:
        """Empty a fully repeated block, or drop its long repeated runs. Short runs spill over from adjacent blocks."""
        repeated_count = np.count_nonzero(repeat_mask)
        if repeated_count == len(repeat_mask):
            return block._replace(words=[])
        if repeated_count < self.rule.min_tokens:
            return block
        keep_mask = np.ones(len(repeat_mask), bool)
        for start, stop in np.flatnonzero(
            np.diff(repeat_mask, prepend=False, append=False)
        ).reshape(-1, 2):
            keep_mask[start:stop] = stop - start < self.rule.min_tokens
        return block._replace(words=list(compress(block.words, keep_mask)))

    def _article(self, page: Page, main_slot: int | None) -> Page:
        """Return the blocks from the headline to the end of the article container, minus page chrome and link lists.

        Blocks after the container are comments and teasers. Without a headline, only article markup gives a clear start.
        """
        article_slots = self._article_slots(page, main_slot)
        candidates = [
            block
            for block in page
            if not block.in_furniture
            and (not block.is_link or block.is_headline or block.in_article)
        ]
        article_indices = [
            index
            for index, block in enumerate(candidates)
            if block.slot in article_slots
        ]
        if not article_indices:
            return [
                block for block in candidates if block.in_article or block.is_headline
            ]
        headline_indices = [
            index
            for index, block in enumerate(candidates[: article_indices[-1] + 1])
            if block.is_headline
        ]
        start = (
            min(headline_indices[-1], article_indices[0])
            if headline_indices
            else article_indices[0] if candidates[article_indices[0]].in_article else 0
        )
        return candidates[start : article_indices[-1] + 1]


def _count_page_frequencies(
    pages: list[Page], min_tokens: int
) -> tuple[list[list[np.ndarray]], int]:
    """Return the substring page frequencies, indexed by page, block and word, and the number of distinct pages."""
    tokens, page_ids, page_offsets, _ = build_token_streams(pages)
    return split_counts_by_block(
        pages, page_offsets, count_pages_sharing_substring(tokens, page_ids, min_tokens)
    ), len(set(page_offsets))


def build_token_streams(
    pages: list[Page],
) -> tuple[np.ndarray, np.ndarray, list[int], dict[str | int, int]]:
    """Tokenize the pages and concatenate the distinct ones.

    Return the tokens, each token's page id, each page's start offset, and the mapping from word or slot to token id.
    """
    id_counter = count(1)
    token_to_id: dict[str | int, int] = defaultdict(id_counter.__next__)
    offset_by_stream: dict[bytes, int] = {}
    streams, page_offsets, end = [], [], 0
    for page in pages:
        tokens: list[str | int] = []
        for block in page:
            tokens.append(block.slot)
            tokens += block.words
        stream = np.fromiter(
            map(token_to_id.__getitem__, tokens), np.int32, len(tokens)
        )
        page_offsets.append(offset_by_stream.setdefault(stream.tobytes(), end))
        if page_offsets[-1] == end:
            streams.append(np.append(stream, next(id_counter)))
            end += len(stream) + 1
    page_ids = np.repeat(np.arange(len(streams)), [len(stream) for stream in streams])
    return np.concatenate(streams), page_ids, page_offsets, token_to_id


def split_counts_by_block(
    pages: list[Page], page_offsets: list[int], counts: np.ndarray
) -> list[list[np.ndarray]]:
    """Split flat per-token counts into counts indexed by page, block and word."""
    counts_by_page: list[list[np.ndarray]] = [[] for _ in pages]
    for page, offset, block_counts in zip(pages, page_offsets, counts_by_page):
        for block in page:
            block_counts.append(counts[offset + 1 : offset + 1 + len(block.words)])
            offset += 1 + len(block.words)
    return counts_by_page


def _count_words_by_slot(
    page: Page, page_frequencies: list[np.ndarray]
) -> tuple[Counter[int], Counter[int]]:
    """Return per-slot counts of the words that no other page repeats, and of all the page's words."""
    unique_counts, word_counts = Counter(), Counter()
    for block, counts in zip(page, page_frequencies):
        unique_counts[block.slot] += np.count_nonzero(counts == 1)
        word_counts[block.slot] += len(counts)
    return unique_counts, word_counts


def _count_page_words(page: Page) -> int:
    return sum([len(block.words) for block in page])
