"""Detect documents that contain verbatim or paraphrased benchmark items.

Every document passage is projected into a latent space and compared with the benchmark passages by cosine
similarity. The few similar pairs, plus all pairs that share a word n-gram, are then verified by word-level longest
common subsequence (LCS) and checked for the answer. Items with too few words use exact substring matching.
"""

import logging
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain, pairwise
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    ceil,
    coalesce,
    col,
    collect_set,
    count_if,
    lit,
    pmod,
    struct,
    xxhash64,
)

from policyloom.llm import latent
from policyloom.llm.arrays import (
    GOLDEN_GAMMA,
    decode_utf8,
    lengths_to_offsets,
    pack_binary,
    split_batches,
    find_true_runs,
    unpack_binary,
)
from policyloom.llm.documents import select_keyed_texts, encode_utf8, drop_by_row_key
from policyloom.llm.latent import PASSAGE_WORDS, STRIDE_WORDS, LatentSpace
from policyloom.matrices import batch_slices, squared_norms
from policyloom.scratch import Counted, checkpoint_and_count

logger = logging.getLogger(__name__)

_PASSAGE_SCHEMA = "item_id bigint, words binary, answer binary, words_left int, features binary, whole_text binary"
_LEAK_SCHEMA = "row_key struct<id: long, version: long>, item_id long, word_start long, overlap double, answered boolean"

# Maps (text index, item ID) to its best match: (overlap, whether the answer was found, negated start word index).
_BestMatches = dict[tuple[int, int | None], tuple[float, bool, int]]

# Number of most frequent corpus terms in the latent space's vocabulary, in addition to the benchmark's terms.
_COMMON_TERMS = 2048
# Cap the corpus's total weight in the fit at this fraction of `rank` benchmark passages so it cannot dominate them.
_CORPUS_WEIGHT = 1 / 8
# Size of the boolean prefilter that rejects nearly all n-grams before the dictionary lookup.
_NGRAM_HASH_SLOTS = 2**22
# Number of bytes that count as one passage when sizing blocks of exact-match items.
_PASSAGE_BYTES = 512
# A CJK character carries about as much information as this many Latin characters.
_WIDE_CHAR_WEIGHT = 3


@dataclass(frozen=True)
class LeakRules:
    """Thresholds and search settings for benchmark leak detection.

    Each item is split into equal passages of up to 48 words, each starting at the midpoint of the previous one.
    A passage's *overlap* with a document window is the smaller of the fraction of its words found there in order
    and the fraction of its IDF weight found there. A leak requires `min_overlap`, or `min_overlap_with_answer`
    if the item's answer appears verbatim nearby. If an item has no explicit answer, its last `closing_words` words
    are used instead.

    Items with fewer than `min_words` words, or in a caseless script (which may lack word separators), leak wherever
    all their alphanumeric characters appear contiguously. This requires `min_letters` characters, with East Asian
    wide characters counting as three. Items below both minimums are indistinguishable from chance matches, so they
    are skipped and their count is logged as a warning.

    A full-length passage becomes a candidate at a cosine similarity of `min_cosine`; the threshold scales down for
    shorter passages. Sharing `min_words` consecutive words also makes it a candidate regardless of similarity, so
    no verbatim copy is missed. The latent space has `rank` dimensions and is fitted on all corpus and benchmark
    passages. Benchmarks with more than `block_passages` passages are searched in blocks to bound task memory.
    """

    min_overlap: float = 0.65
    min_overlap_with_answer: float = 0.5
    closing_words: int = 4
    min_words: int = 6
    min_cosine: float = 0.4
    rank: int = 256
    block_passages: int = 1024
    min_letters: int = 24


DEFAULT_RULES = LeakRules()


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: LeakRules = DEFAULT_RULES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per document and leaked item: `row_key`, `item_id`, `word_start`, `overlap` and `answered`.

    `benchmark` has `item_id`, `text` and optionally `answer`. Text is tokenised into lowercase alphanumeric words,
    so punctuation and whitespace differences cannot hide a leak. The corpus is never shuffled.
    """
    texts_df = select_keyed_texts(docs, id_col, text_col).drop("id")
    is_passage = F.length("words") > 0
    is_whole_text = col("whole_text").isNotNull()
    queries = checkpoint_and_count(
        _split_items_into_passages(benchmark, rules),
        passages=count_if(is_passage),
        whole=F.sum(ceil(F.length("whole_text") / _PASSAGE_BYTES)),
        too_short=count_if(~is_passage & ~is_whole_text),
    )
    if queries.totals["too_short"]:
        logger.warning(
            "%d benchmark items are too short to be searched for",
            queries.totals["too_short"],
        )
    leak_dfs = [
        *_search_passages(
            texts_df,
            Counted(queries.rows.filter(is_passage), queries.totals["passages"]),
            rules,
        ),
        *_search_exact_matches(
            texts_df,
            Counted(queries.rows.filter(is_whole_text), queries.totals["whole"] or 0),
            rules,
        ),
    ]
    if len(leak_dfs) < 2:
        return (
            leak_dfs[0]
            if leak_dfs
            else docs.sparkSession.createDataFrame([], _LEAK_SCHEMA)
        )
    best_match = F.max(
        struct("overlap", "answered", (-col("word_start")).alias("earliness"))
    ).alias("best")
    leaks_df = (
        reduce(DataFrame.union, leak_dfs).groupBy("row_key", "item_id").agg(best_match)
    )
    return leaks_df.selectExpr(
        "row_key",
        "item_id",
        "-best.earliness AS word_start",
        "best.overlap",
        "best.answered",
    )


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: LeakRules = DEFAULT_RULES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's ID, a `contaminated` flag, its sorted leaked `item_ids` and their maximum `overlap`.

    Texts are searched in full. Null and empty texts are never flagged, and null or empty items match nothing.
    An item with a null ID flags the row but is omitted from `item_ids`. Each row is evaluated on its own text,
    even if its ID is null or duplicated. Other columns are ignored. Empty `docs` gives an empty result, and an
    empty benchmark flags nothing.
    """
    leaks_by_doc = find_leaks(docs, benchmark, rules, id_col, text_col).groupBy(
        "row_key"
    )
    leaks_df = leaks_by_doc.agg(
        array_sort(collect_set("item_id")).alias("items"),
        F.max("overlap").alias("overlap"),
    )
    return (
        select_keyed_texts(docs, id_col, text_col)
        .join(leaks_df, "row_key", "left")
        .select(
            col("id").alias(id_col),
            col("items").isNotNull().alias("contaminated"),
            coalesce("items", array()).alias("item_ids"),
            coalesce("overlap", lit(0.0)).alias("overlap"),
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: LeakRules = DEFAULT_RULES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows of `docs` that `flag_contaminated` does not flag, preserving all columns and duplicates."""
    return drop_by_row_key(
        docs, find_leaks(docs, benchmark, rules, id_col, text_col), id_col, text_col
    )


def lcs_length(masks: dict[int, int], length: int, words: list[int]) -> int:
    """Return the LCS length of `words` and a sequence given as per-word position bitmasks (Hyyrö, 2004)."""
    unmatched = full_mask = (1 << length) - 1
    for mask in filter(None, map(masks.get, words)):
        matched = unmatched & mask
        unmatched = (unmatched + matched | unmatched - matched) & full_mask
    return length - unmatched.bit_count()


def _search_passages(
    texts_df: DataFrame, passages: Counted, rules: LeakRules
) -> Iterator[DataFrame]:
    """Yield a DataFrame of leaks for each block of `passages`."""
    if not passages.count:
        return
    idf, num_strides = latent.compute_idf(texts_df)
    common_terms = np.argsort(idf, kind="stable")[: _COMMON_TERMS + 1]
    passage_weight = min(_CORPUS_WEIGHT * rules.rank / max(num_strides / 2, 1), 1)

    def search_block(block_df: DataFrame) -> DataFrame:
        queries = block_df.toArrow()
        svd = latent.RandomisedSvd(
            np.union1d(_unpack_features(queries), common_terms), idf, rules.rank
        )
        corpus_sketch = svd.sketch(texts_df.select("text"), latent.iter_feature_rows)
        space = svd.solve(
            passage_weight * corpus_sketch
            + svd.sketch(block_df, lambda batch: [_unpack_features(batch)])
        )
        return texts_df.mapInArrow(
            lambda batches: _PassageSearcher(queries, space, idf, rules).run(batches),
            _LEAK_SCHEMA,
        )

    yield from map(search_block, _split_into_blocks(passages, "words", rules))


def _search_exact_matches(
    texts_df: DataFrame, items: Counted, rules: LeakRules
) -> Iterator[DataFrame]:
    """Yield a DataFrame of exact substring matches for each block of `items`, whose count is measured in passages."""
    for block_df in _split_into_blocks(items, "whole_text", rules):
        if len(queries := block_df.toArrow()):
            yield texts_df.mapInArrow(
                partial(_find_substring_matches, queries), _LEAK_SCHEMA
            )


def _split_into_blocks(
    wanted: Counted, content_col: str, rules: LeakRules
) -> list[DataFrame]:
    num_blocks = -(-wanted.count // rules.block_passages)
    block_id = pmod(xxhash64("item_id", content_col), lit(num_blocks))
    return [wanted.rows.filter(block_id == i) for i in range(num_blocks)]


class _Passage(NamedTuple):
    """A benchmark passage with precomputed position bitmasks and IDF weights for overlap scoring."""

    item_id: int | None
    length: int
    masks: dict[int, int]
    weights: dict[int, float]
    answer: bytes
    words_left: int

    @classmethod
    def of(cls, row: dict, idf: np.ndarray) -> "_Passage":
        words = np.frombuffer(row["words"], np.uint64)
        masks = {}
        for position, word in enumerate(words.tolist()):
            masks[word] = masks.get(word, 0) | 1 << position
        weights = dict(
            zip(words.tolist(), idf[latent.hashes_to_features(words)].tolist())
        )
        total_weight = sum(weights.values())
        normalized_weights = {
            word: weight / total_weight for word, weight in weights.items()
        }
        return cls(
            row["item_id"],
            len(words),
            masks,
            normalized_weights,
            row["answer"],
            row["words_left"],
        )

    def check(
        self, words: np.ndarray, start: int, min_overlap: float
    ) -> tuple[float, bool]:
        """Return the overlap with the text window around word `start`, and whether the answer appears nearby."""
        window_start = max(start - STRIDE_WORDS, 0)
        window = words[window_start : start + PASSAGE_WORDS + STRIDE_WORDS].tolist()
        overlap = round(sum(map(self.weights.get, self.weights.keys() & window)), 9)
        if overlap < min_overlap:
            return overlap, False
        answer_window = words[
            window_start : start
            + 2 * PASSAGE_WORDS
            + self.words_left
            + len(self.answer) // 8
        ]
        lcs_ratio = lcs_length(self.masks, self.length, window) / self.length
        return (
            min(overlap, lcs_ratio),
            bool(self.answer) and self.answer in answer_window.tobytes(),
        )


class _NgramMatcher:
    """Finds all n-grams of `length` words that a text shares with the benchmark passages."""

    def __init__(self, passages: list[np.ndarray], length: int):
        self._length = length
        self._holders: dict[int, set[int]] = {}
        for passage_idx, words in enumerate(passages):
            for ngram in self._runs(words).tolist():
                self._holders.setdefault(ngram, set()).add(passage_idx)
        self._is_taken = np.zeros(_NGRAM_HASH_SLOTS, bool)
        self._is_taken[
            np.fromiter(self._holders, np.int64) & (_NGRAM_HASH_SLOTS - 1)
        ] = True

    def find(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (text index, passage start word, benchmark passage index) once per pair that shares an n-gram."""
        ngrams = self._runs(words)
        positions = np.flatnonzero(self._is_taken[ngrams & (_NGRAM_HASH_SLOTS - 1)])
        text_indices = np.searchsorted(offsets, positions, "right") - 1
        text_starts = offsets[text_indices]
        text_ends = offsets[text_indices + 1]
        last_passages = np.maximum((text_ends - text_starts - 1) // STRIDE_WORDS - 1, 0)
        starts = STRIDE_WORDS * np.minimum(
            (positions - text_starts) // STRIDE_WORDS, last_passages
        )
        shared_ngrams: dict[tuple[int, int], set[int]] = {}
        for text_idx, start, ngram in np.column_stack(
            [text_indices, starts, ngrams[positions]]
        )[positions + self._length <= text_ends].tolist():
            if ngram in self._holders:
                shared_ngrams.setdefault((text_idx, start), set()).add(ngram)
        for (text_idx, start), passage_ngrams in shared_ngrams.items():
            for passage_idx in set().union(*map(self._holders.get, passage_ngrams)):
                yield text_idx, start, passage_idx

    def _runs(self, words: np.ndarray) -> np.ndarray:
        """Return the hash of the n-gram starting at each word."""
        hashes = np.zeros(max(len(words) - self._length + 1, 0), np.uint64)
        for offset in range(self._length):
            hashes *= GOLDEN_GAMMA
            hashes += words[offset : offset + len(hashes)]
        return hashes.view(np.int64)


class _PassageSearcher:
    """Searches one partition of documents for one block of benchmark passages."""

    def __init__(
        self, wanted: pa.Table, space: LatentSpace, idf: np.ndarray, rules: LeakRules
    ):
        self._space = space
        self._squared_idf = idf**2
        self._rules = rules
        self._term_numbers = space.term_numbers()
        self._passages = [_Passage.of(row, idf) for row in wanted.to_pylist()]
        words = [
            np.frombuffer(buffer, np.uint64) for buffer in wanted["words"].to_pylist()
        ]
        self._shared_runs = _NgramMatcher(
            words, min(max(rules.min_words, 1), STRIDE_WORDS)
        )
        features = _unpack_features(wanted)
        norms = np.linalg.norm(idf[features], axis=1)
        queries = space.project(self._term_numbers[features]) / norms[:, None]
        # Scale each query so that its match threshold is 1. Dividing by the fraction retained after projection
        # gives poorly represented passages more candidates rather than fewer.
        length_factors = np.sqrt(
            [passage.length / PASSAGE_WORDS for passage in self._passages]
        )
        thresholds = (
            rules.min_cosine * length_factors * np.maximum(squared_norms(queries), 1e-9)
        )
        self._queries = np.ascontiguousarray(
            (queries / thresholds[:, None]).T, np.float32
        )
        # Frequently leaked items have low IDF weights, so surrounding words could dominate the score. To prevent
        # this, cap a document passage's norm at that of a full-length passage with weights like the item's.
        self._greatest_norms = (norms / length_factors).astype(np.float32)

    def run(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the leaks found in batches of `row_key` and `text`."""
        rules = self._rules
        min_overlap = min(rules.min_overlap, rules.min_overlap_with_answer)
        for batch in split_batches(batches):
            words, offsets = latent.hash_words(batch["text"])
            best_matches: _BestMatches = {}
            for text_idx, start, passage_idx in chain(
                self._candidates(words, offsets), self._shared_runs.find(words, offsets)
            ):
                passage = self._passages[passage_idx]
                text_words = words[offsets[text_idx] : offsets[text_idx + 1]]
                overlap, has_answer = passage.check(text_words, start, min_overlap)
                if overlap >= rules.min_overlap or (
                    has_answer and overlap >= rules.min_overlap_with_answer
                ):
                    match_key = text_idx, passage.item_id
                    best_matches[match_key] = max(
                        best_matches.get(match_key, ()), (overlap, has_answer, -start)
                    )
            if best_matches:
                yield _build_leak_batch(batch, best_matches)

    def _candidates(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (text index, passage start word, benchmark passage index) for similar pairs in the latent space."""
        strides, stride_offsets = latent.feature_rows(words, offsets, STRIDE_WORDS)
        text_indices, first_strides, second_strides = latent.passage_strides(
            stride_offsets
        )
        starts = STRIDE_WORDS * (first_strides - stride_offsets[text_indices])
        for chunk in batch_slices(len(text_indices), 512):
            first = first_strides[chunk]
            second = second_strides[chunk]
            stride_vectors = self._space.project(
                self._term_numbers[strides[first[0] : second[-1] + 1]]
            )
            features = np.sort(np.hstack([strides[first], strides[second]]), axis=1)
            squared_idf = self._squared_idf[features]
            norms = np.sqrt(
                squared_idf.sum(axis=1)
                + 2
                * (squared_idf[:, 1:] * (features[:, 1:] == features[:, :-1])).sum(
                    axis=1
                )
            )
            dot_products = (
                stride_vectors[first - first[0]] + stride_vectors[second - first[0]]
            ) @ self._queries
            is_candidate = (dot_products >= norms[:, None]) | (
                dot_products >= self._greatest_norms
            )
            rows, passage_indices = np.divmod(
                np.flatnonzero(is_candidate), max(len(self._passages), 1)
            )
            yield from zip(
                text_indices[chunk][rows].tolist(),
                starts[chunk][rows].tolist(),
                passage_indices.tolist(),
            )


def _find_substring_matches(
    wanted: pa.Table, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield leaks where a text contains a `wanted` item as a substring, ignoring non-alphanumeric characters."""
    automaton = ahocorasick.Automaton()
    for normalized, item in zip(
        _to_normalized_strings(*latent.encode_alphanumeric(wanted["whole_text"])),
        wanted.to_pylist(),
    ):
        automaton.add_word(
            normalized, [*automaton.get(normalized, []), (len(normalized), item)]
        )
    automaton.make_automaton()
    for batch in split_batches(batches):
        codes, offsets = latent.encode_alphanumeric(batch["text"])
        best_matches: _BestMatches = {}
        for text_idx, normalized in enumerate(_to_normalized_strings(codes, offsets)):
            if not any(automaton.iter(normalized)):
                continue
            is_alnum = codes[offsets[text_idx] : offsets[text_idx + 1]] > 0
            starts, ends = find_true_runs(is_alnum, lengths_to_offsets([len(is_alnum)]))
            words = latent.hash_words(batch["text"][text_idx : text_idx + 1])[0]
            word_ends = np.cumsum(ends - starts)
            for match_end, items in automaton.iter(normalized):
                for length, item in items:
                    start, end = np.searchsorted(
                        word_ends, [match_end + 1 - length, match_end], "right"
                    ).tolist()
                    window = words[
                        max(start - STRIDE_WORDS, 0) : end
                        + 2 * PASSAGE_WORDS
                        + len(item["answer"]) // 8
                    ]
                    match_key = (text_idx, item["item_id"])
                    has_answer = item["answer"] in window.tobytes()
                    best_matches[match_key] = max(
                        best_matches.get(match_key, ()), (1.0, has_answer, -start)
                    )
        if best_matches:
            yield _build_leak_batch(batch, best_matches)


def _to_normalized_strings(codes: np.ndarray, offsets: np.ndarray) -> list[str]:
    """Convert `encode_alphanumeric` output to strings, dropping separators and shifting codes past the surrogates."""
    positions = np.flatnonzero(codes)
    joined = (codes[positions].astype("<u4") + 2**16).tobytes().decode("utf-32-le")
    return [
        joined[start:end]
        for start, end in pairwise(np.searchsorted(positions, offsets).tolist())
    ]


def _build_leak_batch(
    batch: pa.RecordBatch, best_matches: _BestMatches
) -> pa.RecordBatch:
    (text_indices, item_ids), (overlaps, answer_flags, negated_starts) = zip(
        *best_matches
    ), zip(*best_matches.values())
    columns = [
        batch["row_key"].take(list(text_indices)),
        pa.array(item_ids, pa.int64()),
        -np.array(negated_starts),
    ]
    names = ["row_key", "item_id", "word_start", "overlap", "answered"]
    return pa.record_batch(
        [*columns, pa.array(overlaps, pa.float64()), pa.array(answer_flags)], names
    )


def _passage_spans(length: int) -> list[tuple[int, int]]:
    """Split `length` words into equal spans, adding an overlapping span between each pair of adjacent midpoints."""
    bounds = lengths_to_offsets(
        [
            len(chunk)
            for chunk in np.array_split(range(length), -(-length // PASSAGE_WORDS))
        ]
    )
    return [
        *pairwise(bounds.tolist()),
        *pairwise(((bounds[:-1] + bounds[1:]) // 2).tolist()),
    ]


def _uses_exact_matching(text: str, has_passages: bool, rules: LeakRules) -> bool:
    alnum_chars = [
        char for char in unicodedata.normalize("NFKC", text) if char.isalnum()
    ]
    if has_passages and "Lo" not in map(unicodedata.category, alnum_chars):
        return False
    weighted_length = sum(
        _WIDE_CHAR_WEIGHT if unicodedata.east_asian_width(char) == "W" else 1
        for char in alnum_chars
    )
    return weighted_length >= max(rules.min_letters, 1)


def _split_items_into_passages(benchmark: DataFrame, rules: LeakRules) -> DataFrame:
    """Return a `words` row per passage, a `whole_text` row per exact-match item, and a row with neither otherwise."""

    def split_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            hashed = (latent.hash_words(batch[name]) for name in ("text", "answer"))
            items, answers = (
                np.split(words, offsets[1:-1]) for words, offsets in hashed
            )
            rows, texts = [], decode_utf8(batch["text"])
            for item_id, text, words, explicit_answer in zip(
                batch["item_id"].to_pylist(), texts, items, answers
            ):
                answer = (
                    explicit_answer
                    if len(explicit_answer)
                    else words[len(words) - rules.closing_words :]
                )
                spans = (
                    _passage_spans(len(words))
                    if len(words) >= max(rules.min_words, 1)
                    else []
                )
                for start, end in spans:
                    rows.append(
                        (
                            item_id,
                            words[start:end],
                            answer.tobytes(),
                            len(words) - start,
                            None,
                        )
                    )
                whole_text = (
                    text.encode()
                    if _uses_exact_matching(text, bool(spans), rules)
                    else None
                )
                if whole_text or not spans:
                    rows.append(
                        (item_id, words[:0], explicit_answer.tobytes(), 0, whole_text)
                    )
            if rows:
                ids, passages, answers, words_left, whole_texts = zip(*rows)
                words, offsets = np.concatenate(passages), lengths_to_offsets(
                    [len(passage) for passage in passages]
                )
                features = pack_binary(
                    *latent.feature_rows(words, offsets, PASSAGE_WORDS)
                )
                columns = [
                    pa.array(ids, pa.int64()),
                    pack_binary(words, offsets),
                    answers,
                    pa.array(words_left, pa.int32()),
                ]
                names = [
                    "item_id",
                    "words",
                    "answer",
                    "words_left",
                    "features",
                    "whole_text",
                ]
                yield pa.record_batch(
                    [*columns, features, pa.array(whole_texts, pa.binary())], names
                )

    answer = encode_utf8("answer") if "answer" in benchmark.columns else lit(b"")
    items_df = benchmark.select(
        col("item_id").cast("long"),
        encode_utf8("text").alias("text"),
        answer.alias("answer"),
    )
    return items_df.distinct().mapInArrow(split_items, _PASSAGE_SCHEMA)


def _unpack_features(passages: pa.Table | pa.RecordBatch) -> np.ndarray:
    return unpack_binary(passages["features"], np.int32).reshape(-1, PASSAGE_WORDS)
