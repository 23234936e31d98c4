"""Burrows-Wheeler transform (BWT) and longest common prefix (LCP) array for a collection of short strings.

Implements the construction of Bauer, Cox, Rosone and Sciortino (2012). The transform has one row per suffix, in
sorted order, holding the symbol that precedes the suffix and the length of its LCP with the previous row.
Each step processes one column of the strings, from last to first, and inserts one row per string.
The rows are stored in a file that each step reads and rewrites sequentially, one block at a time.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
from pyarrow import NativeFile
from pyarrow.fs import FileSystem, SubTreeFileSystem

from policyloom.llm.arrays import concat_ranges, lengths_to_offsets
from policyloom.sources.files import resolve_task_file_system

BLOCK_ROWS = 2**19

# Start-of-string sentinel, which sorts before every other symbol.
_START = 0


class BurrowsWheelerTransform(NamedTuple):
    """A completed BWT: its blocks of rows, the count of each symbol, and the row index of each full string."""

    blocks: Iterator[np.ndarray]
    symbol_counts: np.ndarray
    string_rows: np.ndarray


class _Insertions(NamedTuple):
    """The suffixes inserted in one step, sorted by row, with their LCP lengths against the rows `above` and `below`."""

    strings: np.ndarray
    rows: np.ndarray
    above: np.ndarray
    below: np.ndarray


@contextmanager
def collection_transform(
    strings: np.ndarray, lengths: np.ndarray, folder: str, block_rows: int = BLOCK_ROWS
) -> Iterator[BurrowsWheelerTransform]:
    """Build the BWT of the non-empty `strings[i, :lengths[i]]` in temporary files that are deleted on exit.

    Each block holds two arrays: symbols, numbered from 1 in byte order, and LCP lengths. Each string
    has a unique end marker, so a common prefix never extends past the end of a string.
    """
    is_present = np.bincount(strings.ravel(), minlength=256) > 0
    dtype = np.min_scalar_type(max(is_present.sum(), strings.shape[1]))
    byte_to_symbol = np.cumsum(is_present).astype(dtype)
    counts, size = np.zeros(is_present.sum() + 1, np.int64), 0
    step = _Insertions(*[np.zeros(0, np.int64)] * 4)
    with _task_temp_folder(folder) as fs:
        fs.open_output_stream(_file_name(lengths.max() + 1)).close()
        for start in range(lengths.max(), -1, -1):
            step = _add_empty_suffixes(step, np.flatnonzero(lengths == start))
            symbols = (
                byte_to_symbol[strings[step.strings, start - 1]]
                if start
                else np.full(len(lengths), _START, dtype)
            )
            size += len(symbols)
            with (
                fs.open_input_stream(_file_name(start + 1)) as source,
                fs.open_output_stream(_file_name(start)) as sink,
            ):
                next_step = _extend(
                    _merge_insertions(source, sink, step, symbols, size, block_rows),
                    step,
                    symbols,
                    counts,
                )
            # Some file systems flush overwritten files to disk. A file that is deleted promptly stays in the cache.
            fs.delete_file(_file_name(start + 1))
            step = next_step if start else step
        with fs.open_input_stream(_file_name(0)) as final_file:
            blocks = (
                _read_block(final_file, min(block_rows, size - offset), dtype)
                for offset in range(0, size, block_rows)
            )
            yield BurrowsWheelerTransform(
                blocks, counts, step.rows[np.argsort(step.strings)]
            )


def compute_window_classes(
    transform: BurrowsWheelerTransform, windows: np.ndarray, width: int
) -> np.ndarray:
    """Return equivalence class IDs for the first `windows[i]` length-`width` substrings of each string, padded with -1.

    Substrings share an ID if and only if they are equal: their suffixes form a run of rows with LCP >= `width`.
    """
    size = int(transform.symbol_counts.sum())
    next_suffix = np.empty(size, np.min_scalar_type(size))
    is_run_start = np.empty(size, bool)
    bucket_heads = lengths_to_offsets(transform.symbol_counts)[:-1]
    offset = 0
    for symbols, lcp in transform.blocks:
        counts = np.bincount(symbols, minlength=len(bucket_heads))
        next_suffix[np.repeat(bucket_heads, counts) + concat_ranges(counts)] = (
            offset + np.argsort(symbols, kind="stable")
        )
        is_run_start[offset : offset + len(symbols)] = lcp < width
        bucket_heads = bucket_heads + counts
        offset = offset + len(symbols)

    run_ids = np.cumsum(is_run_start, dtype=next_suffix.dtype)
    classes = np.empty((len(windows), windows.max()), np.int64, order="F")
    rows = transform.string_rows
    for column in classes.T:
        column[:], rows = run_ids.take(rows), next_suffix.take(rows)
    classes[np.arange(windows.max()) >= windows[:, None]] = -1
    return classes


@contextmanager
def _task_temp_folder(parent: str) -> Iterator[FileSystem]:
    """Create a temporary folder for one task attempt and delete it on exit."""
    fs, path = resolve_task_file_system(f"{parent}/{uuid.uuid4().hex}")
    fs.create_dir(path)
    try:
        yield SubTreeFileSystem(path, fs)
    finally:
        fs.delete_dir(path)


def _file_name(start: int) -> str:
    return f"rows-{start}"


def _read_block(file: NativeFile, rows: int, dtype: np.dtype) -> np.ndarray:
    return np.frombuffer(file.read(2 * rows * dtype.itemsize), dtype).reshape(rows, 2).T


def _add_empty_suffixes(step: _Insertions, string_ids: np.ndarray) -> _Insertions:
    """Add empty suffixes for the strings that end at this column. Empty suffixes sort first, in insertion order."""
    num_active = len(step.strings)
    zero_lcp = np.zeros(len(string_ids), np.int64)
    empty_suffixes = _Insertions(
        string_ids, num_active + np.arange(len(string_ids)), zero_lcp, zero_lcp
    )
    shifted_suffixes = step._replace(rows=step.rows + num_active + len(string_ids))
    return _Insertions(*map(np.concatenate, zip(empty_suffixes, shifted_suffixes)))


def _merge_insertions(
    source: NativeFile,
    sink: NativeFile,
    step: _Insertions,
    symbols: np.ndarray,
    size: int,
    block_rows: int,
) -> Iterator[np.ndarray]:
    """Copy `source` to `sink`, merging in the step's rows, and yield each block after writing it."""
    pair_dtype = np.dtype(f"u{2 * symbols.itemsize}")
    new_rows = (
        np.stack([symbols, step.above.astype(symbols.dtype)], axis=1)
        .view(pair_dtype)
        .ravel()
    )
    for offset in range(0, size, block_rows):
        block = np.empty(min(block_rows, size - offset), pair_dtype)
        in_block = slice(*np.searchsorted(step.rows, [offset, offset + len(block)]))
        is_existing = np.ones(len(block), bool)
        is_existing[step.rows[in_block] - offset] = False
        block[is_existing] = np.frombuffer(
            source.read((len(block) - len(new_rows[in_block])) * pair_dtype.itemsize),
            pair_dtype,
        )
        block[step.rows[in_block] - offset] = new_rows[in_block]
        block_view = block.view(symbols.dtype).reshape(-1, 2).T
        successor_in_block = slice(
            *np.searchsorted(step.rows, [offset - 1, offset + len(block) - 1])
        )
        block_view[1][step.rows[successor_in_block] + 1 - offset] = step.below[
            successor_in_block
        ]
        sink.write(block)
        yield block_view


def _extend(
    blocks: Iterator[np.ndarray],
    step: _Insertions,
    symbols: np.ndarray,
    counts: np.ndarray,
) -> _Insertions:
    """Prepend `symbols` to the step's suffixes and return their rows among the non-empty suffixes, with LCP lengths.

    Suffixes extended by the same symbol keep their relative order, so the new row follows from that symbol's
    rank (LF mapping). The new neighbours come from the nearest rows with the same symbol, and the LCP
    with each is one plus the minimum LCP between them. Only each symbol's last row in earlier blocks is
    needed, so those rows are carried over. `counts` is overwritten in place with the total symbol counts.
    """
    ranks, lcp_above, lcp_below = (np.zeros(len(symbols), np.int64) for _ in range(3))
    carryover = np.zeros((2, 0), symbols.dtype)
    pending_ids = np.zeros(0, np.int64)
    pending_pos = np.zeros(0, np.int64)
    offset = 0
    counts[:] = 0
    for block in blocks:
        in_block = slice(*np.searchsorted(step.rows, [offset, offset + block.shape[1]]))
        bwt = np.concatenate([carryover[0], block[0]])
        lcp = np.concatenate([carryover[1], block[1], np.zeros(1, bwt.dtype)])
        query_ids = np.concatenate(
            [pending_ids, np.arange(in_block.start, in_block.stop)]
        )
        query_pos = np.concatenate(
            [pending_pos, step.rows[in_block] - offset + carryover.shape[1]]
        )

        symbol_order = np.argsort(bwt, kind="stable")
        bucket_offsets = np.append(
            np.searchsorted(
                bwt, np.arange(len(counts), dtype=bwt.dtype), sorter=symbol_order
            ),
            len(bwt),
        )
        is_query = np.zeros(len(bwt), bool)
        query_symbols = bwt[query_pos]
        sorted_pos = np.empty(len(query_pos), np.int64)
        is_query[query_pos] = True
        sorted_pos[np.argsort(query_symbols, kind="stable")] = np.flatnonzero(
            is_query.take(symbol_order)
        )
        has_prev = sorted_pos > bucket_offsets.take(query_symbols)
        has_next = sorted_pos + 1 < bucket_offsets[1:].take(query_symbols)
        prev_pos = symbol_order.take(sorted_pos - has_prev)
        next_pos = symbol_order.take(sorted_pos + has_next)
        extended_lcp = (
            np.minimum.reduceat(
                lcp, np.stack([prev_pos, query_pos, next_pos], axis=1).ravel() + 1
            )
            + 1
        )

        uncounted_starts = bucket_offsets[:-1] + (counts > 0)
        ranks[in_block] = (
            sorted_pos + (counts - uncounted_starts).take(query_symbols)
        )[len(pending_ids) :]
        lcp_above[in_block] = (extended_lcp[0::3] * has_prev)[len(pending_ids) :]
        lcp_below[query_ids] = extended_lcp[1::3] * has_next
        counts += bucket_offsets[1:] - uncounted_starts

        last_rows = np.sort(symbol_order[bucket_offsets[1:][counts > 0] - 1])
        carryover = np.stack(
            [
                bwt[last_rows],
                np.minimum.reduceat(lcp[:-1], np.append(0, last_rows[:-1] + 1)),
            ]
        )
        pending_ids = query_ids[~has_next]
        pending_pos = np.searchsorted(last_rows, query_pos[~has_next])
        offset += block.shape[1]

    rows = lengths_to_offsets(counts).take(symbols) + ranks
    order = np.argsort(symbols, kind="stable")
    return _Insertions(
        step.strings[order], rows[order], lcp_above[order], lcp_below[order]
    )
