"""Seed chaining and word-level alignment between a document and a source text."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple

from clinicflow.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Gap penalty per word skipped in either text. Each matched word scores 1.
_GAP_COST = 0.1
# Alignment stops when no matching bigram is found within this many words.
MAX_GAP = 12


class Match(NamedTuple):
    """An exact match of ``length`` words at word offsets ``x`` (document) and ``y`` (source)."""

    x: int
    y: int
    length: int

    @property
    def x_end(self) -> int:
        return self.x + self.length

    @property
    def y_end(self) -> int:
        return self.y + self.length


def score_chains(
    matches: Sequence[Sequence[int]],
) -> tuple[list[float], list[int | None]]:
    """Return the score and predecessor index of the best chain ending at each match.

    Sweeps over the document, inserting each completed match into a Fenwick tree keyed by its end
    offset in the source. The gap cost is linear, so the best predecessor is a prefix maximum query.
    """
    y_ends = sorted({y + length for _, y, length in matches})
    tree_size = len(y_ends) + 1
    tree = [(0.0, -1)] * tree_size
    scores: list[float] = [length for _, _, length in matches]
    predecessors: list[int | None] = [None] * len(matches)
    x_starts = [x for x, _, _ in matches]
    x_ends = [x + length for x, _, length in matches]
    indices_by_end = iter(sorted(range(len(matches)), key=x_ends.__getitem__))
    insert_index = next(indices_by_end, None)
    for index in sorted(range(len(matches)), key=x_starts.__getitem__):
        x, y, length = matches[index]
        while x_ends[insert_index] <= x:
            y_end = matches[insert_index][1] + matches[insert_index][2]
            entry = (
                scores[insert_index] + _GAP_COST * (x_ends[insert_index] + y_end),
                insert_index,
            )
            node = bisect_left(y_ends, y_end) + 1
            while node < tree_size and entry > tree[node]:
                tree[node] = entry
                node += node & -node
            insert_index = next(indices_by_end)
        best, node = tree[0], bisect_right(y_ends, y)
        while node:
            if tree[node] > best:
                best = tree[node]
            node &= node - 1
        gain = best[0] - _GAP_COST * (x + y)
        if gain > 0:
            scores[index], predecessors[index] = length + gain, best[1]
    return scores, predecessors


def find_best_chains(
    matches: Sequence[Sequence[int]], min_words: int, wide_gap: int
) -> Iterator[list[Match]]:
    """Yield disjoint chains, best first, that each cover at least ``min_words`` uncovered words.

    Gaps of ``wide_gap`` words or more do not count as covered, as they may contain a moved passage.
    """
    if len(matches) == 1 and matches[0][2] >= min_words:
        yield [Match(*matches[0])]
        return
    scores, predecessors = score_chains(matches)
    used = [False] * len(matches)
    min_x = min([x for x, _, _ in matches])
    covered = bytearray(max([x + length for x, _, length in matches]) - min_x)
    for index in sorted(range(len(matches)), key=scores.__getitem__, reverse=True):
        if used[index]:
            continue
        chain, matched_words = [], 0
        while index is not None and not used[index]:
            chain.append(matches[index])
            matched_words += matches[index][2]
            used[index], index = True, predecessors[index]
        if matched_words >= min_words:
            chain.reverse()
            spans: list[list[int]] = []
            for x, _, length in chain:
                if spans and x - min_x - spans[-1][1] < wide_gap:
                    spans[-1][1] = x - min_x + length
                else:
                    spans.append([x - min_x, x - min_x + length])
            if sum(covered.count(0, start, stop) for start, stop in spans) >= min_words:
                for start, stop in spans:
                    covered[start:stop] = b"\1" * (stop - start)
                yield [Match(*match) for match in chain]


def aligned_passages(
    text: Sequence[int],
    source: Sequence[int],
    chain: Sequence[Match],
    min_words: int,
    min_identity: float,
) -> Iterator[tuple[Match, Match, float]]:
    """Extend and align a chain, yielding the first block, last block and identity of each passage.

    Identity is ``matched words / (matched words + edits)``. An alignment below ``min_identity``, or
    with a gap over `MAX_GAP`, is split at the gap with the most edits and each side is re-evaluated.
    """
    blocks = _find_matching_blocks(text, source, _extend_matches(text, source, chain))
    edits = [
        _edit_distance(text[a.x_end : b.x], source[a.y_end : b.y])
        for a, b in pairwise(blocks)
    ]
    stack = [(0, len(blocks) - 1)]
    while stack:
        first, last = stack.pop()
        if blocks[last].x_end - blocks[first].x < min_words:
            continue
        matched_words = sum(block.length for block in blocks[first : last + 1])
        identity = matched_words / (matched_words + sum(edits[first:last]))
        if identity >= min_identity and max(edits[first:last], default=0) <= MAX_GAP:
            yield blocks[first], blocks[last], identity
        else:
            split_index = max(
                range(first, last), key=lambda i: (edits[i], -abs(2 * i - first - last))
            )
            stack += [(split_index + 1, last), (first, split_index)]


def passage_around(
    text: Sequence[int],
    source: Sequence[int],
    chain: Sequence[Match],
    min_words: int,
    min_identity: float,
) -> Iterator[tuple[Match, Match, float]]:
    """Like `aligned_passages` for a single match: yield the longest passage containing it, if any."""
    [match] = _extend_matches(text, source, chain)
    blocks = _find_matching_blocks(text, source, [match])
    if blocks[-1].x_end - blocks[0].x < min_words:
        return
    gaps = [(text[a.x_end : b.x], source[a.y_end : b.y]) for a, b in pairwise(blocks)]
    cum_edits = [0, *accumulate(_edit_distance(*gap) for gap in gaps)]
    cum_lengths = [
        0,
        *accumulate(
            block.length + max(map(len, gap)) for block, gap in zip(blocks, gaps)
        ),
    ]
    seed_index, passages = blocks.index(match), []
    for first in range(seed_index + 1):
        for last in range(seed_index, len(blocks)):
            word_count = blocks[last].x_end - blocks[first].x
            aligned_length = (
                cum_lengths[last] + blocks[last].length - cum_lengths[first]
            )
            identity = (
                aligned_length - cum_edits[last] + cum_edits[first]
            ) / aligned_length
            if word_count >= min_words and identity >= min_identity:
                passages.append((word_count, blocks[first], blocks[last], identity))
    if passages:
        yield max(passages)[1:]


def _extend_matches(
    text: Sequence[int], source: Sequence[int], chain: Sequence[Match]
) -> list[Match]:
    """Extend matches in both directions, longest first, dropping any that conflict with an extension.

    Longer matches take priority because a short seed may match the wrong occurrence in repetitive text.
    """
    extended = [Match(0, 0, 0), Match(len(text), len(source), 0)]
    for match in sorted(chain, key=lambda match: -match.length):
        index = bisect_right(extended, match)
        (x_prev, y_prev, prev_length), (x_next, y_next, _) = (
            extended[index - 1],
            extended[index],
        )
        x, y, length = match
        max_shift = min(x - x_prev, y - y_prev) - prev_length
        max_length = min(x_next - x, y_next - y)
        if max_shift < 0 or max_length < length:
            continue
        shift = 0
        while shift < max_shift and text[x - shift - 1] == source[y - shift - 1]:
            shift += 1
        while length < max_length and text[x + length] == source[y + length]:
            length += 1
        length += shift
        extended.insert(
            index,
            match if length == match.length else Match(x - shift, y - shift, length),
        )
    return extended[1:-1]


def _find_matching_blocks(
    text: Sequence[int], source: Sequence[int], chain: Sequence[Match]
) -> list[Match]:
    """Return the chain's matches plus the blocks found by scanning backward and forward from each."""
    blocks = []
    x = y = 0
    for match, (x_next, y_next, _) in pairwise([*chain, (len(text), len(source), 0)]):
        x_start, y_start, length = match
        if x < x_start and y < y_start:
            backward = list(
                _scan_matching_blocks(text[x:x_start][::-1], source[y:y_start][::-1])
            )
            blocks += [
                Match(x_start - i - size, y_start - j - size, size)
                for i, j, size in backward[::-1]
            ]
        blocks.append(match)
        x, y = x_start + length, y_start + length
        if (
            x < x_next
            and y < y_next
            and (
                forward := list(_scan_matching_blocks(text[x:x_next], source[y:y_next]))
            )
        ):
            blocks += [Match(x + i, y + j, size) for i, j, size in forward]
            x, y = blocks[-1].x_end, blocks[-1].y_end
    return blocks


def _scan_matching_blocks(
    a: Sequence[int], b: Sequence[int]
) -> Iterator[tuple[int, int, int]]:
    """Greedily yield matching blocks from left to right, resuming at the nearest shared bigram."""
    x = y = 0
    while True:
        length = 0
        max_length = min(len(a) - x, len(b) - y)
        while length < max_length and a[x + length] == b[y + length]:
            length += 1
        if length:
            yield x, y, length
        if max_length - length < 2:
            return
        x, y = x + length, y + length
        window_a, window_b = a[x : x + MAX_GAP + 2], b[y : y + MAX_GAP + 2]
        shared_bigrams = set(pairwise(window_a)).intersection(pairwise(window_b))
        if not shared_bigrams:
            return
        window_a, window_b = list(pairwise(window_a)), list(pairwise(window_b))
        i, j = min(
            sorted(
                [
                    (window_a.index(pair), window_b.index(pair))
                    for pair in shared_bigrams
                ]
            ),
            key=sum,
        )
        x, y = x + i, y + j


def _edit_distance(a: Sequence[int], b: Sequence[int]) -> int:
    """Return the word-level Levenshtein distance, or the longer length if that exceeds `MAX_GAP`."""
    max_length = max(len(a), len(b))
    if max_length > MAX_GAP or set(a).isdisjoint(b):
        return max_length
    row = list(range(len(b) + 1))
    for i, word_a in enumerate(a, 1):
        diagonal, row[0] = row[0], i
        for j, word_b in enumerate(b, 1):
            diagonal, row[j] = row[j], min(
                row[j] + 1, row[j - 1] + 1, diagonal + (word_a != word_b)
            )
    return row[-1]
