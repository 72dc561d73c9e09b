"""Chaining and aligning the seed matches between one text and one source, inside a task."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import accumulate, pairwise
from typing import NamedTuple

# What a chain pays for each word that it skips in either text. A matched word earns 1.
GAP_COST = 0.125

# An alignment bridges a change of up to so many words, if so many equal words follow it.
MAX_GAP_WORDS = 8
_RESYNC_WORDS = 3


class Match(NamedTuple):
    """A stretch of words at ``start`` in the text and at ``origin`` in the source."""

    start: int
    origin: int
    length: int

    @property
    def end(self) -> int:
        """The word after it in the text."""
        return self.start + self.length

    @property
    def origin_end(self) -> int:
        """The word after it in the source."""
        return self.origin + self.length


class Passage(NamedTuple):
    """Words of the text that ``edits`` changes of single words turn into words of the source."""

    start: int
    end: int
    edits: int


class _MaxFenwickTree:
    """A Fenwick tree: raise a value, or ask for the highest before a place, in logarithmic time."""

    def __init__(self, size: int) -> None:
        self._nodes = [(float("-inf"), -1)] * (size + 1)

    def offer(self, place: int, value: tuple[float, int]) -> None:
        nodes, place = self._nodes, place + 1
        while place < len(nodes) and nodes[place] < value:
            nodes[place] = value
            place += place & -place

    def before(self, place: int) -> tuple[float, int]:
        nodes = self._nodes
        best = nodes[0]
        while place:
            if nodes[place] > best:
                best = nodes[place]
            place &= place - 1
        return best


def compute_chain_scores(
    matches: Sequence[Match], seed_words: int
) -> list[tuple[float, int]]:
    """For each match, by rising start: the best score of a chain ending in it, and the one before.

    A match may follow another if it starts after the other's last seed does, in both texts. The
    gap cost is linear, so it splits into a part of each match. Sweeping along the text, finished
    matches enter the tree by their place in the source, with their part added to their score.
    """
    origin_ends = sorted(match.origin_end for match in matches)
    finishing = sorted(range(len(matches)), key=lambda i: matches[i].end, reverse=True)
    tree, scores = _MaxFenwickTree(len(matches)), []
    for start, origin, length in matches:
        while matches[finishing[-1]].end < start + seed_words:
            number = finishing.pop()
            done = matches[number]
            value = scores[number][0] + GAP_COST * (done.end + done.origin_end)
            tree.offer(bisect_left(origin_ends, done.origin_end), (value, number))
        value, number = tree.before(bisect_left(origin_ends, origin + seed_words))
        gain = value - GAP_COST * (start + origin)
        scores.append((length + gain, number) if gain > 0 else (length, -1))
    return scores


def collinear_chains(
    matches: Sequence[Match], seed_words: int
) -> Iterator[list[Match]]:
    """Divide matches into chains that run forwards in both texts, best chain first."""
    matches = sorted(matches)
    scores = compute_chain_scores(matches, seed_words)
    free = set(range(len(matches)))
    for number in sorted(free, key=lambda i: -scores[i][0]):
        chain = []
        while number in free:
            free.remove(number)
            chain.append(matches[number])
            number = scores[number][1]
        if chain:
            yield chain[::-1]


def align(
    text: list[int],
    source: list[int],
    chain: Sequence[Match],
    min_words: int,
    identity: float,
) -> list[Passage]:
    """The passages along a chain that are long and alike enough. Each begins and ends in a match.

    The chain is only a guide: its words are compared, and its matches grown in both directions.
    """
    blocks, before = [], (0, 0)
    anchors = list(_find_exact_matches(text, source, chain))
    limits = [*(anchor[:2] for anchor in anchors[1:]), (len(text), len(source))]
    for anchor, after in zip(anchors, limits):
        start, origin, _ = anchor
        behind = _extend_matches(
            text[before[0] : start][::-1], source[before[1] : origin][::-1]
        )
        ahead = _extend_matches(
            text[anchor.end : after[0]], source[anchor.origin_end : after[1]]
        )
        blocks += [
            *(
                Match(start - m.end, origin - m.origin_end, m.length)
                for m in reversed(behind)
            ),
            anchor,
            *(
                Match(anchor.end + m.start, anchor.origin_end + m.origin, m.length)
                for m in ahead
            ),
        ]
        before = blocks[-1].end, blocks[-1].origin_end

    gaps = [
        _gap_edit_distance(
            text[one.end : other.start], source[one.origin_end : other.origin]
        )
        for one, other in pairwise(blocks)
    ]
    passages = []
    pending = [(0, len(blocks) - 1)] if blocks else []
    while pending:
        first, last = pending.pop()
        start, end, edits = blocks[first].start, blocks[last].end, sum(gaps[first:last])
        if end - start < min_words:
            continue
        if end - start - edits >= identity * (end - start):
            passages.append(Passage(start, end, int(edits)))
        else:
            middle = (first + last) / 2
            worst = max(range(first, last), key=lambda i: (gaps[i], -abs(i - middle)))
            pending += [(worst + 1, last), (first, worst)]
    return passages + _find_missed_passages(
        text, source, blocks, gaps, passages, min_words, identity
    )


def _find_missed_passages(
    text: list[int],
    source: list[int],
    blocks: Sequence[Match],
    gaps: Sequence[float],
    known: Sequence[Passage],
    min_words: int,
    identity: float,
) -> list[Passage]:
    """The passages outside the known ones that splitting at the worst gap misses.

    Every run of blocks is tried, also with the single equal words beyond its ends.
    """
    runs = [[]]
    for number, (block, gap) in enumerate(zip(blocks, [0, *gaps])):
        taken = any(one.start <= block.start < one.end for one in known)
        if taken or gap == float("inf"):
            runs.append([])
        if not taken:
            runs[-1].append(number)

    passages, reach = [], 2 * MAX_GAP_WORDS
    for run in runs:
        if (
            not run
            or blocks[run[-1]].end - blocks[run[0]].start + 2 * reach < min_words
        ):
            continue
        starts, ends = [], []
        for number, spent in zip(run, accumulate(gaps[run[0] : run[-1]], initial=0)):
            block = blocks[number]
            sides = (text, block.start, block.end), (
                source,
                block.origin,
                block.origin_end,
            )
            behind = _find_edge_extensions(
                *(tuple(words[max(at - reach, 0) : at][::-1]) for words, at, _ in sides)
            )
            ahead = _find_edge_extensions(
                *(tuple(words[at : at + reach]) for words, _, at in sides)
            )
            starts += [
                (block.start - size, number, spent - edits) for size, edits in behind
            ]
            ends += [(block.end + size, number, spent + edits) for size, edits in ahead]
        # A nearer end is worth trying only if it leaves more edits to spare than all further ones.
        useful, most, done = [], float("-inf"), 0
        for end, last, after in sorted(ends, key=lambda end: (-end[0], end[2])):
            if (spare := (1 - identity) * end - after) > most:
                useful.append((end, last, after))
                most = spare
        for start, first, before in sorted(starts):
            for end, last, after in useful:
                length, edits = end - start, int(after - before)
                if end <= done or length < min_words:
                    break
                if first <= last and length - edits >= identity * length:
                    passages.append(Passage(start, end, edits))
                    done = end
    return passages


@lru_cache(maxsize=4096)
def _find_edge_extensions(
    ours: tuple[int, ...], theirs: tuple[int, ...]
) -> list[tuple[int, int]]:
    """The words and edits of each beginning of ``ours`` that may be added to a passage.

    It ends in an equal word, and at most half of it is edited. Otherwise a common word that both
    texts have by chance would draw the unrelated words before it into the passage.
    """
    rims, known = [(0, 0)], set(theirs)
    shared = accumulate(word in known for word in ours)
    longest = max(
        (size for size, n in enumerate(shared, 1) if 2 * n >= size), default=0
    )
    row = list(range(len(theirs) + 1))
    for size, word in enumerate(ours[:longest], 1):
        edits = min(
            (cost for cost, other in zip(row, theirs) if word == other), default=size
        )
        if 2 * edits <= size:
            rims.append((size, edits))
        row = _next_edit_distance_row(row, word, theirs)
    return rims


def _find_exact_matches(
    text: list[int], source: list[int], chain: Sequence[Match]
) -> Iterator[Match]:
    """The runs of equal words in a chain's matches, cut so that they overlap in neither text."""
    end = origin_end = 0
    for start, origin, length in chain:
        skip = max(0, end - start, origin_end - origin)
        ours, theirs = (
            text[start + skip : start + length],
            source[origin + skip : origin + length],
        )
        size = min(len(ours), len(theirs))
        unequal = (
            [] if ours == theirs else [i for i in range(size) if ours[i] != theirs[i]]
        )
        for last, following in pairwise([-1, *unequal, size]):
            if following - last > _RESYNC_WORDS:
                shift = skip + last + 1
                part = Match(start + shift, origin + shift, following - last - 1)
                end, origin_end = part.end, part.origin_end
                yield part


def _extend_matches(ours: list[int], theirs: list[int]) -> list[Match]:
    """The matches met by reading two texts from their beginnings, resuming after each change."""
    matches, place = [], (0, 0)
    while place:
        start, origin = place
        length = 0
        most = min(len(ours) - start, len(theirs) - origin)
        while length < most and ours[start + length] == theirs[origin + length]:
            length += 1
        if length:
            matches.append(Match(start, origin, length))
        place = _find_resync_point(ours, theirs, start + length, origin + length)
    return matches


def _find_resync_point(
    ours: list[int], theirs: list[int], start: int, origin: int
) -> tuple[int, int] | None:
    """The nearest places from which the texts agree again."""
    if min(len(ours) - start, len(theirs) - origin) < _RESYNC_WORDS:
        return None
    runs = _get_resync_ngrams(ours, start)
    others = _get_resync_ngrams(theirs, origin)
    common = set(runs).intersection(others)
    if not common:
        return None
    found = sorted(
        (start + runs.index(run), origin + others.index(run)) for run in common
    )
    return min(found, key=sum)


def _get_resync_ngrams(words: list[int], first: int) -> list[tuple[int, ...]]:
    """The runs of words with which a text can resume after a change at ``first``."""
    end = first + MAX_GAP_WORDS + _RESYNC_WORDS
    return list(zip(*[words[at:end] for at in range(first, first + _RESYNC_WORDS)]))


def _gap_edit_distance(ours: list[int], theirs: list[int]) -> float:
    """The edit distance of two short stretches; longer ones cannot be bridged."""
    if max(len(ours), len(theirs)) > 2 * MAX_GAP_WORDS:
        return float("inf")
    row = list(range(len(theirs) + 1))
    for word in ours:
        row = _next_edit_distance_row(row, word, theirs)
    return row[-1] if row[-1] <= MAX_GAP_WORDS else float("inf")


def _next_edit_distance_row(
    above: list[int], word: int, theirs: list[int]
) -> list[int]:
    """A text's edit distances to each beginning of ``theirs``, once it has one more word."""
    row = [above[0] + 1]
    for place, other in enumerate(theirs):
        row.append(
            min(row[-1] + 1, above[place + 1] + 1, above[place] + (word != other))
        )
    return row
