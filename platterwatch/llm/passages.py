"""Group the shingles that a text shares with a benchmark item into matching passages.

Passages have no length limit, so inserted words lower the similarity only by the shingles they
break. A text yields a passage if and only if it covers enough of the item's weight. If there is
only one passage, it includes all of the text's matched weight.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import accumulate, pairwise

Shingle = tuple[str, ...]


class Overlap:
    """The shingles shared by one text and one item (the hits), in text order.

    ``item`` is an ordered list of ``(shingle, weight)``; ``text`` maps start positions to shingles.
    """

    def __init__(self, item: list[tuple[Shingle, int]], text: dict[int, Shingle]):
        self._weights = dict(item)
        self._total = sum(weight for _, weight in item)
        self._wanted = Counter(shingle for shingle, _ in item)
        self._starts = sorted(start for start in text if text[start] in self._wanted)
        self._hits = [text[start] for start in self._starts]
        positions = defaultdict(list)
        for position, (shingle, _) in enumerate(item):
            positions[shingle].append(position)
        # Running count of backward jumps in item position, which occur when another copy starts.
        backward_jumps = (
            positions[b][-1] <= positions[a][0] for a, b in pairwise(self._hits)
        )
        self._restarts = list(accumulate(backward_jumps, initial=0))

    def passages(self, min_similarity: float) -> Iterator[tuple[int, int, float]]:
        """Yield the start positions of each passage's first and last hits, and its similarity.

        Passages never share a hit, and exact matches take priority. Each match is first extended
        only with hits that follow the item's order, so it cannot consume hits from the next match.
        A second pass adds its missing shingles from the unassigned hits between matches.
        """
        assigned, matches = bytearray(len(self._hits)), []
        exact_windows = [
            window for window in self._cores(1.0) if self._disorder(window) == (0, 0)
        ]
        for window in exact_windows + sorted(
            self._cores(min_similarity), key=self._disorder
        ):
            if assigned.find(1, window.start, window.stop) < 0:
                matches.append(self._grow(window, assigned, in_order=True))
        for match in matches:
            yield self._trim(self._grow(match, assigned, in_order=False))

    def _cores(self, min_similarity: float) -> Iterator[range]:
        """Yield the shortest window ending at each hit that meets ``min_similarity``, if any."""
        counts, weight, first = Counter(), 0, 0
        for last, shingle in enumerate(self._hits):
            counts[shingle] += 1
            if counts[shingle] <= self._wanted[shingle]:
                weight += self._weights[shingle]
            while first < last:
                leftmost = self._hits[first]
                loss = (
                    self._weights[leftmost]
                    if counts[leftmost] <= self._wanted[leftmost]
                    else 0
                )
                if (weight - loss) / self._total < min_similarity:
                    break
                counts[leftmost] -= 1
                weight, first = weight - loss, first + 1
            if weight / self._total >= min_similarity:
                yield range(first, last + 1)

    def _disorder(self, window: range) -> tuple[int, int]:
        """Return a window's sort key: its number of backward jumps, then its total gap length."""
        first, last = window[0], window[-1]
        gaps = self._starts[last] - self._starts[first] - (last - first)
        return self._restarts[last] - self._restarts[first], gaps

    def _grow(self, window: range, assigned: bytearray, in_order: bool) -> range:
        """Extend a window both ways to unassigned hits that add weight, and mark it as assigned."""
        first, last = window[0], window[-1]
        missing = self._wanted - Counter(self._hits[first : last + 1])
        for scan_range in (range(last + 1, len(assigned)), range(first - 1, -1, -1)):
            for hit in scan_range:
                adds_weight = missing[self._hits[hit]] > 0
                keeps_order = (
                    self._restarts[hit] == self._restarts[hit - scan_range.step]
                )
                if assigned[hit] or (in_order and not (adds_weight and keeps_order)):
                    break
                if adds_weight:
                    missing[self._hits[hit]] -= 1
                    first, last = min(first, hit), max(last, hit)
        assigned[first : last + 1] = b"\1" * (last + 1 - first)
        return range(first, last + 1)

    def _trim(self, window: range) -> tuple[int, int, float]:
        """Convert a window to a passage, trimming duplicates that add no weight from both ends."""
        first, last = window[0], window[-1]
        counts = Counter(self._hits[first : last + 1])
        while counts[self._hits[last]] > self._wanted[self._hits[last]]:
            counts[self._hits[last]] -= 1
            last -= 1
        while counts[self._hits[first]] > self._wanted[self._hits[first]]:
            counts[self._hits[first]] -= 1
            first += 1
        weight = sum(
            self._weights[shingle] * n for shingle, n in (counts & self._wanted).items()
        )
        return self._starts[first], self._starts[last], weight / self._total
