"""Bin packing over a histogram: how many sequences take which lengths at which offsets.

The input is the number of pieces of each length, so the work depends on the capacity of a
sequence and not on the number of pieces.

Large lengths are rounded up by linear grouping: sorted and cut into groups with equally many
pieces, every piece counting as the largest of its group. For these few sizes, configurations
(sets of sizes that fill one sequence) are chosen one after another, each the fullest that
holds the largest size left, and used as often as the counts allow. Real lengths then replace
the rounded ones, and small pieces go, largest first, where they leave the least room.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from typing import NamedTuple

# Numbers of groups, and the share of the capacity above which a length counts as large. Which
# of them wastes least depends on the lengths, so all are tried.
SETTINGS = ((128, 1 / 8), (128, 1 / 3), (400, 1 / 2))


class Run(NamedTuple):
    """Pieces ``rank`` to ``rank + count - 1`` of one length, one in each of ``count`` sequences from ``sequence`` on."""

    length: int
    rank: int
    count: int
    sequence: int
    offset: int


def linear_groups(lengths: dict[int, int], n_groups: int) -> list[list[list[int]]]:
    """Cuts a histogram, largest length first, into groups of about equally many pieces: [[length, count], ...]."""
    total = sum(lengths.values())
    groups, room = [], 0
    for length in sorted(lengths, reverse=True):
        left = lengths[length]
        while left:
            if not room:
                groups.append([])
                room = max(1, -(-total // n_groups))
            take = min(left, room)
            groups[-1].append([length, take])
            left, room = left - take, room - take
    return groups


def fullest_configuration(sizes: list[int], counts: list[int], capacity: int) -> list[int]:
    """Indexes into ``sizes`` (descending) of the fullest set that starts with the first size left."""
    first = next(i for i, n in enumerate(counts) if n)
    # For each reachable fill, the set that reaches it with the fewest pieces.
    reached = {sizes[first]: [first]}
    for i in range(first, len(sizes)):
        most = counts[i] - (i == first)
        for fill, used in sorted(reached.items()):
            for k in range(1, min(most, (capacity - fill) // sizes[i]) + 1):
                at = fill + k * sizes[i]
                if at not in reached or len(reached[at]) > len(used) + k:
                    reached[at] = used + [i] * k
    return reached[max(reached)]


def _taken(group: list[list[int]], n: int) -> list[list[int]]:
    """Removes ``n`` pieces from the front of a group and returns them as [[length, count], ...]."""
    out = []
    while n:
        take = min(n, group[0][1])
        out.append([group[0][0], take])
        group[0][1] -= take
        n -= take
        if not group[0][1]:
            group.pop(0)
    return out


def _configured(groups: list[list[list[int]]], capacity: int) -> list[tuple[int, tuple[int, ...]]]:
    """(count, real lengths) of the sequences that take all large pieces."""
    sizes, counts = [g[0][0] for g in groups], [sum(n for _, n in g) for g in groups]
    filled = []
    while any(counts):
        chosen = fullest_configuration(sizes, counts, capacity)
        times = min(counts[i] // chosen.count(i) for i in set(chosen))
        slots = [_taken(groups[i], times) for i in chosen]
        for i in chosen:
            counts[i] -= times
        while times:
            # Sequences with the same real lengths in every slot form one entry.
            same = min(slot[0][1] for slot in slots)
            filled.append((same, tuple(slot[0][0] for slot in slots)))
            slots = [slot[1:] if slot[0][1] == same else [[slot[0][0], slot[0][1] - same], *slot[1:]] for slot in slots]
            times -= same
    return filled


def plan(lengths: dict[int, int], capacity: int) -> list[Run]:
    """Places every piece of the histogram ``lengths`` (length to count) in as few sequences as any setting needs.

    Lengths are 1 to ``capacity``.
    """
    plans = [_planned(lengths, capacity, *setting) for setting in SETTINGS]
    return min(plans, key=lambda runs: max((r.sequence + r.count for r in runs), default=0))


def _planned(lengths: dict[int, int], capacity: int, n_groups: int, large_share: float) -> list[Run]:
    large = {k: n for k, n in lengths.items() if k > capacity * large_share and n}
    by_room: dict[int, list[tuple[int, tuple[int, ...]]]] = defaultdict(list)
    for count, slots in _configured(linear_groups(large, n_groups), capacity):
        by_room[capacity - sum(slots)].append((count, slots))
    rooms = sorted(by_room)
    for length in sorted((k for k in lengths if k not in large), reverse=True):
        left = lengths[length]
        while left:
            at = bisect_left(rooms, length)
            if at == len(rooms):  # as many new sequences as are full of this length, or one
                room, count, slots = capacity, max(1, left // (capacity // length)), ()
            else:
                room = rooms[at]
                count, slots = by_room[room].pop()
                if not by_room[room]:
                    rooms.pop(at)
            each = min(room // length, left)
            used = min(count, left // each)
            left -= used * each
            for n, held in ((used, slots + (length,) * each), (count - used, slots)):
                if n:
                    rest = capacity - sum(held)
                    if not by_room[rest]:
                        insort(rooms, rest)
                    by_room[rest].append((n, held))
    runs, ranks, sequence = [], defaultdict(int), 0
    for room in sorted(by_room):
        for count, slots in by_room[room]:
            offset = 0
            for length in slots:
                runs.append(Run(length, ranks[length], count, sequence, offset))
                ranks[length] += count
                offset += length
            sequence += count
    return runs
