"""Linear suffix sorting by grouping.

Suffixes are first grouped by their longest Lyndon prefix. Groups are taken in
descending order; each of their suffixes points to the nearest earlier suffix
in a smaller group, whose prefix it extends, and that suffix moves to a new
group just above its old one. A second pass then puts every suffix at its
place inside its group, starting from the smallest, without sorting or
renaming anything again.
"""

from __future__ import annotations


def suffix_array(text: bytes) -> list[int]:
    """The starts of all suffixes of a text in ascending order of the suffixes."""
    n = len(text) + 1
    counts = [0] * 257
    for c in text:
        counts[c + 1] += 1
    counts[0] = 1
    starts, at = [0] * 257, 0
    for c, count in enumerate(counts):
        starts[c] = at
        at += count
    # A group is known by the first place of its range in the result; the end of the text sorts first.
    group = [starts[c + 1] for c in text]
    group.append(0)
    size = [0] * n
    members: list[list[int] | None] = [None] * n
    for c, count in enumerate(counts):
        if count:
            size[starts[c]] = count
            members[starts[c]] = []
    for i, g in enumerate(group):
        members[g].append(i)
    before = [-1] * n
    for g in range(n - 1, 0, -1):
        own = members[g]
        if own is None:
            continue
        members[g] = None
        pointed: dict[int, int] = {}
        for i in own:
            if group[i] != g:
                continue  # moved to a greater group meanwhile
            j = i - 1
            while j >= 0 and group[j] >= g:
                j = before[j]
            before[i] = j
            if j >= 0:
                pointed[j] = pointed.get(j, 0) + 1
        if not pointed:
            continue
        if len(pointed) == 1:
            (j, _), = pointed.items()
            moves = [[j]]
        else:
            most = max(pointed.values())
            moves = [[] for _ in range(most)]
            for j, count in pointed.items():
                moves[most - count].append(j)
        for moved in moves:
            if len(moved) == 1:
                j = moved[0]
                old = group[j]
                if size[old] > 1:
                    size[old] -= 1
                    new = group[j] = old + size[old]
                    size[new] = 1
                    members[new] = [j]
                continue
            leaving: dict[int, list[int]] = {}
            for j in moved:
                leaving.setdefault(group[j], []).append(j)
            for old, parts in leaving.items():
                if len(parts) == size[old]:
                    continue  # the whole group moves: its order stays
                size[old] -= len(parts)
                new = old + size[old]
                size[new] = len(parts)
                parts.sort()
                members[new] = parts
                for j in parts:
                    group[j] = new
    out = [-1] * n
    out[0] = n - 1
    free = list(range(n))
    placed = bytearray(n)
    placed[n - 1] = 1
    for i in range(n):
        j = out[i] - 1
        while j >= 0 and not placed[j]:
            g = group[j]
            out[free[g]] = j
            free[g] += 1
            placed[j] = 1
            j = before[j]
    return out[1:]
