"""Two-way labelling of a graph's nodes at least cost, by maximum flow."""

from __future__ import annotations

from collections import deque


def min_cut(gains: list[int], ties: list[tuple[int, int, int]]) -> list[bool]:
    """Choose nodes so that the gains of the chosen, less the ties cut, are greatest.

    A node's gain may be negative. A tie (a, b, weight) is cut if only one of its nodes is chosen. Of
    equally good choices the one with most nodes is returned. This is the least cut between a source
    tied to all nodes of positive gain and a sink tied to those of negative gain, found with Dinic's
    algorithm.
    """
    source, sink = len(gains), len(gains) + 1
    out: list[list[int]] = [[] for _ in range(len(gains) + 2)]
    head: list[int] = []
    room: list[int] = []

    def link(a: int, b: int, forth: int, back: int) -> None:
        out[a].append(len(head))
        out[b].append(len(head) + 1)
        head.extend((b, a))
        room.extend((forth, back))

    for node, gain in enumerate(gains):
        if gain > 0:
            link(source, node, gain, 0)
        elif gain < 0:
            link(node, sink, -gain, 0)
    for a, b, weight in ties:
        link(a, b, weight, weight)

    while (level := _levels(out, head, room, source)) and level[sink] >= 0:
        following, path, node = [0] * len(out), [], source
        while True:
            if node == sink:
                flow = min(room[e] for e in path)
                for e in path:
                    room[e] -= flow
                    room[e ^ 1] += flow
                full = next(i for i, e in enumerate(path) if not room[e])
                node = head[path[full] ^ 1]
                del path[full:]
            edges, i = out[node], following[node]
            while i < len(edges) and not (room[edges[i]] and level[head[edges[i]]] == level[node] + 1):
                i += 1
            following[node] = i
            if i < len(edges):
                path.append(edges[i])
                node = head[edges[i]]
            elif path:
                node = head[path.pop() ^ 1]
                following[node] += 1
            else:
                break
    behind = _levels(out, head, [room[e ^ 1] for e in range(len(room))], sink)
    return [level < 0 for level in behind[:len(gains)]]


def _levels(out: list[list[int]], head: list[int], room: list[int], start: int) -> list[int]:
    """Steps from ``start`` to each node along edges with room, -1 if there is no way."""
    level = [-1] * len(out)
    level[start] = 0
    queue = deque([start])
    while queue:
        node = queue.popleft()
        for e in out[node]:
            if room[e] and level[head[e]] < 0:
                level[head[e]] = level[node] + 1
                queue.append(head[e])
    return level
