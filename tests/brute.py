"""Plain-Python models used as brute-force references in tests."""

from __future__ import annotations

import re

import numpy as np

INT64_MIN, INT64_MAX = -(2**63), 2**63 - 1
ENTRY = re.compile(r""" *(?:'([+-]?[0-9]+)'|"([+-]?[0-9]+)") *: *([0-9]+) *""")


def parse_line(value):
    """``(id, {dst: cnt})`` for a valid adjacency line, else ``None``."""
    if value is None:
        return None
    line = value.strip(" \t\r\n")
    if line == "":
        return None
    fields = line.split("\t")
    if len(fields) != 2:
        return None
    id_text, body = fields[0].strip(" "), fields[1].strip(" ")
    if not re.fullmatch(r"[+-]?[0-9]+", id_text) or not INT64_MIN <= int(id_text) <= INT64_MAX:
        return None
    if len(body) < 2 or body[0] != "{" or body[-1] != "}":
        return None
    inner = body[1:-1]
    links = {}
    if inner.strip(" ") == "":
        return int(id_text), links
    for entry in inner.split(","):
        m = ENTRY.fullmatch(entry)
        if not m:
            return None
        key = int(m.group(1) if m.group(1) is not None else m.group(2))
        cnt = int(m.group(3))
        if not INT64_MIN <= key <= INT64_MAX or not 0 < cnt <= INT64_MAX:
            return None
        links[key] = cnt
    return int(id_text), links


def graph_of(values):
    """``(vertices set, {(src, dst): weight})`` of the valid lines among ``values``."""
    vertices, edges = set(), {}
    for v in values:
        parsed = parse_line(v)
        if parsed is None:
            continue
        src, links = parsed
        vertices.add(src)
        for dst, cnt in links.items():
            vertices.add(dst)
            edges[(src, dst)] = edges.get((src, dst), 0) + cnt
    return vertices, edges


def dense_transitions(vertices, edges, weighted=True):
    """``(ids, T)`` with ``T[i, j]`` the probability of moving from ``ids[i]`` to ``ids[j]``."""
    ids = sorted(vertices)
    index = {v: i for i, v in enumerate(ids)}
    t = np.zeros((len(ids), len(ids)))
    for (s, d), w in edges.items():
        t[index[s], index[d]] = w if weighted else 1.0
    rows = t.sum(axis=1)
    nz = rows > 0
    t[nz] = t[nz] / rows[nz, None]
    return ids, t


def pagerank(vertices, edges, steps, alpha=0.15):
    ids, t = dense_transitions(vertices, edges)
    n = len(ids)
    dangling = t.sum(axis=1) == 0
    r = np.full(n, 1.0 / n)
    for _ in range(steps):
        m = r[dangling].sum()
        r = alpha / n + (1 - alpha) * (m / n + r @ t)
    return dict(zip(ids, r))


def random_walk(vertices, edges, steps):
    ids, t = dense_transitions(vertices, edges)
    x = np.full(len(ids), 1.0 / len(ids))
    for _ in range(steps):
        x = x @ t
    return dict(zip(ids, x))


def library_pagerank(vertices, edges, steps, reset=0.15):
    ids, t = dense_transitions(vertices, edges, weighted=False)
    r = np.ones(len(ids))
    for _ in range(steps):
        r = reset + (1 - reset) * (r @ t)
    r = r * len(ids) / r.sum()
    return dict(zip(ids, r))
