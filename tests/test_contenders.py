"""The top sources by distinct neighbours, found without grouping every link, against plain Python."""

from __future__ import annotations

import random
from collections import Counter

import brute
import pytest
from samples import write_lines

from linkweave.operators.contenders import top_source_contenders
from linkweave.plans import link_reports as lr
from linkweave.sources import link_dump


def line(source, targets) -> str:
    return f"{source}\t{ {str(t): 1 for t in targets} }"


def best(lines: list, k: int) -> list[tuple]:
    _, edges = brute.graph_of(lines)
    degree, links = Counter(source for source, _ in edges), Counter()
    for (source, _), weight in edges.items():
        links[source] += weight
    return [(i + 1, v, degree[v], links[v]) for i, v in enumerate(sorted(degree, key=lambda v: (-degree[v], v))[:k])]


@pytest.mark.parametrize("k", [1, 4, 100])
def test_top_out_degree(spark, fresh_dir, k):
    # Made-up lines: 7 has its links in single pieces, 8 repeats the same few, many pages tie, some lines are malformed.
    rng = random.Random(k)
    lines = [line(7, [100 + i]) for i in range(12)] + [line(8, [1, 2, 3])] * 9 + [line(i, range(i, i + 4)) for i in range(20, 40)]
    lines += [line(i, rng.sample(range(50), rng.randrange(9))) for i in range(40, 60)] + [" +41\t{'900': 2}\r", "-5\t{'1': 1}", "7 {'1': 1}", "7\t{'1'", "", None, "41x\t{'3': 1}"]
    rng.shuffle(lines)
    write_lines(spark, fresh_dir, lines)
    assert [tuple(r) for r in lr.top_out_degree(spark, fresh_dir, k).orderBy("pos").collect()] == best(lines, k)


def test_few_sources_are_left(spark, fresh_dir):
    write_lines(spark, fresh_dir, [line(i, range(1000, 1000 + i)) for i in range(1, 101)])
    records = link_dump.valid_records(link_dump.read_link_lines(spark, fresh_dir))
    assert sorted(r.id for r in top_source_contenders(records, 10).collect()) == list(range(91, 101))


def test_no_links(spark, fresh_dir):
    write_lines(spark, fresh_dir, ["1\t{}", "bad"])
    assert lr.top_out_degree(spark, fresh_dir).count() == 0
