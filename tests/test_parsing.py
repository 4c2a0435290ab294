"""The adjacency line format: valid variants, malformed lines, last-wins keys."""

from __future__ import annotations

import brute
import pyarrow as pa
from samples import data_dir, write_lines
from pyspark.sql import functions as F

from linkweave.functions.adjacency import _plain_lines
from linkweave.plans import link_reports as lr
from linkweave.sources import link_dump

# Lines made up for the test: valid variants first, then malformed ones.
VALID = [
    "17\t{'4': 1, '92': 3}",
    "18\t{'4': 1}\r",
    "  19 \t {'5' : 2 ,  '6':1 }  ",
    '20\t{"7": 4}',
    "21\t{'1': 2, '1': 7}",
    "22\t{}",
    "23\t{ }",
    "+24\t{'-3': 1}",
]
INVALID = [
    "",
    "   ",
    "# a comment line",
    "25 {'4': 1}",
    "26\t{'4': 1}\textra",
    "2x7\t{'4': 1}",
    "28\t{'4': 1.5}",
    "29\t{'4': 0}",
    "30\t{'4': -2}",
    "31\t{4: 1}",
    "32\t{'4': 1",
    "33\t{'4\": 1}",
    "34\t{'4': 1,}",
    "99999999999999999999\t{'4': 1}",
    "35\t{'99999999999999999999': 1}",
]


def test_valid_and_invalid_lines(spark, fresh_dir):
    write_lines(spark, fresh_dir, VALID + INVALID)
    parsed = {r["line_no"]: r for r in lr.parse_adjacency_lines(spark, fresh_dir).collect()}
    bad = {r["line_no"]: r for r in lr.bad_adjacency_lines(spark, fresh_dir).collect()}
    assert sorted(parsed) == list(range(1, len(VALID) + 1))
    assert sorted(bad) == list(range(len(VALID) + 1, len(VALID) + len(INVALID) + 1))
    assert all(r["reason"] for r in bad.values())
    assert bad[len(VALID) + 1]["value"] == ""
    assert parsed[1]["id"] == 17 and parsed[1]["links"] == {4: 1, 92: 3}
    assert parsed[2]["links"] == {4: 1}
    assert parsed[3]["id"] == 19 and parsed[3]["links"] == {5: 2, 6: 1}
    assert parsed[4]["links"] == {7: 4}
    assert parsed[5]["links"] == {1: 7}
    assert parsed[6]["links"] == {} and parsed[7]["links"] == {}
    assert parsed[8]["id"] == 24 and parsed[8]["links"] == {-3: 1}


def test_parse_matches_python_model(spark):
    for name in ("sf0.001", "odd"):
        folder = data_dir(name)
        lines = link_dump.read_link_lines(spark, folder).collect()
        expected = {}
        for r in lines:
            p = brute.parse_line(r["value"])
            if p is not None:
                expected[r["line_no"]] = p
        got = {r["line_no"]: (r["id"], r["links"]) for r in lr.parse_adjacency_lines(spark, folder).collect()}
        assert got == expected
        n_bad = lr.bad_adjacency_lines(spark, folder).count()
        assert n_bad + len(got) == len(lines)


def test_split_tsv_fields_keeps_text(spark, fresh_dir):
    write_lines(spark, fresh_dir, ["1\t{'2': 1}", "no tab", "a\tb\tc"])
    rows = {r["line_no"]: r for r in lr.split_tsv_fields(spark, fresh_dir).collect()}
    assert (rows[1]["id_text"], rows[1]["links_text"], rows[1]["n_fields"]) == ("1", "{'2': 1}", 2)
    assert (rows[2]["id_text"], rows[2]["links_text"], rows[2]["n_fields"]) == (None, None, 1)
    assert (rows[3]["id_text"], rows[3]["links_text"], rows[3]["n_fields"]) == ("a", "b", 3)


def test_long_line_parses_in_linear_time(spark, fresh_dir):
    links = ", ".join(f"'{i}': {i % 7 + 1}" for i in range(20000))
    write_lines(spark, fresh_dir, [f"5\t{{{links}, '3': 99}}"])
    row = lr.parse_adjacency_lines(spark, fresh_dir).select("id", F.size("links").alias("n"), "links").first()
    assert row["n"] == 20000 and row["links"][3] == 99


def test_usual_lines_are_read_in_batches():
    lines = ["17\t{'92': 3, '4': 1}", "18\t{}", "19\t{'5': 1, '5': 2}", None, "20\t{'05': 1, '5': 2}", "21\t{'4': 0}", " 22\t{'4': 1}", "23\t{'4': 1}\n"]
    found = _plain_lines(pa.array(lines)).to_pylist()
    links = lambda **counts: [{"dst": int(key[1:]), "cnt": count} for key, count in counts.items()]
    assert found[:3] == [{"id": 17, "entries": links(_4=1, _92=3)}, {"id": 18, "entries": []}, {"id": 19, "entries": links(_5=2)}]
    assert all(row["id"] is None for row in found[3:])  # these take a closer look
    assert _plain_lines(pa.array([], pa.string())).to_pylist() == []
