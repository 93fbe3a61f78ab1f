"""Reading, validating and writing edge-list and result text."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import PySparkException
from linkpred.plans import predict

GOOD = {
    "1\t2": (1, 2),
    "1\t2\r": (1, 2),
    " 1 \t 2 ": (1, 2),
    "1\t2\tx": (1, 2),
    "+1\t-2": (1, -2),
    "007\t8": (7, 8),
    "9223372036854775807\t-9223372036854775808": (9223372036854775807, -9223372036854775808),
}

BAD = ["", "# c", "1", "1\t", "1 2", "1.0\t2", "a\tb", "1_0\t2", "٣\t2", "9223372036854775808\t1"]


def _lines(spark, values):
    return spark.createDataFrame([(v,) for v in values], "value STRING")


REASONS = {
    "1\t2": None,
    "   ": "blank",
    "": "blank",
    "# comment": "comment",
    "  #x\t1": "comment",
    "src\tdst": "not_integer",
    "5": "missing_field",
    "5\t": "missing_field",
    "\t5": "missing_field",
    "1 2": "missing_field",
    "1,2": "missing_field",
    "1.5\t2": "not_integer",
    "1_0\t2": "not_integer",
    "٣\t2": "not_integer",
    "99999999999999999999\t1": "out_of_range",
    "+3\t004\tw=3": None,
}


def test_write_ranked_links(spark, edges, scratch):
    basic = edges([(1, 2), (1, 3), (2, 3), (2, 4), (3, 4), (4, 5), (5, 6)])
    out = os.path.join(scratch, "cn")
    predict.write_ranked_links(predict.predict_by_common_neighbors(basic, 10), out, "common")
    parts = [p for p in os.listdir(out) if p.startswith("part-")]
    assert len(parts) == 1
    with open(os.path.join(out, parts[0])) as fh:
        assert fh.read().splitlines() == ["(2, (1, 4))", "(1, (2, 5))", "(1, (3, 5))", "(1, (4, 6))"]
    with pytest.raises(PySparkException):
        predict.write_ranked_links(predict.predict_by_common_neighbors(basic, 10), out, "common")
    back = predict.read_ranked_lines(spark, out).collect()
    assert [r.rank for r in back] == [1, 2, 3, 4]


def test_write_ranked_jaccard(spark, edges, scratch):
    basic = edges([(1, 2), (1, 3), (2, 3), (2, 4), (3, 4), (4, 5), (5, 6)])
    out = os.path.join(scratch, "jc")
    predict.write_ranked_links(predict.predict_by_jaccard(basic, 10), out, "jaccard")
    lines = [r.value for r in predict.read_ranked_lines(spark, out).collect()]
    assert lines == ["(0.6666666666666666, (1, 4))", "(0.3333333333333333, (4, 6))", "(0.25, (2, 5))", "(0.25, (3, 5))"]
