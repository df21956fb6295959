"""Round trips and brute-force restatements of the record splitter and parsers."""

from __future__ import annotations

import csv
import io
import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tarmac.functions import parse_double, parse_int
from tarmac.sources.csv_files import check_file

field = st.text(alphabet=st.sampled_from(list('ab ,"\n\r1é')), max_size=6)


@settings(max_examples=200, deadline=None)
@given(width=st.integers(1, 4), rows=st.lists(st.lists(field, min_size=4, max_size=4),
                                               max_size=6),
       crlf=st.booleans())
def test_splitter_reads_back_what_a_csv_writer_wrote(width, rows, crlf):
    header = [f"c{i}" for i in range(width)]
    records = [header] + [r[:width] for r in rows]
    out = io.StringIO()
    csv.writer(out, lineterminator="\r\n" if crlf else "\n").writerows(records)
    parsed, reason = check_file(out.getvalue(), header)
    assert reason is None
    # Line breaks inside fields come back as LF, since CRLF counts as LF.
    assert parsed == [[f.replace("\r\n", "\n") for f in r] for r in records]


_INT = re.compile(r"[+-]?[0-9]+")
_FLOAT = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def _int_by_hand(text):
    if text is None or not _INT.fullmatch(text):
        return None
    value = int(text)
    return value if -(2 ** 63) <= value < 2 ** 63 else None


def _float_by_hand(text):
    if text is None or not _FLOAT.fullmatch(text):
        return None
    value = float(text)
    return value if math.isfinite(value) else None


number_text = st.text(alphabet=st.sampled_from(list("0123456789+-.eE ,x")), max_size=24)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(texts=st.lists(number_text, min_size=1, max_size=200))
def test_parsers_match_a_plain_restatement(spark, texts):
    texts = texts + ["9223372036854775807", "9223372036854775808", "-9223372036854775808",
                     "1e308", "1e309", "4.9e-324", "1e-400", "+.5", "-5.", "00012"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = df.select("s", parse_int("s").alias("i"), parse_double("s").alias("d")).collect()
    for row in got:
        assert row["i"] == _int_by_hand(row["s"]), row["s"]
        assert row["d"] == _float_by_hand(row["s"]), row["s"]
