"""Log parsing against a plain line-by-line parser, and trace analytics against SQL on DuckDB."""

from __future__ import annotations

import json
import os
import re

import pandas as pd
import pytest

from ledgerlens.operators import traces_sql as S
from ledgerlens.plans import log_trace_jobs as J
from tests.compare import assert_same, duckdb_over

T1 = re.compile(r"^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}) \[([^\]]*)\] +(\S+) +(\S+) \[([^\]]*)\] - (.*)$")
T2 = re.compile(r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3})Z +(\S+) +\[([^\]]*)\] +(\S+) : (.*)$")
CONT = re.compile(r"^(\t|Caused by:|[A-Za-z_$][A-Za-z0-9_$]*(\.[A-Za-z_$][A-Za-z0-9_$]*)+(Exception|Error)(:|$))")


def _parse_file(lines):
    """Serial parse of one file's lines in order: {line_no: (layout, level, logger, thread, corr, message)}."""
    recs, current = {}, None
    for no, line in lines:
        m1, m2 = T1.match(line), T2.match(line)
        obj = None
        if not m1 and not m2 and line.startswith("{"):
            try:
                obj = json.loads(line)
                if not isinstance(obj, dict) or any(obj.get(k) is None for k in ("@timestamp", "level", "logger_name", "thread_name", "message")):
                    obj = None
            except ValueError:
                obj = None
        if m1:
            current = no
            recs[no] = ["text1", m1.group(3), m1.group(4), m1.group(2), m1.group(5), m1.group(6)]
        elif m2:
            current = no
            recs[no] = ["text2", m2.group(2), m2.group(4), None, m2.group(3), m2.group(5)]
        elif obj is not None:
            current = no
            recs[no] = ["json", obj["level"], obj["logger_name"], obj["thread_name"], obj.get("correlationId"), obj["message"]]
        elif CONT.match(line) and current is not None:
            recs[current][5] += "\n" + line
    for r in recs.values():
        if r[4] is not None and r[4].strip() == "":
            r[4] = None
    return recs


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_parse_matches_serial_parser(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    logs = pd.read_parquet(os.path.join(root, "app_logs.parquet")).drop_duplicates(["file", "line_no"])
    expected = {}
    for f, g in logs.sort_values(["file", "line_no"]).groupby("file"):
        for no, r in _parse_file(zip(g.line_no, g.line)).items():
            expected[(f, no)] = tuple(r)
    got = {
        (r.file, r.line_no): (r.layout, r.level, r.logger, r.thread, r.correlation_id, r.message)
        for r in J.parse_app_logs(spark, root).collect()
    }
    assert got.keys() == expected.keys()
    diffs = [k for k in got if got[k] != expected[k]]
    assert not diffs, (diffs[:3], [got[k] for k in diffs[:1]], [expected[k] for k in diffs[:1]])


CASES = [
    (J.span_breakdown, S.SPAN_BREAKDOWN_SQL),
    (J.service_dependencies, S.SERVICE_DEPENDENCIES_SQL),
    (J.repeated_queries, S.REPEATED_QUERIES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_traces_match_sql(spark, data_root, folder, job, sql):
    root = os.path.join(data_root, folder)
    assert_same(job(spark, root), duckdb_over(root), sql)


def test_sampling_is_stable_and_keeps_errors(spark, sf_dir):
    a = {r.trace_id: r.reason for r in J.sample_traces(spark, sf_dir).collect()}
    b = {r.trace_id: r.reason for r in J.sample_traces(spark, sf_dir).collect()}
    assert a == b
    spans = pd.read_parquet(os.path.join(sf_dir, "spans.parquet"))
    err = set(spans[spans.error].trace_id)
    assert all(a.get(t) == "error" for t in err)
