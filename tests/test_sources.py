"""Zipped feeds, fixed-width parsing, corner texts and CSV tables on files that the tests build."""

import csv
import datetime
import io
import os
import tempfile
import zipfile
from formbook.sources.code_tables import read_csv_tables


def zipped(members: dict[str, bytes]) -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        for name, content in members.items():
            z.writestr(name, content)
    return out.getvalue()


def test_csv_tables_keep_every_character(spark):
    folder = tempfile.mkdtemp(prefix="codes-")
    values = ["01", " a ", "", 'say "x"', "a,b", "one\ntwo", "one\r\ntwo\r", "\\", '\\"', "コード", "code", "null", "#", "'"]
    for kind in ("going", "sex"):
        with open(os.path.join(folder, f"{kind}.csv"), "w", encoding="utf-8", newline="") as file:
            out = csv.writer(file, lineterminator="\n", quoting=csv.QUOTE_ALL if kind == "sex" else csv.QUOTE_MINIMAL)
            out.writerows([("code_type", "code", "name"), *((kind, v, v) for v in values)])
    got = read_csv_tables(spark, folder).collect()
    assert sorted(tuple(r)[1:] for r in got) == sorted((kind, v, v) for kind in ("going", "sex") for v in values)
    assert len({r.row_id for r in got}) == len(got)
