"""Infilling: outputs against a plain version on strings, and exact round trips."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import pytest
from corpus import frame, texts
from pyspark.errors import PythonException

from nutriseg.llm.infilling import fill_in_middle, restore

ODD = ["<P>", "a <S> b\nc", "x\n<M>\ny", "<P", "P>\nS>\n", "\n", "\n\n\n", "no end\nof line", "é\n日本\n😀\n", "<\n<\nM>\n<S\n", "<S\n>"]


def plain_version(doc_id, text, percent, spm_percent, seed):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    n = len(lines)
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in (0, 8, 16, 24))
    low, high = sorted((h1 % (n + 1), h2 % (n + 1)))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= percent:
        return doc_id, n, "plain", None, None, text, text
    prefix, middle, suffix = ("".join(x) for x in (lines[:low], lines[low:high], lines[high:]))
    spm = h4 % 100 < spm_percent
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if spm else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return doc_id, n, "spm" if spm else "psm", len(prefix), len(middle), output, text


@pytest.mark.parametrize("options", [(100, 50, 7), (60, 0, 1), (90, 100, 2), (0, 50, 3)])
def test_infilling_and_back(spark, options):
    lines = ["\n".join(t.split(" ")[i::3]) for i, t in enumerate(texts()) if t]
    docs = list(enumerate([*texts(), *ODD, *lines, *ODD])) + [(None, "a\nb\nc\n"), (4, "c\nb\na"), (4, "c\nb\na")]
    found = restore(fill_in_middle(frame(spark, docs), *options)).collect()
    assert Counter(map(tuple, found)) == Counter(plain_version(*d, *options) for d in docs)


def test_restoring_odd_rows(spark):
    assert fill_in_middle(frame(spark).limit(0)).count() == 0
    rows = spark.createDataFrame([(None, "plain", "x"), ("text", None, "x"), ("<P>1\n<S>3<M>2\n", "psm", "x")], "output string, form string, restored string")
    assert [r.restored for r in restore(rows).collect()] == ["", "text", "1\n2\n3"]
    with pytest.raises(PythonException, match="each mark exactly once"):
        restore(rows.selectExpr("output", "'spm' as form")).collect()
