"""Secret scans of texts with very many matches."""

from __future__ import annotations

import re

from clickpath.llm.secret_scan import scan_secrets


def test_every_match_of_a_crowded_text_has_its_place(spark):
    # Made up for the test: none of these is a real credential.
    text = "\u00e9 " + " ".join(f"token=abcdef{i:05d}{' pin token=short' * (i % 2)}" for i in range(40_000))
    docs = spark.createDataFrame([(1, "a", text), (2, "b", None), (3, None, "")], "doc_id long, source string, text string")
    found = {row.doc_id: row.found for row in scan_secrets(docs).collect()}
    expected = [(m.start(), m.end()) for m in re.finditer(r"token=\w{8,}", text)]
    assert [(s.start, s.end) for s in found[1]] == expected
    assert found[2] == found[3] == []
