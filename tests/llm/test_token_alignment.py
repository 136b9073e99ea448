"""Token alignment against a plain version that tokenizes whole texts. All texts are made up."""

import hashlib
import os
from collections import Counter, defaultdict

import pytest

from clickpath.llm import token_alignment
from clickpath.llm.token_alignment import SEAM, join_fragments

FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def files():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no folder of vocabularies")
    out = []
    for name in FILES:
        with open(os.path.join(folder, name), "rb") as f:
            out.append(f.read())
    return out


def plain(files, texts):
    """Groups of each whole text, or none where the tokens do not spell it."""
    aligner = token_alignment.Aligner(*files)
    out = []
    for text in texts:
        whole = f" {text or ''}"
        a = aligner.first.encode(whole, add_special_tokens=False).ids if text else []
        b = aligner.second.encode(text) if text else []
        in_a, in_b = [aligner.bytes_a[i] for i in a], [aligner.bytes_b[i] for i in b]
        if not text or b"".join(in_a) != whole.encode() or b"".join(in_b) != whole.encode():
            out.append([])
            continue
        groups, i, j, at_a, at_b = [([], [])], 0, 0, 0, 0
        while i < len(a) or j < len(b):
            if at_a <= at_b and i < len(a):
                groups[-1][0].append(a[i])
                at_a, i = at_a + len(in_a[i]), i + 1
            else:
                groups[-1][1].append(b[j])
                at_b, j = at_b + len(in_b[j]), j + 1
            if at_a == at_b:
                groups.append(([], []))
        out.append(groups[:-1])
    return out


def expected(files, rows):
    found = plain(files, [text for _, text in rows])
    links = [Counter((a, b) for g in groups for a in g[0] for b in g[1]) for groups in found]
    docs = Counter(pair for own in links for pair in own)
    best = defaultdict(int)
    for (a, _), n in docs.items():
        best[a] = max(best[a], n)
    out = []
    for (doc_id, _), groups, own in zip(rows, found, links):
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        out.append((
            doc_id, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), sum(own.values()),
            sum(n for pair, n in own.items() if docs[pair] == best[pair[0]]),
            sum(n * docs[pair] for pair, n in own.items()),
            hashlib.sha256(written.encode()).hexdigest() if groups else ""))
    return sorted(out, key=repr), docs


ODD = [
    (1, "The quick brown fox, the  lazy dog.\n  It's   2024!\t\tOK \n"), (2, None), (3, ""), (4, " "), (5, "a "), (6, "  a\n b  "),
    (7, "日本語のテキスト、空白なし。" * 30), (8, "under▁score spells nothing"), (9, "an <|endoftext|> inside </s> text"),
    (10, "=" * 500 + " " + "ab" * 300), (11, "emoji 🙂🙃 and ​ zero width  space   wide"), (12, "repeated row"),
    (12, "repeated row"), (None, "no id here"), (None, "no id here"), (13, "word " * 400), (14, "x\r\n\r\n y \x00 z"),
    (15, "Ünïcödé naïve straße ﬁ ½ ² é"),
]


@pytest.mark.parametrize("range_chars", [1 << 17, 37])
def test_equals_whole_texts(spark, files, range_chars, monkeypatch):
    monkeypatch.setattr(token_alignment, "FAN_IN", 3)
    docs = spark.createDataFrame([(*r, "x", 1) for r in ODD], "doc_id bigint, text string, pair string, at int")
    found, counts = token_alignment.align_tokens(docs, *files, range_chars=range_chars)
    rows, docs_of = expected(files, ODD)
    assert sorted(map(tuple, found.collect()), key=repr) == rows
    assert {(r.a, r.b): r.docs for r in counts.collect()} == docs_of


def test_equals_whole_texts_on_documents(spark, files, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    found, _ = token_alignment.align_tokens(docs, *files, range_chars=3000)
    assert sorted(map(tuple, found.collect()), key=repr) == expected(files, rows)[0]


def test_large_groups_are_counted_by_distinct_tokens(spark, files, monkeypatch):
    monkeypatch.setattr(token_alignment, "LISTED_LINKS", 1)
    aligner = token_alignment.Aligner(*files)
    units = ["=" * 90, "naïveté", "日本語" * 9]
    few = aligner.align(units)
    monkeypatch.setattr(token_alignment, "LISTED_LINKS", 1 << 30)
    for c in ("n_links", "n_groups"):
        assert (few[c] == aligner.align(units)[c]).all()
    assert few["times"].sum() == few["n_links"].sum()


def test_no_documents(spark, files):
    found, counts = token_alignment.align_tokens(spark.createDataFrame([], "doc_id bigint, text string"), *files)
    assert found.count() == counts.count() == 0


def test_fragments_join_in_any_order():
    text = "one  two three\n four" + "five" * 5 + " six  seven"
    whole = SEAM.split(text)
    for size in range(1, 9):
        parts = [SEAM.split(text[i:i + size]) for i in range(0, len(text), size)]
        fragments = [(i, p[0], p[-1] if len(p) > 1 else None) for i, p in enumerate(parts)]
        inside = [(i + 0.5, " ".join(p[1:-1])) for i, p in enumerate(parts) if len(p) > 2]
        for left in range(1, len(fragments) + 1):
            (first, closed_first), closed_rest = join_fragments(fragments[:left]), []
            if fragments[left:]:
                rest, closed_rest = join_fragments(fragments[left:])
                first, closed = join_fragments([first, rest])
                closed_rest += closed
            middle = sorted(inside + closed_first + closed_rest)
            assert " ".join([first[1], *[t for _, t in middle], *([] if first[2] is None else [first[2]])]).split() == text.split()
            assert [u for t in [first[1], *[t for _, t in middle], *([] if first[2] is None else [first[2]])] for u in SEAM.split(t)] == whole
