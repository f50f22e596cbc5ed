"""The corpus queries over whole tables, odd rows included."""

from __future__ import annotations

import zlib
from hashlib import sha256

import pytest

from marketstar.llm import queries
from tests.llm.test_manifest import digest, grow, siblings
from tests.llm.test_source_audit import expected


@pytest.fixture(params=["sf0001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def row_digest(*values):
    return sha256("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values).encode()).hexdigest()


def test_tamper_proofs(spark, folder):
    rows = queries.read(spark, folder, "documents").select("doc_id", "source", "lang", "n_chars", "text").collect()
    langs = sorted({r.lang for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    groups = {x: sorted((r for r in rows if r.lang == x), key=lambda r: (r.doc_id, row_digest(*r))) for x in langs}
    trees = {x: grow([row_digest(*r) for r in group]) for x, group in groups.items()}
    top = grow([trees[x][-1][0] for x in langs])
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    want = []
    for lang, group in groups.items():
        for i, r in enumerate(group):
            tampered = zlib.crc32(str(r.doc_id).encode()) % 3 == 0 and r.text is not None
            node = row_digest(*r[:4], r.text.translate(lower)) if tampered else row_digest(*r)
            path = [*siblings(trees[lang], i), *siblings(top, langs.index(lang))]
            for left, right in path:
                node = digest(left + node + right)
            want.append((r.doc_id, row_digest(*r), trees[lang][-1][0], top[-1][0], digest("".join(a + b for a, b in path)), node, node == top[-1][0]))
    got = [tuple(r) for r in queries.tamper_proofs(spark, folder).collect()]
    assert sorted(got) == sorted(want) and {r[-1] for r in got} == {True, False}


def test_source_divergence(spark, folder):
    rows = queries.read(spark, folder, "documents").select("doc_id", "text", "lang", "source").collect()
    got = [tuple(r) for r in queries.source_divergence(spark, folder).collect()]
    assert len(got) == len(set(got)) and set(got) == expected(rows, 10, 10)
