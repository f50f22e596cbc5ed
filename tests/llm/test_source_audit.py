"""The source audit against plain counting in Python integers."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from marketstar.llm.source_audit import source_divergence


def expected(rows, min_documents, top):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts, holders, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, text, lang, source in rows:
        lang, source = lang or "", source or ""
        found = Counter(re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(lower)))
        counts[lang, source] += found
        holders[lang].update(found.keys())
        sources[lang].add(source)
    out = set()
    for lang, names in sources.items():
        kept = [t for t, n in holders[lang].items() if n >= min_documents]
        whole = sum((counts[lang, s] for s in names), Counter())

        def shares(count):
            total = sum(count[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (count[t] + 2) // total for t in kept}

        far = lambda p, q: (p - q) ** 2 // (p + q)
        usual, each = shares(whole), {s: shares(counts[lang, s]) for s in names}
        for s in names:
            pairs = [(-sum(far(each[s][t], each[o][t]) for t in kept), o) for o in names if o != s]
            marks = [(-far(each[s][t], usual[t]), t) for t in kept if counts[lang, s][t] and each[s][t] > usual[t]]
            by_bytes = lambda x: (x[0], x[1].encode())
            out |= {(lang, s, "pair", item, -v, i + 1) for i, (v, item) in enumerate(sorted(pairs, key=by_bytes))}
            out |= {(lang, s, "term", item, -v, i + 1) for i, (v, item) in enumerate(sorted(marks, key=by_bytes)[:top])}
    return out


def test_equals_plain_counting(spark):
    rng = random.Random(3)
    words = ["Oslo", "oslo", "bråte", "x1y", "Éa", "a-b", "日本", "zz", "k_k", "W"]
    rows = [(i, " ".join(rng.choices(words, k=rng.randrange(12))), rng.choice(["en", "de", None]), rng.choice(["s1", "s2", "s3", None])) for i in range(150)]
    rows += [(1000 + i, rows[7][1], "en", f"s{i % 3}") for i in range(60)]  # copies over several sources
    rows += [(2000, None, "en", "silent"), (2001, "rare words only", "fr", "s1"), (2002, "", "fr", "s2")]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, lang string, source string, term string, n int").repartition(5)
    for least, top in ((10, 10), (3, 2)):
        got = [tuple(r) for r in source_divergence(docs, min_documents=least, top_terms=top).collect()]
        assert len(got) == len(set(got)) and set(got) == expected(rows, least, top)


def test_no_documents(spark):
    assert source_divergence(spark.createDataFrame([], "text string, lang string, source string")).collect() == []
