"""The corpus operators on small rows made up for the tests, odd ones included."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import pytest

from marketstar.llm import exact_dedup, line_dedup, main_text, mixing, personal_data, quality, substring_dedup, subwords, toxicity

SCHEMA = "doc_id long, text string, source string, kept string, row string, lines string"


def documents(spark, rows):
    """Rows of id, text and source, with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(*r, "k", None, "l") for r in rows], SCHEMA).repartition(3)


def sentence(i):
    rng = random.Random(i)
    return " ".join("".join(rng.choice("aeinrst") for _ in range(6)) for _ in range(14)) + "."


ODD = [(1, None, "a"), (2, "", "a"), (2, "", "a"), (None, "one line", None), (3, "x" * 300_000, None), (4, "\n\n \n", "b")]


def test_quality_counts_and_verdict(spark):
    good = "\n".join(sentence(i) for i in range(8))
    bad = "\n".join(["Home | About | News | Contact | Login | Help"] * 9 + [sentence(1)])
    docs = documents(spark, ODD + [(10, good + "\nAll rights reserved.", "a"), (11, bad, "a"), (12, "w x y " * 40, "a")])
    got = {r.doc_id: r.q for r in docs.select("doc_id", quality.line_quality()("text").alias("q")).collect()}
    assert (got[1].n_words, got[3].n_words, got[3].word_chars) == (0, 1, 300_000)
    assert got[10].kept and got[10].n_failed_lines == 1 and got[10].text == good
    assert not got[11].kept and got[11].n_dup_lines == 8 and got[11].n_symbols == 45
    assert got[12].base_failed and got[12].n_repeat_words == 120
    kept = quality.clean_documents(docs)
    assert kept.columns == docs.columns and [tuple(r) for r in kept.collect()] == [(10, good, "a", "k", None, "l")]
    assert quality.clean_documents(docs.limit(0)).isEmpty()


@pytest.mark.parametrize("block", [4, 8192])
def test_exact_groups(spark, block):
    rng = random.Random(1)
    texts = ["".join(rng.choice("ab") for _ in range(rng.randrange(9))) for _ in range(150)] + ["é" * 9, "é" * 10] * 2
    docs = documents(spark, [(i, t, "a") for i, t in enumerate(texts)] + [(900, None, None)])
    groups = defaultdict(list)
    for i, t in [*enumerate(texts), (900, "")]:
        groups[t].append(i)
    want = {(i, max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    assert set(map(tuple, exact_dedup.exact_groups(docs, block_bytes=block).collect())) == want


def test_exact_groups_of_odd_rows(spark):
    got = exact_dedup.exact_groups(documents(spark, ODD)).collect()
    assert sorted((r.doc_id, r.group_size) for r in got if r.doc_id) == [(1, 3), (2, 3), (2, 3), (3, 1), (4, 1)]
    assert sum(r.kept for r in got) == 4
    assert exact_dedup.exact_groups(documents(spark, ODD).limit(0)).collect() == []


def test_boilerplate_is_relative_to_its_site(spark):
    rows = [(i, f"menu of a\nstory {i}", "a") for i in range(10)] + [(100 + i, f"menu of a\nstory {i}" if i < 3 else f"other {i}", "b") for i in range(60)]
    got = {r.row.doc_id: (r.text, r.n_dropped) for r in line_dedup.drop_boilerplate_lines(documents(spark, rows + [(900, None, "a"), (901, "menu of a", None)]), max_ratio=0.2).collect()}
    assert got[3] == ("story 3", 1) and got[101] == ("menu of a\nstory 1", 0)
    assert got[900] == (None, 0) and got[901] == ("menu of a", 0)
    assert line_dedup.drop_boilerplate_lines(documents(spark, ODD)).count() == len(ODD)


def test_copies_of_a_document_are_not_boilerplate(spark):
    story = "\n".join(sentence(i) for i in range(8))
    rows = [(i, f"menu of a\n{story}", "a") for i in range(12)] + [(20 + i, f"menu of a\n{story}\nseen {i} times", "a") for i in range(12)]
    rows += [(100 + i, f"menu of a\n{sentence(100 + i)}", "a") for i in range(40)]
    got = {r.row.doc_id: (r.text, r.n_dropped) for r in line_dedup.drop_boilerplate_lines(documents(spark, rows)).collect()}
    assert got[3] == (story, 1) and got[25] == (f"{story}\nseen 5 times", 1) and got[107] == (sentence(107), 1)


def test_mixture_reaches_its_weights_and_repeats_itself(spark):
    rows = [(i, "x" * 100, "big" if i % 10 else "small") for i in range(6000)] + [(None, None, None)]
    mixed = mixing.mix_sources(documents(spark, rows), weights={"big": 1.0, "small": 3.0}, seed=5)
    copies = {(r.row.doc_id, r.copy) for r in mixed.collect()}
    share = Counter("big" if i % 10 else "small" for i, _ in copies if i is not None)
    assert abs(share["small"] / len(copies) - 0.75) < 0.03 and abs(len(copies) - 6000) < 400
    assert copies == {(r.row.doc_id, r.copy) for r in mixing.mix_sources(documents(spark, rows).repartition(7), weights={"big": 1.0, "small": 3.0}, seed=5).collect()}
    assert mixing.mix_sources(documents(spark, ODD)).count() >= 0 and mixing.mix_sources(documents(spark, ODD).limit(0)).isEmpty()


def test_repeated_passages_stay_where_they_stand_first(spark):
    passage = " ".join(f"word{i}" for i in range(60))
    rows = [(1, f"intro one\n{passage}", "a"), (2, f"{passage.upper()}\nends here", "a"), (3, f"clean\n{passage}x", "a"), (4, passage, "b"), (4, passage, "b")]
    got = {r.row.doc_id: r for r in substring_dedup.drop_repeated_passages(documents(spark, rows + ODD[:1] + [(None, passage, "c")])).collect()}
    assert got[2].text == "ends here" and got[3].text == f"clean\n{passage}x" and got[4].text == got[None].text == ""
    assert [tuple(s) for s in got[2].removed] == [(0, len(passage), 1, 10)] and not got[3].removed


def test_repeated_sentences_and_short_lines_are_found(spark):
    verse = "\n".join(f"verse {i} has only six words" for i in range(8))
    long = " ".join(f"word{i}" for i in range(30)) + "."
    rows = [(1, f"{verse}\nfirst end", "a"), (2, f"other start\n{verse}\nother end", "a"), (3, f"One way. {long} To end.", "a"), (4, f"Another way. {long} It goes on.", "a")]
    got = {r.row.doc_id: r for r in substring_dedup.drop_repeated_passages(documents(spark, rows)).collect()}
    assert got[2].text == "other start\nother end" and got[4].text == "Another way.  It goes on."
    assert got[1].text == rows[0][1] and got[3].text == rows[2][1] and [tuple(s) for s in got[4].removed] == [(13, 13 + len(long), 3, 9)]


@pytest.mark.parametrize("share", [1e-4, 0.2])
def test_common_and_rare_passages_stay_where_they_stand_first(spark, monkeypatch, share):
    monkeypatch.setattr(substring_dedup, "COMMON", share)  # all passages of a small table are common at the usual share
    rng = random.Random(8)
    texts = [" ".join(f"{'Seen everywhere. ' * 12 if rng.random() < 0.6 else ''}{sentence(rng.randrange(60))}" for _ in range(4)) for _ in range(60)]
    rows = [(i // 2 if i < 50 else None, t, "a") for i, t in enumerate(texts)]
    places = defaultdict(list)
    for i, t, _ in rows:
        for u in substring_dedup.units(t, "\n", 20):
            places[bytes(u["digest"])].append((i is None, i))
    got = substring_dedup.repeated_units(documents(spark, rows)).collect()
    assert Counter(bytes(r.digest) for r in got) == Counter({d: len(p) - 1 for d, p in places.items() if len(p) > 1})
    ids = {d: min((i for unnamed, i in p if not unnamed), default=None) for d, p in places.items()}
    assert all(r["first"].id == ids[bytes(r.digest)] for r in got)


def test_a_passage_is_sent_to_its_copies_once(spark):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables of any size
    try:
        found = substring_dedup.repeated_units(documents(spark, [(i, f"{sentence(1)} {sentence(2)}", "a") for i in range(9)]))
        plan = found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert plan.count("Exchange hashpartitioning(digest") == 1 and "SortMergeJoin" not in plan


def test_toxic_texts_are_told_apart_on_held_out_rows(spark):
    rng = random.Random(4)
    words = ["".join(rng.choice("aeioulnrst") for _ in range(rng.randrange(3, 9))) for _ in range(400)]
    insults = ["blockhead", "nitwit", "dunderhead", "numbskull"]  # mild stand-ins for toxic words
    def text(toxic):
        w = [rng.choice(words) for _ in range(rng.randrange(60, 200))]
        for i in range(5 * toxic):
            w[rng.randrange(len(w))] = rng.choice(insults)
        return " ".join(w)
    model = toxicity.fit([text(1) for _ in range(300)], [text(0) for _ in range(300)], 0.5)
    docs = spark.createDataFrame([(k % 2, text(k % 2)) for k in range(200)] + [(0, None), (0, "")], "toxic int, text string")
    got = docs.select("toxic", toxicity.toxicity(model)("text").alias("score")).collect()
    assert sum((r.score >= 0.7) == r.toxic for r in got) >= 0.95 * len(got) and all(0 <= r.score <= 1 for r in got)
    assert toxicity.fit([], [], 0.0).slope == 0


def test_main_text_of_pages_with_furniture(spark):
    page = """<html><body class="nav-on"><!-- <p>no --><header>Site</header><div id="menu"><a href=x>Home</a></div><div class="post"><h2>A fine title</h2>
      <p>Some long text, with commas,\n and more &amp; more <b>words</b>. Yes.<p>Second paragraph is here; also long enough to count.</div>
      <div class="comments"><p>I like this, a lot. Really nice text!</p></div><ul><li><a href=1>Other story</a><li><a href=2>More</a></ul>
      <script>var t = "</p><p>not text";</script><form>Your name, please.</form><footer>(c)</footer></body></html><di"""
    docs = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "<article>Ti.</article><p>" + "Advert, and more. " * 9)], "id int, html string")
    got = {r.id: r.t for r in docs.select("id", main_text.main_text()("html").alias("t")).collect()}
    assert got[1] == "A fine title\nSome long text, with commas, and more & more words. Yes.\nSecond paragraph is here; also long enough to count."
    assert (got[2], got[3], got[4]) == ("", "", "Ti.")


STORY = [f"Paragraph {i} of the story, which is long enough; it has commas, and it ends here." * 6 for i in range(5)]


def extracted(page):
    return [b.text for b in main_text.content(main_text.parse(page))]


@pytest.mark.parametrize("open_, close", [
    ('<main class="content no-sidebar">', "</main>"), ('<article class="post has-comments">', "</article>"),
    ('<div class="elementor-widget">', "</div>"), ('<div class="widget">', "</div>")])
def test_class_names_do_not_hide_the_story(open_, close):
    story = "".join(f"<p>{p}</p>" for p in STORY)
    assert extracted(f'<body><nav>Home</nav>{open_}{story}{close}<div class="ad">Buy it now, please.</div></body>')[:5] == STORY


def test_a_teaser_does_not_replace_the_story():
    page = "<body><div>" + "".join(f"<p>{p}</p>" for p in STORY) + "</div><article><p>Read our next story, too.</p></article></body>"
    assert extracted(page)[:5] == STORY


@pytest.mark.parametrize("tag", ["article", "div"])
def test_short_and_linked_parts_of_an_article_stay(tag):
    cells = [str(i) for i in range(12)]
    table = "<table>" + "".join(f"<tr><td>{a}<td>{b}<td>{c}" for a, b, c in zip(cells[::3], cells[1::3], cells[2::3])) + "</table>"
    links = "<ol><li><a href=1>First source</a><li><a href=2>Second source</a></ol>"
    page = f"<body><ul><li><a href=3>Home</a></ul><{tag}>" + "".join(f"<p>{p}</p>" for p in STORY) + f"{table}{links}</{tag}></body>"
    assert extracted(page) == [*STORY, *cells, "First source", "Second source"]


def test_contexts_reveal_numbers_that_no_pattern_knows(spark):
    # Numbers and addresses made up for the test.
    rows = [(1000 + i, f"please call me at +49 30 1234{i:03d} today", "a") for i in range(30)] + [(50, "é call me at 030 7654321 now", "a"), (51, "part 030 7654399 fits", "a"), *ODD]
    got = {r.doc_id: r for r in personal_data.find_personal_data(documents(spark, rows)).collect()}
    assert [tuple(s) for s in got[1003].base] == [("phone", 18, 32)]
    assert [tuple(s) for s in got[50].spans] == [("phone", 13, 24)] and not got[50].base and not got[51].spans and not got[1].spans


def test_revealed_numbers_are_marked_everywhere_and_reveal_others(spark):
    # Numbers made up for the test.
    rows = [(1000 + i, f"please call me at +49 30 1234{i:03d} today", "a") for i in range(60)]
    rows += [(i, f"please call me at 030 7654{i:03d} today", "a") for i in range(100, 112)]
    rows += [(100 + i, f"or ring us on 030 7654{i:03d} today", "a") for i in range(100, 112)]
    rows += [(50, "030 7654105\n030 9999999", "a"), (51, "or ring us on 030 5555555", "a")]
    got = {r.doc_id: [tuple(s) for s in r.spans] for r in personal_data.find_personal_data(documents(spark, rows)).collect()}
    assert got[50] == [("phone", 0, 11)] and got[51] == [("phone", 14, 25)]


def test_known_entities_equal_the_plain_patterns():
    email, ip = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"), re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    rng = random.Random(2)
    for _ in range(3000):
        text = "".join(rng.choice(["a", "b@", "@", ".", "1", "4.5", "192.168.1.1", " ", "-", "x.y"]) for _ in range(rng.randrange(40)))
        found = personal_data.known_entities(text)
        assert [s[1:] for s in found if s[0] == "email"] == [m.span() for m in email.finditer(text)]
        assert [s[1:] for s in found if s[0] == "ip"] == [m.span() for m in ip.finditer(text) if all(int(x) < 256 for x in m[0].split("."))]


def test_subwords_equal_the_library(spark):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library, model = sentencepiece.SentencePieceProcessor(model_file=path), subwords.read_model(path)
    rng = random.Random(1)
    texts = [None, "", "  ", " a  b\n\n c ", "▁x y", "日本語 abc", "\n", "a\tb", "ab" * 3000, "<s> <0x0A> ⁇", "\x00 zero", "👩‍👧 ﬁ"]
    texts += ["".join(rng.choice(" \nabcdeéßthein.,▁日x=") for _ in range(rng.randrange(900))) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    got = docs.select("i", subwords.encode_texts(model)("text").alias("ids")).withColumn("back", subwords.decode_ids(model)("ids")).collect()
    for r in got:
        ids = library.encode(texts[r.i] or "")
        assert r.ids == ids and r.back == (library.decode(ids) if ids else "")
    both = docs.select("i", subwords.round_trip(model)("text").alias("t")).select("i", "t.*")
    assert [tuple(r) for r in both.collect()] == [tuple(r) for r in got]
    assert both._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1  # one worker a task
    lists = [[rng.randrange(32000) if rng.random() < 0.5 else rng.randrange(0, 259) for _ in range(8)] for _ in range(500)]
    frame = spark.createDataFrame([(x,) for x in lists], "ids array<int>")
    assert [r.t for r in frame.select(subwords.decode_ids(model)("ids").alias("t")).collect()] == [library.decode(x) for x in lists]
