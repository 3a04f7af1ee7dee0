"""Per-document operators: counts and spans against plain versions, models against held-out rows."""

from __future__ import annotations

import random
import re
import time
from collections import Counter

import pytest

from driverlens.llm import language, page_text, personal_data, quality_score, quality_votes

SYLLABLES = {"aa": "ka lo mi nu te ra".split(), "bb": "sch ung ver ich en tz".split(), "cc": "ção ñe él ue rr jo".split()}


def sentence(rng: random.Random, lang: str, words: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words))


def plain_counts(text: str | None) -> dict[str, int]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
    }


@pytest.fixture(scope="module")
def quality_rows():
    rng = random.Random(1)
    good = [sentence(rng, "aa", rng.randint(60, 200)) + "\n" + sentence(rng, "bb", 30) for _ in range(300)]
    bad = [" ".join(w + rng.choice(["%%%", "###", "$$$"]) for w in sentence(rng, "aa", 80).split()) for _ in range(30)]
    bad += [" ".join(w.upper() + "!!" for w in sentence(rng, "aa", 80).split()) for _ in range(30)]
    odd = [None, "", " \n ", "one two", "é ñ\x0b ü\x1c x", "same line\nsame line\n\nsame line", "word " * 20_000]
    odd += [good[0] + "\n" + good[0], good[1]]
    return good, bad, odd


def test_quality_counts_and_verdicts(spark, quality_rows):
    good, bad, odd = quality_rows
    texts = good + bad + odd
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_words int, kept string")
    found = {r.doc_id: r for r in quality_votes.document_quality(docs).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        want = plain_counts(text)
        assert {k: found[i][k] for k in want} == want, text and text[:50]
        assert found[i].base_failed == (want["n_words"] < 20 or 100 * want["n_repeat_words"] > 30 * want["n_words"])
    assert all(found[i].kept for i in range(len(good)))
    assert not any(found[i].kept for i in range(len(good), len(good) + len(bad)))
    kept = quality_votes.drop_low_quality(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, r in found.items() if r.kept}
    assert quality_votes.document_quality(docs.limit(0)).collect() == []


def test_language_of_held_out_texts(spark):
    rng = random.Random(2)
    rows = [(i, sentence(rng, lang, rng.randint(5, 80)), lang) for i, lang in enumerate(list(SYLLABLES) * 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    profiles = language.learn_profiles(docs.where("doc_id < 90"))
    found = {r.doc_id: r for r in language.identify_language(docs, profiles).collect()}
    assert sum(found[i].lang_pred == lang for i, _, lang in rows[90:]) >= 88
    assert all(0 <= r.score <= 1 for r in found.values())
    odd = spark.createDataFrame([(1, None, None), (2, "", None), (None, "12 !?", "x"), (4, "ka " * 200_000, "aa")], docs.schema)
    assert [(r.lang_pred, r.score > 0) for r in language.identify_language(odd, profiles).orderBy("doc_id").collect()] == [
        ("und", False), ("und", False), ("und", False), ("aa", True)
    ]
    assert language.learn_profiles(docs.limit(0)) == {}
    assert {r.lang_pred for r in language.identify_language(docs, {}).collect()} == {"und"}


def test_language_profile_ranks_match_plain_counts(spark):
    grams, counts = language.count_grams("Ab, ab 1 B")
    assert dict(zip(map(int, grams), map(int, counts), strict=True)) == {
        sum(ord(c) << (21 * (len(g) - 1 - i)) for i, c in enumerate(g)): n
        for g, n in {"a": 2, "b": 3, " a": 2, "ab": 2, "b ": 3, " b": 1, " ab": 2, "ab ": 2, "b a": 1, "b b": 1, " b ": 1}.items()
    }


def test_quality_score_learns_held_out_labels(spark, quality_rows):
    good, bad, odd = quality_rows
    rows = [(i, t, int(i < 300)) for i, t in enumerate(good + bad)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    labels = docs.selectExpr("doc_id", "if(doc_id = 7, null, label) as quality")
    sample = quality_score.training_sample(docs.drop("label"), labels.where("doc_id % 3 > 0"))
    assert sample.count() == 239  # one label is null
    assert 60 < quality_score.training_sample(docs.drop("label"), labels, max_rows=100).count() < 140
    weights = quality_score.train_quality_model(sample)
    found = {r.doc_id: r.score for r in quality_score.score_quality(docs, weights).collect()}
    assert sum((found[i] >= 0.3) == bool(label) for i, _, label in rows if i % 3 == 0) >= 118
    strange = spark.createDataFrame([(i, t, 0) for i, t in enumerate(odd)], docs.schema)
    assert all(0 <= r.score <= 1 for r in quality_score.score_quality(strange, weights).collect())
    untrained = quality_score.train_quality_model(sample.limit(0))
    assert {r.score for r in quality_score.score_quality(strange, untrained).collect()} == {0.5}


# The identifiers below are made up for these tests.
PLAIN = [
    ("mail a.b+c@mail.example.com_x@y.org, @no @ x@y z@w.", [("email", 5, 27), ("email", 27, 35)]),
    ("at 10.0.0.255 not 10.0.0.256 nor 1.2.3", [("ip", 3, 13)]),
    ("card 4111 1111-1111 1111 or 4111 1111 1111 1112", [("card", 5, 24)]),
    ("call +1 (717) 555-0202. or +12", [("phone", 5, 22)]),
    ("é ü 4111111111111111", [("card", 4, 20)]),
    ("", []),
    (None, []),
]
DISGUISED = [
    ("write to jane.doe (at) example [dot] org now", "email", "jane.doe (at) example [dot] org"),
    ("write jane at example dot com now", "email", "jane at example dot com"),
    ("mail jаne@exаmple.com", "email", "jаne@exаmple.com"),  # Cyrillic letters
    ("call plus one seven one seven five five five zero two zero two.", "phone", "plus one seven one seven five five five zero two zero two"),
    ("card ４１１１１１１１１１１１１１１１ ok", "card", "４１１１１１１１１１１１１１１１"),
    ("host 10[.]0[.]0[.]5 is down", "ip", "10[.]0[.]0[.]5"),
    ("host 10 dot 0 dot 0 dot 5 is down", "ip", "10 dot 0 dot 0 dot 5"),
    ("host 10 (dot) 0.0 {.} 5 is down", "ip", "10 (dot) 0.0 {.} 5"),
]


@pytest.mark.parametrize(("text", "spans"), PLAIN)
def test_plain_identifiers(text, spans):
    assert personal_data.find_identifiers(text) == (spans, spans)


def test_plain_identifiers_match_the_patterns_they_stand_for():
    rng = random.Random(4)
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    for _ in range(3000):
        text = "".join(rng.choices("ab.@-_ 1", k=rng.randint(0, 25)))
        assert [s[1:] for s in personal_data.find_plain(text) if s[0] == "email"] == [m.span() for m in email.finditer(text)]


@pytest.mark.parametrize(("text", "kind", "source"), DISGUISED)
def test_disguised_identifiers_point_at_their_source(text, kind, source):
    plain, spans = personal_data.find_identifiers(text)
    assert (kind, text.index(source), text.index(source) + len(source)) in spans and not plain


@pytest.mark.parametrize(
    ("text", "part", "whole"),
    [
        ("mail jаne@example.com now", "ne@example.com", "jаne@example.com"),  # a Cyrillic letter in the mailbox only
        ("mail john dot smith@example.com now", "smith@example.com", "john dot smith@example.com"),
        ("mail jane@mail.example dot com now", "jane@mail.example", "jane@mail.example dot com"),
    ],
)
def test_partly_disguised_identifiers_are_found_whole(text, part, whole):
    place = lambda s: ("email", text.index(s), text.index(s) + len(s))
    plain, spans = personal_data.find_identifiers(text)
    assert plain == [place(part)] and set(spans) == {place(part), place(whole)}


def test_clean_texts_have_no_identifiers():
    for text in ("We met at noon. Dot the i at one or two places.", "one two three", "Größe 12 345, à 10.5 %", "a" * 300_000):
        assert personal_data.find_identifiers(text) == ([], [])


def test_a_bare_at_needs_a_disguised_dot():
    assert personal_data.find_identifiers("Look at github.com, or jane at example.com") == ([], [])
    assert len(personal_data.find_identifiers("jane at mail (dot) example.com")[1]) == 1


def test_very_long_texts_take_seconds():
    start = time.monotonic()
    zeros = "0" * 50_000 + "1.1.1.1"
    assert personal_data.find_identifiers(zeros) == ([("ip", 0, len(zeros))],) * 2
    for filler in (" ", "( ", "one ", "1.", "a@", "[at] "):
        personal_data.find_identifiers("x" + filler * 200_000 + "at y")
    plain, spans = personal_data.find_identifiers("mail jаne@example.com or a@b.org " * 50_000)
    assert len(plain) == 100_000 and len(spans) == 150_000
    assert time.monotonic() - start < 60


def test_personal_data_rows(spark):
    rows = [(i, t, "x") for i, (t, _) in enumerate(PLAIN)] + [(None, PLAIN[1][0], "x")] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    found = personal_data.personal_data(docs).collect()
    assert len(found) == len(rows)
    by_id = {r.doc_id: [tuple(s) for s in r.spans] for r in found}
    assert all(by_id[i] == spans for i, (_, spans) in enumerate(PLAIN)) and by_id[None] == PLAIN[1][1]


def test_page_text(spark):
    rng = random.Random(6)
    rows, want = [], {}
    for i in range(60):
        blocks = [sentence(rng, "aa", rng.randint(3, 30)) for _ in range(rng.randint(1, 6))]
        body = "".join(f"<p>{b[:5]}<b>{b[5:]}</b>" + "</p>" * (i % 2) for b in blocks)
        page = (
            f"<!doctype html><html><head><title>T</title><script>var a='</p>'</script></head><body class='menu-open'>"
            f"<nav><a href=/x>Home {i}</a></nav><div class='top-strip'><p>Our shop is open</p></div>"
            f"<div class='content'><h1>Tea &amp; milk {i}</h1>{body}</div>"
            f"<div class='comments'><p>First! {i}</p></div><footer>&copy; {i}</footer></body></html>"
        )
        rows.append((i, f"https://shop.example.com/{i}" if i < 50 else "http://Other.example.com", page, "x"))
        want[i] = " ".join([f"Tea & milk {i}", *blocks])
    rows += [(100, None, None, "x"), (101, "no url", "", "x"), (102, None, "just &lt;text", None), (103, "http://e", "<p>a<li>b<br>c</b></x>d <!-- e", "x")]
    want |= {100: "", 101: "", 102: "just <text", 103: "a b cd"}
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = page_text.extract_text(pages)
    assert {r.page_id: r.text for r in found.collect()} == want
    assert page_text.extract_text(pages.limit(0)).collect() == []


def test_copies_of_a_page_do_not_cut_articles(spark):
    rng = random.Random(7)
    articles = [sentence(rng, "aa", 20) for _ in range(101)]
    texts = [articles[max(0, i - 899)] for i in range(1000)]  # the first page is stored 900 times
    page = "<body><div><p>Our shop is open</p></div><article><h1>News</h1><section><p>{}</p></section></article><!-- {} --></body>"
    rows = [(i, "http://news.example.com", page.format(t, i % 3)) for i, t in enumerate(texts)]
    rows += [(1000 + i, f"http://copy{i}.example.com", page.format(texts[0], 0)) for i in range(900)]
    found = page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    by_id = {r.page_id: r.text for r in found.collect()}
    assert [by_id[i] for i in range(1000)] == texts
    assert all(texts[0] in by_id[i] for i in range(1000, 1900))


@pytest.mark.parametrize(
    ("element", "kept"),
    [
        ("<div style='overflow:hidden'>", True),
        ("<div aria-hidden=false data-role='menu'>", True),
        ("<p title='class=ads hidden'>", True),
        ("<a href=/hidden-gems>", True),
        ("<section id='related-work'>", True),
        ("<h2 id=search-algorithms>", True),
        ("<div class='post-header'>", True),
        ("<div hidden>", False),
        ("<div class='wide Sidebar'>", False),
        ("<div id=site-footer>", False),
        ("<ul role=menu>", False),
    ],
)
def test_furniture_is_told_by_whole_names(element, kept):
    root = page_text.parse_page(f"<article>Tea {element}and milk")
    assert page_text.page_text(root, frozenset()) == ("Tea and milk" if kept else "Tea")


def test_page_wrappers_and_headlines_stay():
    page = (
        "<form><div><nav>Home</nav><article><header><h1>Tea</h1></header><p>and milk</p></article>"
        "<form><input>Search</form><header>Shop</header></div></form>"
    )
    assert page_text.page_text(page_text.parse_page(page), frozenset()) == "Tea and milk"


def test_elements_that_never_close_take_linear_time():
    start = time.monotonic()
    for tag in ("a", "b", "div", "p"):
        page_text.parse_page(f"<{tag}>x</i></p>" * 50_000)
    assert time.monotonic() - start < 20


def test_deeply_nested_frames_are_cut(spark):
    rng = random.Random(8)
    texts = [sentence(rng, "aa", 20) for _ in range(40)]
    page = "<body>" + "<div>" * 20 + "<section><p>Our shop is open</p></section><article><div><p>{}</p></div></article>"
    rows = [(i, "http://deep.example.com", page.format(t)) for i, t in enumerate(texts)]
    rows.append((40, "http://deeper.example.com", "<div><b>" * 3000 + "end"))
    found = page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert {r.page_id: r.text for r in found.collect()} == dict(enumerate([*texts, "end"]))


def test_nodes_around_needed_ones_are_needed():
    # 1 > 2 > 3 > 4 and 1 > 5 > 6
    assert page_text.unneeded_nodes([6, 5, 1, 2, 3, 4], [5, 1, 0, 1, 2, 3], [False, False, False, False, True, False]) == [6, 5, 4]
