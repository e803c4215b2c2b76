from __future__ import annotations

import random
import re

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from rendertrack.llm import page_text, personal_data, piece_counts, quality_model, quality_rules, samples
from tests.llm.conftest import ODD, corpus, sentence


def kinds(text):
    return [(s["kind"], text[s["start"] : s["end"]], s["strict"]) for s in personal_data.find_in_text(text)]


def test_personal_data_is_confirmed_by_checks_and_words_nearby():
    # All numbers and addresses here are made up or published examples.
    assert kinds("é a.b@mail.example.com, 10.0.0.300 10.0.0.30") == [
        ("email", "a.b@mail.example.com", True), ("ip", "10.0.0.30", True),
    ]
    assert kinds("pay 4111 1111 1111 1111 4111 1111 1111 1112") == []  # one run of 32 digits
    assert kinds("pay 4111 1111 1111 1111, not 4111 1111 1111 1112") == [("card", "4111 1111 1111 1111", True)]
    assert kinds("IBAN DE89 3704 0044 0532 0130 00.") == [("iban", "DE89 3704 0044 0532 0130 00", False)]
    assert kinds("IBAN DE88 3704 0044 0532 0130 00.") == []
    assert kinds("call 017 555 7713 now") == [("phone", "017 555 7713", False)]
    assert kinds("part 017 555 7713 now") == []


@pytest.mark.parametrize("after", [" BIC COBADEFF", " 2024", " GB82 WEST 1234 5698 7654 32", " X", "", "\nBIC"])
@pytest.mark.parametrize("before", ["IBAN ", "IBAN NR 12 ", "KTO AB12 "])
def test_ibans_are_found_between_capitals_and_numbers(before, after):
    # The IBANs are published examples.
    found = [text for kind, text, _ in kinds(f"{before}DE89 3704 0044 0532 0130 00{after}") if kind == "iban"]
    assert found == ["DE89 3704 0044 0532 0130 00"] + [after.strip()] * ("GB82" in after)


def strict_spans_by_plain_patterns(text):
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([ -]?[0-9])+",
        "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    }
    for kind, pattern in patterns.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            luhn = sum(sum(map(int, str(int(d) * (1 + i % 2)))) for i, d in enumerate(reversed(digits))) % 10 == 0
            if {
                "email": True, "ip": kind == "ip" and all(int(part) <= 255 for part in m[0].split(".")),
                "card": 13 <= len(digits) <= 19 and luhn, "phone": 9 <= len(digits) <= 15,
            }[kind]:
                yield kind, *m.span()


PIECES = ["+", "1", "23", "4111 1111", "1111-1111", " ", "  ", ".", "(", "-", "a", "@", "x.org", "10.0.0.1", "é", "\n", "+49 30 1234567"]


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(PIECES), max_size=14).map("".join))
@example("+1    2    3    4    5    6    7    8    9")
def test_strict_spans_equal_the_plain_patterns(text):
    found = [(s["kind"], s["start"], s["end"]) for s in personal_data.find_in_text(text) if s["strict"]]
    assert found == list(strict_spans_by_plain_patterns(text))


def test_many_numbers_in_one_text_take_little_time():
    # Made-up phone numbers.
    found = personal_data.find_in_text("call 017 555 7713 or +49 17 555 7713, " * 25_000)
    assert len(found) == 50_000


@pytest.mark.parametrize("unit", ["1", "1.", "a@", "a", "@", "+1 ", "1 ", "A1", "AA11 "])
def test_long_runs_take_little_time(unit):
    personal_data.find_in_text(unit * 100_000)


def test_every_row_gets_its_spans(odd):
    assert personal_data.find_personal_data(odd).count() == len(ODD)


VOCABULARY = [("▁", -3.0), ("a", -2.0), ("b", -2.0), ("ab", -4.0), ("ba", -3.5), ("aba", -6.0), ("▁a", -3.0), ("▁ab", -5.0)]


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet="abxy", min_size=1, max_size=14))
def test_piece_counts_equal_the_tokenizers(word):
    unigram = Tokenizer(models.Unigram([("<unk>", 0.0), *VOCABULARY], 0, False))
    counter = piece_counts.PieceCounter([("<unk>", 0.0), *VOCABULARY])
    assert counter[word] == len(unigram.encode("▁" + word).ids)


def test_piece_counts_of_odd_rows(odd, nothing):
    rows = piece_counts.count_pieces(odd, piece_counts.read_vocabulary()).collect()
    assert len(rows) == len(ODD) and sum(r.n_words == 0 for r in rows) == 3
    assert piece_counts.count_pieces(nothing, VOCABULARY).count() == 0


PAGE = """<html><head><title>T</title><style>p{{}}</style></head><body><nav><a>Home</a></nav>
<div>Subscribe to {host}</div><div class="ad">Buy</div>{body}<p>Printed on paper</p><footer>&copy;</footer></body></html>"""


def test_lines_shared_with_the_neighbour_go_and_articles_stay(spark):
    html = lambda body: PAGE.format(host="x", body=body)
    pages = [
        (1, "http://x.example/a/1", html("<p>First&nbsp;story &amp;\n more</p><p>Its end</p>")),
        (2, "http://x.example/a/2?q", html("<p>Second story</p>")),
        (3, "http://y.example/", html("<article><h1>Third</h1><p>Printed on paper<script>1</script></article>")),
        (4, None, None),
        (None, "http://x.example/a/1", ""),
    ]
    schema = "page_id long, url string, html string"
    texts = {r.page_id: r.text for r in page_text.extract_text(spark.createDataFrame(pages, schema)).collect()}
    assert texts[1] == "First story & more\nIts end" and texts[2] == "Second story"
    assert texts[3] == "Subscribe to x\nThird\nPrinted on paper\nPrinted on paper"  # its host has no other page
    assert texts[4] == texts[None] == ""
    assert page_text.extract_text(spark.createDataFrame([], schema)).count() == 0


@pytest.mark.parametrize(
    "html",
    [
        '<body class="no-sidebar"><article>Text</article>',
        '<body class="ads"><p>Text</p>',
        '<div class="widget Blog"><div class="post">Text</div></div>',
        '<div class="ad"><main>Text</main></div><div class="ad">Buy</div>',
        '<main><div class="elementor-widget-container"><header><h1>Text</h1></header></div></main>',
        '<div id="ads">Text</div>',
    ],
)
def test_names_of_elements_never_take_the_main_text(html):
    assert [text for text, _ in page_text.Lines(html).lines] == ["Text"]


def test_named_parts_of_an_article_are_compared_with_the_neighbour(spark):
    html = '<article><p>Story {0}</p><div class="share-buttons">Share this</div><div class="widget">End {0}</div></article>'
    pages = [(i, f"http://x.example/{i}", html.format(i)) for i in (1, 2)]
    found = page_text.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string"))
    assert {r.text for r in found.collect()} == {"Story 1\nEnd 1", "Story 2\nEnd 2"}


ARTICLE = "<article><p>Story {0}</p>{1}</article>"
BESIDE = (
    '<div id="comments"><p>Reader {0}</p></div><div class="sidebar">More {0}</div><div class="cookie-notice">We {0}</div>'
    '<ol class="comment-list"><li><article class="comment-body">Reply {0}</article></li></ol>'
)


@pytest.mark.parametrize(
    "page",
    [
        f"<form>{ARTICLE}</form>",
        f'<form><div class="widget">{ARTICLE}</div>{BESIDE}</form>',
        ARTICLE.replace("{1}", BESIDE),
        f'<div class="no-sidebar">{ARTICLE}</div>{BESIDE}',
        f"<main>{ARTICLE}{BESIDE}</main><aside>{ARTICLE.replace('Story', 'Related')}</aside>",
        f"<aside>{ARTICLE}</aside>",
        '<article class="comments-open"><div class="comments-open">Story {0}</div></article>',
    ],
)
def test_only_the_article_is_left_of_any_layout(spark, page):
    # Nothing but the markup tells these parts apart: all differ from page to page.
    pages = [(i, f"http://x.example/{i}", page.format(i, "")) for i in (1, 2)]
    found = page_text.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string"))
    assert {r.text for r in found.collect()} == {"Story 1", "Story 2"}


def common_length(a, b):
    """Length of the longest common subsequence, by the full table."""
    row = [0] * (len(b) + 1)
    for x in a:
        before = row
        row = [0]
        for j, y in enumerate(b):
            row.append(before[j] + 1 if x == y else max(before[j + 1], row[j]))
    return row[-1]


@settings(max_examples=500, deadline=None)
@given(st.lists(st.integers(0, 5), max_size=40), st.lists(st.integers(0, 5), max_size=40))
def test_shared_lines_are_a_longest_common_subsequence(mine, other):
    found = page_text.shared_lines(mine, other)
    assert found == sorted(set(found)) and len(found) == common_length(mine, other)
    left = iter(other)
    assert all(mine[i] in left for i in found)


def test_menus_that_repeat_a_line_are_shared_whole():
    menu = [1, 0, 2, 0, 3, 0, 4]  # a separator between the entries
    assert page_text.shared_lines(menu, [0, *menu]) == list(range(7))


def labelled(spark, more=0):
    """400 texts, half of them labelled, and ``more`` without labels. Every fifth
    is spoiled by symbols or by repeating."""
    rows, labels, rng = [], [], random.Random(1)
    for i in range(400 + more):
        text, good = sentence(i, 80).capitalize() + ".", i % 5 > 0
        if not good:
            text = text.replace(" ", "### ") if i % 2 else " ".join([text[:12]] * 40)
        rows.append((i, text))
        if i < 400 and rng.random() < 0.5:
            labels.append((i, int(good)))
    return corpus(spark, rows), spark.createDataFrame(labels, "doc_id long, quality int")


def test_rules_and_model_tell_held_out_texts_apart(spark):
    docs, labels = labelled(spark)
    judged = quality_rules.judge(docs, quality_rules.learn_from(docs, labels)).select("row.doc_id", "rule").collect()
    assert sum((r.rule is None) == (r.doc_id % 5 > 0) for r in judged) >= 396
    model = quality_model.learn_from(docs, labels)
    scored = quality_model.score_documents(docs, model).where(quality_model.is_held_out(F.col("row.doc_id"))).collect()
    right = [(r.score >= 0.3) == (r.row.doc_id % 5 > 0) for r in scored]
    assert len(right) > 50 and sum(right) >= 0.95 * len(right)
    assert quality_model.without_low_quality(docs, labels).columns == docs.columns


def test_few_labels_in_a_large_corpus_are_all_learned_from(spark):
    docs, labels = labelled(spark)
    more, _ = labelled(spark, more=8000)
    judged = quality_rules.judge(docs, quality_rules.learn_from(more, labels, rows=250)).select("row.doc_id", "rule")
    assert sum((r.rule is None) == (r.doc_id % 5 > 0) for r in judged.collect()) >= 396
    drawn = samples.sample_by_label(more, labels, rows=250, unlabelled=250).select("quality").collect()
    assert sum(r.quality is not None for r in drawn) == labels.count()
    assert 150 < sum(r.quality is None for r in drawn) < 350
    scored = quality_model.score_documents(docs, quality_model.learn_from(more, labels, rows=250)).collect()
    assert sum((r.score >= 0.3) == (r.row.doc_id % 5 > 0) for r in scored) >= 380


@pytest.mark.parametrize("good_of_five", [1, 4])
def test_quality_is_learned_where_all_documents_have_a_label(spark, good_of_five):
    junk = lambda i: " ".join(random.Random(i).choices(["$$$", "BUY", "now!!!", "<b>", "100%"], k=60))
    is_good = lambda i: i % 5 < good_of_five
    docs = corpus(spark, [(i, ". ".join(sentence(i + k, 9) for k in range(8)) if is_good(i) else junk(i)) for i in range(300)])
    labels = spark.createDataFrame([(i, int(is_good(i))) for i in range(300)], "doc_id long, quality int")
    model = quality_model.learn_from(docs, labels)
    held_out = quality_model.score_documents(docs, model).where(quality_model.is_held_out(F.col("row.doc_id"))).collect()
    scores = {good: [r.score for r in held_out if is_good(r.row.doc_id) == good] for good in (True, False)}
    assert min(scores[True]) > max(scores[False])
    kept = {r.doc_id for r in quality_model.without_low_quality(docs, labels).collect()}
    assert kept == {i for i in range(300) if is_good(i)}


def test_no_good_example_rejects_nothing(spark):
    docs, labels = labelled(spark)
    bad = labels.where("quality = 0")
    assert quality_model.without_low_quality(docs, bad).count() == docs.count()


def test_quality_of_odd_rows_and_without_labels(spark, odd, nothing):
    none = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, quality int")
    assert quality_rules.judge(odd, quality_rules.learn_from(odd, none)).count() == len(ODD)
    assert quality_model.without_low_quality(odd, none).count() == len(ODD)
    assert quality_model.without_low_quality(nothing, none.limit(0)).count() == 0
