"""Page texts and leaked test items on small built rows."""

from __future__ import annotations

import time

import numpy as np
import pytest

from loanmart.llm import decontamination, html_extraction


def test_main_text_without_what_surrounds_it(spark):
    field = html_extraction.fit(html_extraction.example_pages())
    page = ('<html><head><title>No</title><script>var t="</p>";</script></head><body><nav><a href="/">Menu</a></nav>'
            '<article><h1>Head &amp; line</h1><p>First  part\nof the story.</p><p>Second part.</p></article>'
            '<aside><p>Other news here.</p></aside><footer>&copy; Owner</footer></body></html>')
    rows = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "<nav><a>Menu</a></nav>")], "id int, html string")
    found = dict(rows.select("id", html_extraction.main_text(field)).collect())
    assert found == {1: "Head & line\nFirst part of the story.\nSecond part.", 2: "", 3: "", 4: ""}


def test_exact_and_edited_copies_are_found(spark):
    item = [f"word{i}" for i in range(30)]
    edited = [w if i % 9 else "other" for i, w in enumerate(item)]
    filler = " ".join(f"text{i}" for i in range(200))
    docs = [(1, f"{filler} {' '.join(item)} {filler}"), (2, f"{filler} {' '.join(edited).upper()}"), (3, filler), (4, None),
            (5, ""), (6, filler + " " + " ".join(item[:5]))]
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    items = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "")], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.contaminated(docs, items).collect()}
    assert found == {(1, 7), (2, 7)}
    assert decontamination.contaminated(docs, items.where("false")).collect() == []


def leaks(spark, texts, items):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    return {(r.doc_id, r.item_id): r.score for r in decontamination.contaminated(docs, items).collect()}


def test_short_copy_with_two_replaced_words(spark):
    item = [f"word{i}" for i in range(15)]
    edited = ["other" if i in (4, 9) else w for i, w in enumerate(item)]
    filler = " ".join(f"text{i}" for i in range(50))
    assert leaks(spark, [f"{filler} {' '.join(edited)} {filler}"], [" ".join(item)]) == {(0, 0): 0.8}


def test_every_copy_that_reaches_the_score_is_found(spark):
    """Random edits of items with common words, against an alignment with each whole document."""
    rng = np.random.default_rng(5)
    text = lambda n: [f"w{int(x)}" for x in rng.zipf(1.3, n) % 5000]
    items, texts = [text(int(n)) for n in rng.integers(4, 40, 40)], []
    for k in range(200):
        copy = []
        for word in items[k % len(items)]:
            edit = rng.random() / (0.05 + 0.6 * rng.random())
            copy += [word] if edit > 1 else [[f"x{k}"], [], [word, f"y{k}"], [word, f"y{k}", f"z{k}"]][int(rng.integers(4))]
        texts.append(text(30) + copy + text(30))
    hashed = lambda rows: [np.array([hash(w) for w in row]) for row in rows]
    expected = {(d, i): score for d, doc in enumerate(hashed(texts)) for i, item in enumerate(hashed(items))
                if (score := decontamination.alignment_score(item, doc)) >= 0.5}
    assert len(expected) > 100
    assert leaks(spark, map(" ".join, texts), map(" ".join, items)) == expected


def test_very_short_items_are_found_unedited_inside_documents(spark):
    texts = ["one two three four five", "one two other three", "two", "three two one"]
    assert leaks(spark, texts, ["two", "two THREE", "two three four"]) == {
        (0, 0): 1, (0, 1): 1, (0, 2): 1, (1, 0): 1, (2, 0): 1, (3, 0): 1}


def test_questions_that_share_their_common_words(spark):
    """Made-up questions: each is found by its own words, so the shared pair opens no passages."""
    question = lambda k: f"size{k} is the age{k} name{k} year{k}"
    filler = " ".join(f"this is the text{i} and" for i in range(300))
    texts = [f"{filler} {question(k)} {filler}" if k % 10 == 0 else filler for k in range(200)]
    begun = time.monotonic()
    found = leaks(spark, texts, map(question, range(10_000)))
    assert found == {(k, k): 1 for k in range(0, 200, 10)}
    assert time.monotonic() - begun < 60


@pytest.fixture(scope="module")
def texts_of(spark):
    field = html_extraction.fit(html_extraction.example_pages())

    def texts(pages):
        rows = spark.createDataFrame(list(enumerate(pages)), "id int, html string")
        return [r[0] for r in rows.orderBy("id").select(html_extraction.main_text(field)).collect()]

    return texts


STORY = "The old bridge across the river was closed on Monday, and nobody in the town knows when it will open again."


def test_heads_left_open_hide_nothing(texts_of):
    assert texts_of([f"<html><head><title>T</title><p>{STORY}</p></html>", f"<head><title>T</title><meta charset=x>{STORY}",
                     f"<html><head><title>T</title><noscript><img src=x></noscript></head><body><p>{STORY}</p></body></html>"]) == [STORY] * 3


def test_comments_under_names_never_learned(texts_of):
    page = (f'<html><body><div class="qx1 zork"><a href="/">Home</a> <a href="/b">Towns</a></div><div class="vum"><h1>Bridge closed</h1>'
            f"<p>{STORY}</p><p>{STORY}</p></div>"
            + "".join(f'<div class="{kind}s"><div class="{kind}"><b>Ann</b><p>{STORY[:60]}.</p></div><div class="{kind}"><b>Bo</b><p>I agree.</p></div></div>'
                      for kind in ("blurp",)) + '<footer>&copy; Owner</footer></body></html>')
    assert texts_of([page, page.replace("blurp", "response"), page.replace("blurp", "reply")]) == [f"Bridge closed\n{STORY}\n{STORY}"] * 3


def test_deep_and_crowded_pages(texts_of):
    """Many open tags, class words and ancestors: none of them is left out."""
    inline = "<b>" * 50
    names = " ".join(f"c{chr(97 + k % 26)}{chr(97 + k // 26)}" for k in range(60))
    assert texts_of([f"<article><h1>Head</h1><p>{inline}{STORY}<p>{STORY}</article>",
                     f'<article><h1>Head</h1><p class="{names}">{STORY}</p><p>{STORY}</p></article>']) == [f"Head\n{STORY}\n{STORY}"] * 2
    assert len(texts_of(["<div>" * 20000 + STORY + "</div><i>" * 20000])) == 1


def test_blocks_of_pages_held_out_from_training():
    field = html_extraction.fit(html_extraction.example_pages())
    right = [label == found for blocks, labels in html_extraction.example_pages(200, seed=99)
             for label, found in zip(labels, field.decode(field.scores(blocks)))]
    assert len(right) > 2000 and sum(right) >= 0.97 * len(right)
