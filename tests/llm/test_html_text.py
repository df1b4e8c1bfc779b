"""Blocks of odd markup, and articles of pages that were held out."""

import random

from commentlab.llm import html_text


def test_blocks_of_odd_markup():
    page = """<!DOCTYPE html><title>x</title><style>p{}</style><script>var t="</p>";</script><body><!-- <p>no</p> -->
    <p><b>One&amp;  <i>two</i><br>three<br><p>Four &lt;b&gt; &eacute;<ul><li>a<li><a href="x>y">b</a></ul><div>café &am</div><p cla"""
    blocks = html_text.page_blocks(page)
    assert [b.text for b in blocks] == ["One& two three", "Four <b> é", "a", "b", "café &am"]
    assert "in a" in blocks[3].features or "linked 3" in blocks[3].features
    assert html_text.page_blocks(None) == html_text.page_blocks("") == []
    assert html_text.page_blocks("<" * 50 + "p>" * 3)[0].text


def test_stray_quotes_in_tags():
    texts = lambda page: [b.text for b in html_text.page_blocks(page)]
    assert texts("<img alt=Bob's src=x><p>First sentence.</p><p>It's the second.</p>") == ["First sentence.", "It's the second."]
    assert texts("""<p class="a"">One "two".</p><p 'x>Three's</p>""") == ['One "two".', "Three's"]
    assert texts("""<a href=/?q="x>y</a><p title = "1 > 0" id='a>b'>z"</p>""") == ["y", 'z"']
    assert texts('<p class="a>b</p><p>c</p>') == ["b", "c"]


def page(rng):
    """A page made up for the test."""
    say = lambda n: " ".join(rng.choices(["lorem", "ipsum", "dolor", "sit"], k=n)) + "."
    article = [say(rng.randrange(1, 30)) + str(k) for k in range(rng.randrange(1, 6))]
    menu, note = f"<nav><ul><li><a href=/>{say(1)}</a></li></ul></nav>", f'<div class="ad">{say(rng.randrange(1, 30))}</div>'
    return f"{menu}{note}<article>{''.join(f'<p>{t}</p>' for t in article)}</article><footer>{say(8)}</footer>", article


def test_articles_of_held_out_pages(spark):
    rng = random.Random(9)
    pages = [page(rng) for _ in range(120)]
    field = html_text.train_field(spark.createDataFrame(pages[:60], "html string, article array<string>"))
    rows = [(k, h, 1) for k, (h, _) in enumerate(pages[60:])] + [(100, None, 1), (101, "", 1), (102, "<nav><ul><li><a href=/>only a menu</a></li></ul></nav>", 1)]
    found = {r.id: r for r in html_text.extract_text(spark.createDataFrame(rows, "id long, html string, text int"), field).collect()}
    assert len(found) == len(rows)
    assert all(found[k].text == "\n\n".join(article) for k, (_, article) in enumerate(pages[60:]))
    assert [found[k].text for k in (100, 101, 102)] == ["", "", ""]
    assert all(r.n_chars == len(r.text) for r in found.values())
