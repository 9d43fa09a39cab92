"""Main text of made-up pages."""

import pytest

from voucher.llm import html_text

ARTICLE = "<h1>Moths &amp; lamps</h1><p>They   circle <b>bright</b>er lamps.<p>Nobody\nknows why<br>yet.</p>"
TEXT = "Moths & lamps They circle brighter lamps. Nobody knows why yet."
PAGE = (
    "<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body><header>Site</header><nav><ul><li><a href=/>Home</a></li></ul></nav>"
    '<div class="cookie-notice">We use cookies</div><!-- <p>no --><%s>%s</%s><div id="comments"><p>First! Great read, thanks a lot.</p></div>'
    '<aside>Related</aside><form>Mail <button>Go</button></form><script>var t = "</p>";</script><footer>&copy; Site</footer></body></html>'
)


@pytest.fixture(scope="module")
def model(spark):
    pages = [(i, PAGE % ("article", ARTICLE + "<p>More of it.</p>" * (i % 5), "article")) for i in range(60)]
    return html_text.learn_model(spark.createDataFrame(pages, "page_id long, html string"))


def test_text_of_pages_with_and_without_an_article_element(spark, model):
    rows = [
        (1, PAGE % ("article", ARTICLE, "article")), (2, PAGE % ('div class="post-content"', ARTICLE, "div")), (3, None), (4, ""),
        (5, "<article><p>Cut off &am"), (6, PAGE % ("article", ARTICLE + '<div class="comments"><p>Me too</p></div>', "article")),
    ]
    found = html_text.extract_text(spark.createDataFrame(rows, "page_id long, html string"), model)
    assert {r["page_id"]: r["text"] for r in found.collect()} == {1: TEXT, 2: TEXT, 3: "", 4: "", 5: "Cut off &am", 6: TEXT}


def test_marginals_match_a_sum_over_all_labellings(model):
    from itertools import product
    from math import exp

    import numpy as np

    nodes = html_text.parse("<div class=menu>Home</div><p>Some text here<ul><li>x</ul>")
    tables = model.tables(nodes)
    total, ones = 0.0, np.zeros(len(nodes))
    for labels in product((0, 1), repeat=len(nodes)):
        score = sum(model.odds(n) * y for n, y in zip(nodes, labels, strict=True))
        score += sum(t[labels[n.parent]][y] for t, n, y in zip(tables[1:], nodes[1:], labels[1:], strict=True))
        total += exp(score)
        ones += exp(score) * np.array(labels)
    assert np.allclose(model.marginals(nodes), ones / total)


def test_empty_table_uses_the_named_parts(spark):
    empty = html_text.learn_model(spark.createDataFrame([], "page_id long, html string"))
    assert empty.text(PAGE % ("article", ARTICLE, "article")) == TEXT
