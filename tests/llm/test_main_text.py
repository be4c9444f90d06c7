"""Main text of made-up pages, and the minimum cut behind it."""

import itertools
import random
import time

import pytest

from infra_analytics.llm import main_text
from infra_analytics.llm.min_cut import min_cut

STORY = "This made-up paragraph goes on for long enough to look like a story, and then it ends."
PAGE = f"""<!DOCTYPE html><html><head><title>Tab</title></head><body class="has-sidebar menu-open"><header><h1>Site</h1><a href=/>Home</a></header>
<div id="cookie-notice">We use cookies.</div><form action=x><div class="wrap"><main><header class="entry-header"><h2>Title</h2></header>
<p><b>One &lt; two &amp;\n three<br>goes&nbsp;on<script>x("</p>")</script>.<p title="a > b">{STORY}<!-- no --></p><table><tr><td>Cell<td>Last</table>
<div class="ad-slot">Buy this wonderful product now, it is the best one that you can find.</div>
<section id=comments><p>{STORY} Thanks for sharing.</p></section></main></div></form><aside>Side</aside><footer>&copy;</footer>"""


def test_least_cut_equals_all_choices():
    numbers = random.Random(3)
    for _ in range(300):
        n = numbers.randint(0, 7)
        gains = [numbers.randint(-6, 6) for _ in range(n)]
        ties = [(a, b, numbers.randint(0, 4)) for a in range(n) for b in range(a) if numbers.random() < 0.5]
        values = {s: (sum(g for g, k in zip(gains, s) if k) - sum(w for a, b, w in ties if s[a] != s[b]), sum(s))
                  for s in itertools.product((False, True), repeat=n)}
        assert values[tuple(min_cut(gains, ties))] == max(values.values())


def test_text_of_a_page():
    want = ["Title", "One < two & three goes on.", STORY, "Cell", "Last"]
    assert main_text.main_text(PAGE, {}).split("\n\n") == want


def test_unnamed_blocks_follow_their_text_and_surroundings(spark):
    named = "<nav>" + "".join(f"<li><a href=/>Go {i}</a></li>" for i in range(9)) + f"</nav><article><p>{STORY}</p><p>{STORY}</p></article>"
    pages = spark.createDataFrame([(i, "u", named, "x") for i in range(20)] + [(20, None, None, "x"), (21, "u", "", "x")], "page_id long, url string, html string, text string")
    weights = main_text.learn_weights(pages)
    links = "".join(f"<li><a href=/>Read {i}</a>" for i in range(5))
    assert main_text.main_text(f"<ul>{links}</ul><div><p>{STORY}<p>Yes<p>{STORY}</div>", weights) == f"{STORY}\n\nYes\n\n{STORY}"
    got = {r.page_id: (r.text, r.n_chars) for r in main_text.extract_main_text(pages).collect()}
    assert got[0] == (f"{STORY}\n\n{STORY}", 2 * len(STORY) + 2) and got[20] == got[21] == ("", 0)
    assert main_text.extract_main_text(pages.filter("false")).collect() == []


@pytest.mark.parametrize("part", ["<div>", "<!--", '<a href="', "<a b='", "<p>a b c", "a < b ", "</p>", "<p class=", "<li>x<ul>", "</script ", "&amp"])
def test_broken_markup_takes_linear_time(part):
    start = time.process_time()
    main_text.main_text(part * 40_000, {})
    assert time.process_time() - start < 5


def test_registered_query_covers_every_page(spark, data_root):
    pages = spark.read.parquet(f"{data_root}/sf0.01/pages.parquet")
    got = main_text.page_texts(spark, f"{data_root}/sf0.01")
    assert got.count() == pages.count() and got.filter("n_chars > 0").count() > 0.9 * pages.count()
