"""Page text and chat formatting. All pages and conversations are made up for the tests."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from growthlens.llm import chat, pages

ARTICLE = "<h1>Tea &amp; cake</h1><p>A first paragraph with\n some words in it.<p>Short.<ul><li>one<li>two</ul><p>The <b>last</b> paragraph, which ends here.</p>"
WANT = "Tea & cake\n\nA first paragraph with some words in it.\n\nShort.\n\none\n\ntwo\n\nThe last paragraph, which ends here."


def test_article_without_its_surroundings():
    around = '<nav><a href="/">Home</a></nav><div class="cookie-notice">We use cookies, many of them, for a number of reasons.</div>'
    after = '<div id="comments"><p>A reader comment that is rather long, longer than many paragraphs of the article.</p></div><form>Name <input></form><footer>&copy; us</footer>'
    for tag in ("article", "div"):
        html = f"<html><head><title>Tea</title><style>p{{}}</style></head><body>{around}<{tag}>{ARTICLE}</{tag}>{after}<script>var t='</p>';</script></body></html>"
        assert pages.main_text(html) == WANT
    assert pages.main_text(None) == pages.main_text("") == pages.main_text("<nav>menu</nav>") == ""


def test_title_and_intro_stay_with_one_long_paragraph():
    long = "A long paragraph of many words. " * 60
    want = f"Title\n\nShort intro.\n\n{long.strip()}"
    for body in (
        f"<div><h1>Title</h1><p>Short intro.</p><p>{long}</p></div>",
        f"<h1>Title</h1><div><p>Short intro.</p><p>{long}</p></div>",
        f"<div><h1>Title</h1></div><p>Short intro.</p><div><p>{long}</p></div>",
    ):
        assert pages.main_text(f"<html><body><nav>Home</nav>{body}<footer>us</footer></body></html>") == pages.main_text(body) == want


def test_names_inside_the_article_do_not_hide_its_text():
    body = '<header class="entry-header"><h1>Title</h1></header><h2 id="market-share">Share</h2><p>Some text of the article.</p><section id="search-engines"><p>More of it.</p></section>'
    beside = '<div class="share-buttons">Tell a friend</div><div class="related">Other pages</div><section id="comments"><p>A reader.</p></section>'
    for tag in ("article", "main"):
        html = f'<html><body><div class="header">Site</div><{tag}>{body}{beside}</{tag}></body></html>'
        assert pages.main_text(html) == "Title\n\nShare\n\nSome text of the article.\n\nMore of it."


def test_deep_pages_take_linear_time():
    times = []
    for depth in (5_000, 50_000):
        began = time.process_time()
        assert pages.main_text("<div>x " * depth).count("x") == depth
        times.append(time.process_time() - began)
    assert times[1] < 40 * times[0]


def test_no_pages(spark):
    assert spark.createDataFrame([], "html string").select(pages.page_text("html")).collect() == []


def test_log_folds_into_final_messages(spark):
    marks = "</s>[INST] [\\/INST] <\\\\s>"
    events = spark.createDataFrame(
        [
            (1, 1, 1, "delta", "user", "Hel"), (1, 1, 2, "delta", None, "lo"), (1, 2, 1, "delta", "assistant", "draft"), (1, 2, 2, "regenerate", None, None),
            (1, 2, 3, "delta", None, marks), (1, 3, 1, "delta", "user", "x"), (1, 3, 2, "edit", None, "edited"), (1, 3, 3, "delta", None, "!"), (2, 1, 1, "delta", None, None),
        ],
        "conv_id long, message long, seq long, kind string, role string, text string",
    )
    chats = chat.format_chats(events)
    got = {r.conv_id: r for r in chats.select("conv_id", chat.parsed_turns(F.col("formatted")).alias("turns"), chat.learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned")).collect()}
    assert [tuple(t) for t in got[1].turns] == [("user", "Hello"), ("assistant", marks), ("user", "edited!")]
    assert got[1].learned == marks and [tuple(t) for t in got[2].turns] == [("", "")] and got[2].learned == ""
    assert chat.format_chats(events.limit(0)).count() == 0
