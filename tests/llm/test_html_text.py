"""Main text of small pages; all pages are made up for the test."""

from quarry.llm.html_text import extract_text, main_text

LONG = "It was the best of the times and it was the worst of the times, as the people in the town used to say to each other " * 2


def test_article_without_its_surroundings():
    page = f"""<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var t="</p>";</script></head><body>
      <header>Site</header><nav><ul><li><a href="/a">Home</a></li></ul></nav><!-- ad --><div class="ad">{LONG}</div>
      <article><header><h1>Cats &amp;
      dogs &am</h1></header><p><b>First<br>line<br><p>{LONG}</p><aside>{LONG}</aside><div id="cookie-notice">{LONG}</div>
      <p>a<b>b</b>c <a href="x>y">link</a></p><form><label>Mail</label><input></form>
      <section class="comments"><article>{LONG}</article></section><p>xyz | qrs</article><div class='sidebar'>{LONG}</div>
      <footer>&copy; us</footer></body></html>"""
    assert main_text(page).split("\n\n") == ["Cats & dogs &am", "First line", LONG.strip(), "abc link", "xyz | qrs"]


def test_page_without_an_article_element():
    menu = "".join(f'<li><a href="/{i}">Section {i}</a></li>' for i in range(9))
    page = f"<ul>{menu}</ul><div><div>Imprint</div></div><ul>{menu}</ul><div><h1>A title</h1><div>{LONG}</div><div>Short end.</div></div>"
    assert main_text(page).split("\n\n") == ["A title", LONG.strip(), "Short end."]


def test_odd_pages(spark):
    pages = [(1, "u", None, 5), (2, None, "", 5), (3, "u", "<article>" + "<p>word 😀 " * 30000, 5), (4, "u", "<div <p <", 5),
             (5, "u", "<script>never closed", 5), (None, "u", "</div></p>", 5)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string, n_chars int")
    got = {r.page_id: r for r in extract_text(df).collect()}
    assert [got[i].text for i in (1, 2, 5, None)] == [""] * 4
    assert got[3].text == "\n\n".join(["word 😀"] * 30000) and got[3].n_chars == len(got[3].text)
    assert extract_text(df.limit(0)).collect() == []


def test_names_made_from_headings():
    ids = ("related-work", "naval-history", "social-impact", "promotion-criteria", "search")
    sections = "".join(f'<section id="{i}"><h2 id="{i}">About {i}</h2><p>{LONG}</p></section>' for i in ids)
    want = [t for i in ids for t in (f"About {i}", LONG.strip())]
    assert main_text(f"<article>{sections}</article>").split("\n\n") == want
    assert main_text(f"<div class='no-sidebar'>{sections}</div>").split("\n\n") == want[:-2]
    for name in ("sidebar", "wp-sidebar-widget", "cookie-notice", "ad-300x250", "x footer__nav", "site-footer", "comments-area"):
        assert main_text(f"<div class='{name}'>{LONG}</div>") == main_text(f"<div id='{name}'>{LONG}</div>") == "", name


def test_long_blocks_with_few_stop_words():
    """Long paragraphs are text in any language; the sentences are made up for the test."""
    terse = "Old Captain Brown sailed north past grey cliffs, counting gulls, naming stars, eating salted herring, mending torn nets. " * 2
    russian, chinese = "Старый капитан плыл на север мимо серых скал и считал чаек. " * 4, "老船长向北航行，经过灰色的悬崖，数着海鸥。" * 5
    menu = "".join(f'<li><a href="/{i}">Section {i}</a></li>' for i in range(9))
    for text in (terse, russian, chinese):
        assert main_text(f"<ul>{menu}</ul><div><p>{text}</p></div><ul>{menu}</ul>") == text.strip()
