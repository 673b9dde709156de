from hypothesis import given, settings
from hypothesis import strategies as st

from riverbed.llm import html_text

SENTENCE = "A long enough sentence, with commas, that tells a part of the story in plain words."


def page(body):
    return f"<!DOCTYPE html><html><head><title>Site</title><style>p{{}}</style><script>var a='</p>';</script></head><body>{body}</body></html>"


def test_article_without_the_parts_around_it():
    body = f"""
    <header><h1>My site</h1></header><nav><ul><li><a href=/a>Home</a><li><a href=/b>News</a></ul></nav>
    <div class="cookie-notice"><p>{SENTENCE}</p></div>
    <article><header><h1>The  title</h1></header><p>{SENTENCE}<p>Short.<br>Line two &amp; more&nbsp;text
      <!-- {SENTENCE} --><div id="ad-1">{SENTENCE}</div><ul><li>first<li>second</ul>
      <section class=comments><p>{SENTENCE} {SENTENCE}</p></section></article>
    <aside>{SENTENCE}</aside><form><p>{SENTENCE}</p></form><footer>&copy; {SENTENCE}</footer>"""
    want = ["The title", SENTENCE, "Short. Line two & more text", "first", "second"]
    assert html_text.main_text(page(body)) == "\n\n".join(want)


def test_best_container_without_article_element():
    menu = "".join(f"<p><a href=/{i}>{SENTENCE}</a></p>" for i in range(9))
    body = f"<div>{menu}</div><div><h2>Title</h2><p>{SENTENCE}</p><p>{SENTENCE}</p><p>Yes.</p></div>"
    assert html_text.main_text(page(body)) == "\n\n".join(["Title", SENTENCE, SENTENCE, "Yes."])


def test_wrappers_named_after_other_parts():
    comments = f"<div id=comments><article><p>Reader: {SENTENCE}</p></article></div>"
    sidebar = f"<div class=sidebar><p>Aside: {SENTENCE}</p></div>"
    for tag in ("article", "main", "div"):
        text = f"<{tag}><h1>Title</h1><p>{SENTENCE}</p><p>{SENTENCE}</p><p>{SENTENCE}</p></{tag}>"
        body = f'<div class="site has-sidebar"><div class="post comments-open">{text}</div>{sidebar}{comments if tag != "div" else ""}</div>'
        assert html_text.main_text(page(body)) == "\n\n".join(["Title", SENTENCE, SENTENCE, SENTENCE])


def test_article_shorter_than_an_advert():
    body = f"<div class=ad>{SENTENCE} {SENTENCE}</div><article><h1>Title</h1><p>Short.</p></article>"
    assert html_text.main_text(page(body)) == "Title\n\nShort."


def test_long_comments_are_not_the_article():
    text, comments = f"<p>{SENTENCE}</p>" * 8, f"<p>Reader: {SENTENCE}</p>" * 90
    for body in (f"<article>{text}<div class=comments>{comments}</div></article>", f"<div>{text}</div><div id=comments>{comments}</div>"):
        assert html_text.main_text(page(body)) == "\n\n".join([SENTENCE] * 8)


def test_siblings_of_the_best_container_belong_to_the_text():
    parts = "".join(f"<div><p>{i} {SENTENCE}</p><p>{SENTENCE}</p></div>" for i in range(3))
    body = f"<div>{parts}</div>"
    assert html_text.main_text(page(body)).count(SENTENCE) == 6


def test_pages_cut_off_and_odd_input():
    assert html_text.main_text(None) == html_text.main_text("") == html_text.main_text("<html>") == ""
    assert html_text.main_text("just text") == "just text"
    assert html_text.main_text(f"<body><p>{SENTENCE}</p><p>Then it sto<b") == f"{SENTENCE}\n\nThen it sto"
    assert html_text.main_text("<p>a</p></div></p></section><p>b") == "a\n\nb"
    assert html_text.main_text("<p title='x > y'>a</p><script>never closed <p>b</p>") == "a"


def test_long_pages_take_linear_time():
    assert html_text.main_text("<p title='" * 20_000) == ""
    deep = "<div>" * 500 + SENTENCE + "</div>" * 500
    assert html_text.main_text(deep) == SENTENCE
    assert len(html_text.main_text("<p>" + "word, " * 300_000)) == 6 * 300_000 - 1


@settings(max_examples=200, deadline=None)
@given(st.text(alphabet="<>/pdiva='\"!- &;x\n", max_size=80))
def test_never_fails(text):
    assert isinstance(html_text.main_text(text), str)


def test_column_in_a_table(table):
    rows = [(1, "<p>one</p>", "old"), (2, None, "old")]
    df = html_text.with_main_text(table(rows, "page_id long, html string, text string"))
    assert sorted((r.page_id, r.text) for r in df.collect()) == [(1, "one"), (2, "")]
    assert html_text.with_main_text(table([], "page_id long, html string")).count() == 0


def test_landed_pages(spark, sf):
    rows = html_text.page_texts(spark, sf).collect()
    assert len(rows) == spark.read.parquet(f"{sf}/pages.parquet").count()
    assert all(r.n_chars == len(r.text) for r in rows)
    assert not any("©" in r.text or "<" in r.text for r in rows)
