"""Tests for HTML parsing. All pages are synthetic, and many are intentionally malformed."""

from signalmill.functions.html import page_article, page_links


def test_extracts_title_from_first_h1(check):
    cases = {
        "<H1> One <b>two</b>&nbsp;</H1><h1>Second</h1>": "Onetwo",
        "<!-- <h1>Hidden</h1> --><h1>1 < 2 &amp;amp; &copy;</h1>": "1 < 2 &amp; \N{COPYRIGHT SIGN}",
        "<div><h1>Open</div>after": "Open",
        "<h1></h1><h1>Second</h1>": "",
        "<p>None</p>": None,
    }
    check(lambda html: page_article(html)["title"], cases)


def test_paragraph_ends_at_closing_tag_next_paragraph_or_parent_end(check):
    cases = {
        "<p>a</p>outside<p> </p><P>b</P>": "a b",
        "<p><b>a<br><p>b</b>c</p>": "a bc",
        "<div><p>a</div>outside<p>b<span>c</span>d": "a bcd",
        '<p>a<script>var end = "</p>";</script><style>p {}</style>b</p>': "ab",
        "<p>a</p><![bogus[": "a",
        "": "",
    }
    check(lambda html: page_article(html)["body"], cases)


def test_uses_first_time_element(check):
    cases = {
        '<time datetime="2025-01-02">2</time><time>x</time>': "2025-01-02",
        "<time> May </time>": "May",
        "": None,
    }
    check(lambda html: page_article(html)["time"], cases)


def test_extracts_links_outside_comments_and_scripts(check):
    page = """<A HREF='/a?x=1&amp;y=2'>1</A><a title="a > b" href=/b>2</a><a name="none">3</a><link href="/style">
        <!-- <a href="/comment"> --><script>'<a href="/script">'</script>"""
    check(page_links, {page: ["/a?x=1&y=2", "/b"], None: None})


def test_extracts_only_href_attributes_and_decodes_entities(check):
    cases = {
        """<a data-href="/no" title='href="/no"' download HREF = "/yes">""": ["/yes"],
        """<img alt="<a href='/no'>"><abbr href="/no"><a href=""><style><a href="/no">""": [],
        '<a href="&#47;&#x1F600;&#0;&#xD800;">': ["/\U0001f600\ufffd\ufffd"],
        '<a href="&eacute;&amp;amp;&copy=1&nothing;">': ["é&amp;&copy=1&nothing;"],
    }
    check(page_links, cases)
