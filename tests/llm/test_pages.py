from tabreg.llm.pages import article_paths, expression, folded, main_text, parse, united


def labels(parts):
    return " ".join(p[0] + p[1] for p in parts)


def leaf(text):
    return [[x, "", 0, []] for x in text]


def test_repeats_become_groups_and_differences_optional():
    assert labels(folded(leaf("hppppf"))) == "h p+ f"
    assert labels(folded(leaf("xababab"))) == "x a+ b+"
    a, b = (expression(parse(t)) for t in ("<body><h1>A</h1><p>1<p>2<hr><div>same</div>", "<body><p>3<p>4<p>5</p><div>same</div><table></table>"))
    body = united(a, b)[3][0]
    assert labels(body[3]) == "h1? p+ div table?"
    assert body[3][1][2] == -1 and body[3][2][2] > 0


# Made-up pages of two hosts: one marks its articles, the other does not.
MARKED = """<!DOCTYPE html><html><head><title>T</title><script>var a="<p>no</p>";</script></head><body class="has-sidebar"><header>Site</header><nav><ul><li><a>x</a></ul></nav>
<div class='cookie-notice'>We use cookies</div><div id=ad>Buy</div><article><header><h1>{0} &amp; title</h1></header><p><b>{0}</b> text&nbsp;here<br><p>second
 &lt;tag&gt;{0}<form><input>Send</form><!-- hidden --></article><section class="comments"><article class="comment">Nice</article></section><footer>&copy; us</footer>"""
LOOSE = "<html><body><div>Our site</div><div class='text'><p>Story {0}</p><p>goes on {0}.</p></div><aside>More</aside></body></html>"


def test_articles_of_marked_and_loose_pages(spark):
    rows = [(i, f"https://a.org/{i}", MARKED.replace("{0}", str(i))) for i in range(4)]
    rows += [(10 + i, f"http://b.org:80/{i}?q", LOOSE.replace("{0}", str(i))) for i in range(5)]
    rows += [(20, None, None), (21, "b.org", ""), (22, "https://c.org", "just text &amp; more"), (None, "https://a.org/x", "<article><p>cut o"), (23, "https://a.org", "<p>no article</p><nav>menu</nav>"), (24, "https://d.org", "a < b <p")]
    found = {r.page_id: r for r in main_text(spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, host string")).collect()}
    assert len(found) == len(rows)
    for i in range(4):
        assert found[i].text == f"{i} & title {i} text here second <tag>{i}"
    for i in range(5):
        assert found[10 + i].text == f"Story {i} goes on {i}."
    assert [found[i].text for i in (20, 21, 22, None, 23, 24)] == ["", "", "just text & more", "cut o", "no article", "a < b"]
    assert all(r.n_chars == len(r.text) for r in found.values())
    assert main_text(spark.createDataFrame([], "page_id long, url string, html string")).collect() == []


def test_elements_that_one_page_alone_has_stay(spark):
    rows = [(i, f"https://b.org/{i}", LOOSE.replace("{0}", str(i))) for i in range(5)]
    quoted = LOOSE.replace("{0}", "9").replace("</p></div>", "</p><blockquote>Only here</blockquote></div>")
    rows += [(9, "https://b.org/9", quoted), (10, "https://b.org/copy", quoted)]
    found = {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[9] == found[10] == "Story 9 goes on 9. Only here" and found[1] == "Story 1 goes on 1."


def test_paths_outside_the_frame():
    assert article_paths(expression(parse("<main><p>x</p><nav>y</nav></main>"))) == {"//main", "//main/p"}
