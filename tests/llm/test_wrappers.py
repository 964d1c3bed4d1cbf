import random
from itertools import combinations

from newsloom.llm import wrappers

# Made-up pages of two templates, one without semantic elements.
PAGE = ("<!DOCTYPE html><html><head><title>t{i}</title><script>var t='</p>';</script></head><body><nav><ul><li>menu {i}</li>"
        "</ul></nav><div class=\"ad\">buy {i}</div><article><h1>Title {i}</h1><p><b>First  &amp;\n line {i}<br><p>More of {i}</p>"
        "</article><div id='comments'><p>I disagree {i}</p></div><footer>&copy; {i}")
PLAIN = ("<body><div class=top>Daily News</div><div class=story><p>Story {i} begins.<p>It ends with <i>{i}</i>&lt;3.</div>"
         "<div class=legal>All rights reserved</div></body>")


def test_pages_are_read_through_their_template(spark):
    rows = [(i, f"https://A.example/{i}", PAGE.format(i=i)) for i in range(8)]
    rows += [(100 + i, f"http://b.example/{i}?x", PLAIN.format(i=i)) for i in range(8)]
    rows += [(200, None, None), (201, "no url", ""), (202, "http://c.example", "<p>alone"), (203, "http://c.example/2", "<div>" * 5_000 + "deep"),
             (None, "http://a.example/x", PAGE.format(i=9)), (5, "http://a.example/5", PAGE.format(i=5))]
    df = spark.createDataFrame([(*r, "old") for r in rows], "page_id long, url string, html string, TEXT string")
    out = wrappers.add_main_text(df)
    assert out.columns == ["page_id", "url", "html", "text"]
    got = [(r.page_id, r.text) for r in out.collect()]
    assert len(got) == len(rows)
    got = dict(got)
    assert all(got[i] == f"Title {i}\nFirst & line {i}\nMore of {i}" for i in range(8))
    assert all(got[100 + i] == f"Story {i} begins.\nIt ends with {i}<3." for i in range(8))
    assert (got[200], got[201], got[202], got[203]) == ("", "", "alone", "deep")
    assert wrappers.add_main_text(df.limit(0)).collect() == []


def test_tree_matching_counts_shared_nodes_in_order():
    tree = lambda label, *below: [label, 0, 0, list(below)]
    a = tree("r", tree("x", tree("y")), tree("z"))
    b = tree("r", tree("w"), tree("x"), tree("z"), tree("y"))
    assert wrappers.tree_match(a, a)[0] == 4 and wrappers.tree_match(a, b)[0] == 3
    assert wrappers.tree_match(a, tree("q"))[0] == 0


def read(spark, pages):
    rows = [(i, f"http://d.example/{i}", page) for i, page in enumerate(pages)]
    return [r.text for r in wrappers.add_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()]


def test_each_template_of_a_host_has_its_wrapper(spark):
    # Made-up pages: a front page that shares only its date with the articles, and an article with a box of its own.
    front = "<body><div class=date>{i} May</div><div class=teasers><p>Teaser {i}</div></body>"
    story = "<body><div class=date>{i} May</div><div class=post><p>Story {i} is long.{x}</div></body>"
    got = read(spark, [front.format(i=0), *(story.format(i=i, x="") for i in range(1, 5)), story.format(i=5, x="<div class=box>Box</div>")])
    assert got == ["0 May\nTeaser 0", *(f"{i} May\nStory {i} is long." for i in range(1, 5)), "5 May\nStory 5 is long.\nBox"]


def test_headline_beside_a_long_body_is_kept(spark):
    page = "<body><div class=top>Daily News</div><div class=post><h1>Head {i}</h1><div class=body><p>{text}</div></div></body>"
    texts = [f"Body {i} " + "goes on " * 40 + "." for i in range(4)]
    assert read(spark, [page.format(i=i, text=t) for i, t in enumerate(texts)]) == [f"Head {i}\n{t}" for i, t in enumerate(texts)]


def test_named_parts_of_the_article_are_kept(spark):
    page = ("<body><article><h1>T {i}</h1><h2 id=\"related-work\">Related {i}</h2><p data-id=\"share-3\">One {i}</p><p class='social-history'>Two {i}</p>"
            "<section id=comments-on-method><p>Three {i}</p></section><div class='share buttons'>Share {i}</div><div id=comments>No {i}</div></article></body>")
    assert read(spark, [page.format(i=i) for i in range(3)]) == [f"T {i}\nRelated {i}\nOne {i}\nTwo {i}\nThree {i}" for i in range(3)]


def test_roles_count_at_any_depth(spark):
    page = "<body>" + "<div>" * 70 + "<p>Text {i}</p><div class=advert>Buy {i}</div>" + "</div>" * 70 + "<footer>End {i}</footer></body>"
    assert read(spark, [page.format(i=i) for i in range(3)]) == [f"Text {i}" for i in range(3)]
    # Many open elements and many ends that close nothing.
    assert wrappers.extract("<div>" * 50_000 + "</b>" * 50_000 + "deep", ()) == "deep"


def test_tree_matching_equals_trying_all_alignments():
    def grow(rng, depth):
        return [rng.choice("ab"), 0, 0, [grow(rng, depth - 1) for _ in range(rng.randrange(4) if depth else 0)]]

    def most(a, b):
        if a[0] != b[0]:
            return 0
        return 1 + max(sum(map(most, x, y)) for n in range(min(len(a[3]), len(b[3])) + 1)
                       for x in combinations(a[3], n) for y in combinations(b[3], n))

    for seed in range(150):
        rng = random.Random(seed)
        a, b = grow(rng, 3), grow(rng, 3)
        assert wrappers.tree_match(a, b)[0] == most(a, b)
