"""Article extraction from made-up pages whose articles are known."""

import random

from oddsmith.llm.html_wrappers import PageReader, extract_main_text, infer_wrappers


def make_page(rng, number, marked):
    """A page of one of two templates, and the lines of its article."""

    def words(n):
        return " ".join(f"w{rng.randrange(2000)}" for _ in range(n))

    title, parts = words(5), [words(rng.randrange(5, 40)) for _ in range(rng.randrange(1, 6))]
    items = [words(3) for _ in range(rng.choice([0, 0, 3]))]
    body = f"<h1>{title}</h1>" + "".join(f"<p>{p[:9]}<b>{p[9:]}</b>" + rng.choice(["</p>", ""]) for p in parts)
    body += f"<ul>{''.join(f'<li>{i}' for i in items)}</ul>" if items else ""
    links = "".join(f"<li><a href='/{i}'>{words(2)}</a></li>" for i in range(rng.randrange(2, 7)))
    comments = f"<div class='comments'><h3>Comments</h3><p>{words(9)}</p></div>"
    furniture = f"<aside><p>{words(4)}</p></aside><form><p>Search</p></form><!-- <p>no</p> --><script>'<p>no</p>'</script>"
    if marked:
        page = f"<html><body><nav>{links}</nav><article><header>{body}</header>{comments}</article>{furniture}<footer>&copy; {words(3)}</footer>"
    else:
        page = f"<html><body><div id='top'><ul class='x'>{links}</ul></div><div class='text'>{body}<div class='more'>Read on our site</div></div>{furniture}{comments}"
    return page, "\n".join([title, *parts, *items])


def test_articles_come_back_from_two_templates(spark):
    rng = random.Random(2)
    made = [make_page(rng, i, i % 2) for i in range(120)]
    rows = [(i, f"https://{'ab'[i % 2]}.EXAMPLE.net/{i}", page, "clash") for i, (page, _) in enumerate(made)]
    odd = [
        (1000, None, None, None),
        (1001, "", "", ""),
        (1002, "no host", "a &lt;b&gt; &amp;amp;  c<br>d < e <p title='>'>f</p", ""),
        (1003, "https://copies.example/", "<p>Only line", ""),
        (1004, "https://long.example/", "<div>" * 20_000 + "deep" + " word" * 200_000, ""),
    ]
    odd += [(2000 + i, "https://copies.example/", "<p>Only line", "") for i in range(20)]
    table = spark.createDataFrame([*rows, rows[3], *odd], "page_id long, url string, html string, text string").repartition(5)
    found = extract_main_text(table).collect()
    texts = {row.page_id: row.text for row in found}
    assert len(found) == len(rows) + 1 + len(odd) and all(row.n_chars == len(row.text) for row in found)
    assert {i: texts[i] for i in range(120)} == {i: text for i, (_, text) in enumerate(made)}
    assert texts[1000] == texts[1001] == "" and texts[1002] == "a <b> &amp; c d < e\nf"
    assert texts[1003] == texts[2007] == "Only line" and texts[1004] == "deep" + " word" * 200_000
    assert extract_main_text(table.limit(0)).count() == 0


def test_wrappers_have_optional_and_repeated_places(spark):
    pages = [("https://h.example", f"<body><h1>T{i}</h1><p>article {i}</p>{'<p>b</p>' * (i % 2)}{'<table><td>x</td></table>' * (i == 3)}<div>Same</div></body>") for i in range(40)]
    table = spark.createDataFrame(pages, "url string, html string").repartition(4)
    places = {row["name"]: (row.optional, row.repeated, row.text) for row in infer_wrappers(table).collect()}
    assert places["h1"] == (False, False, "slot") and places["p"] == (False, True, "slot") and places["table"][:2] == (True, False)
    assert places["div"] == (False, False, "template") and places["td"][2] == "slot"


def test_reader_closes_what_pages_leave_open():
    page = PageReader("<ul><li>a<ul><li>b</ul><li>c</ul><table><tr><td>d<td>e<tr><td>f</table><dl><dt>g<dd>h</dl><p>i<div>j</div></p>k")
    assert [line.text for line in page.lines] == list("abcdefghijk")
    assert [name for _, _, name, _ in page.elements].count("li") == 2
