"""The HTML shredder on small invented pages, including broken markup."""

from parcelspark.operators.shred import shred_html


def by_tag(nodes, tag):
    return [n for n in nodes if n["tag"] == tag]


def test_positions_index_the_array_and_nest():
    nodes, err = shred_html("<div><p>a</p><p>b<b>c</b></p></div>")
    assert err is None
    assert [n["pos"] for n in nodes] == list(range(len(nodes)))
    div = by_tag(nodes, "div")[0]
    assert div["end_pos"] == len(nodes) - 1
    b = by_tag(nodes, "b")[0]
    assert b["parent"] == by_tag(nodes, "p")[1]["pos"]
    assert div["text"] == "abc"


def test_unclosed_cells_and_rows_close_like_a_browser():
    nodes, _ = shred_html("<table><tr><td>Name<td>DOE ALEX</tr><tr><td>x</table><p>after")
    tds = by_tag(nodes, "td")
    assert [t["text"] for t in tds] == ["Name", "DOE ALEX", "x"]
    assert all(t["end_pos"] == t["pos"] for t in tds)
    assert by_tag(nodes, "p")[0]["parent"] == -1 or by_tag(nodes, "p")[0]["text"] == "after"


def test_script_text_is_never_visible():
    html = "<html><head><script>var t = \"</td></tr>\"; x='<div class=\"AUCTION_ITEM PREVIEW\">'</script></head>" \
           "<body><td>v</td></body></html>"
    nodes, _ = shred_html(html)
    assert by_tag(nodes, "div") == []
    assert by_tag(nodes, "html")[0]["text"] == "v"


def test_line_breaks_entities_and_void_elements():
    nodes, _ = shred_html("<div>A&amp;B<br>C&nbsp;D<br/><input curpg='2'>E</div>")
    div = by_tag(nodes, "div")[0]
    assert div["text"] == "A&B\nC\u00a0D\nE"
    assert div["words"] == "A&B C D E"
    inp = by_tag(nodes, "input")[0]
    assert dict(inp["attrs"]) == {"curpg": "2"} and inp["end_pos"] == inp["pos"]


def test_stray_end_tags_are_ignored_and_missing_html_is_an_error():
    nodes, err = shred_html("</td><span>x</span></div>")
    assert err is None and [n["tag"] for n in nodes] == ["span"]
    assert shred_html(None) == ([], "no html")


def test_words_collapse_every_white_space_run():
    nodes, _ = shred_html("<td>  Parcel\u2003ID:\t\n </td><td>\u00a0</td>")
    assert [n["words"] for n in by_tag(nodes, "td")] == ["Parcel ID:", ""]


def test_values_joined_and_listed(spark):
    from pyspark.sql import functions as F

    from parcelspark.functions import html as H
    from parcelspark.operators.shred import shred_pages

    # Made-up page with padded, blank and multi-line list items.
    html = "<ul><li>  A&nbsp; one </li><li> </li><li>B\ntwo</li></ul><ul><li>C</li></ul>"
    df = shred_pages(spark.createDataFrame([(1, html)], "page_id long, html string"))
    items = H.tagged("nodes", "li")
    row = df.select(
        H.values_of(items).alias("listed"),
        H.values_joined(items).alias("spaced"),
        H.values_joined(items, ", ").alias("commas"),
        H.values_joined(F.filter("nodes", lambda n: n["tag"] == "table"), ", ").alias("none"),
    ).first()
    assert row.listed == ["A\u00a0 one", "B\ntwo", "C"]
    assert row.spaced == "A one B two C"
    assert row.commas == "A one, , B two, C"
    assert row.none == ""


def test_pages_of_one_split_are_parsed_in_many_tasks(spark):
    from pyspark.sql import functions as F

    from parcelspark.operators.shred import shred_pages

    pages = spark.range(200).select(F.col("id").alias("page_id"), F.lit("<p>made-up page</p>").alias("html")).coalesce(1)
    tasks = shred_pages(pages).groupBy(F.spark_partition_id()).count().collect()
    assert len(tasks) == 8 and sum(r["count"] for r in tasks) == 200
