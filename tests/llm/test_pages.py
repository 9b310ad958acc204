"""Rendering of pages that are deep, wide or partly closed, and of a whole table of pages."""

from __future__ import annotations

import time

from tradeledger.llm.html import rendered, visible_text


def test_deep_pages_take_linear_time():
    start = time.process_time()
    assert visible_text("<div>x" * 16_000).count("x") == 16_000
    assert visible_text("<b><i>" * 16_000 + "end") == "end"
    assert time.process_time() - start < 5


def test_cells_over_several_columns():
    page = "<table><tr><td>a<td>bb<td>c<tr><td colspan=2>long<td>d<tr><td colspan=x>e<td colspan=9999>f</table>"
    assert visible_text(page).split("\n") == ["a  bb  c", "long   d", "e  f"]


def test_closed_parts_are_not_shown():
    page = "<details>no<summary>Title</summary>no<p>no</details><details open><p>yes</details><dialog>no</dialog>end"
    assert visible_text(page).split() == ["Title", "yes", "end"]
    assert visible_text("<dialog open>shown</dialog>") == "shown"


def test_a_table_of_pages(spark):
    rows = [(1, "<p>one", "old"), (1, "<p>one", "old"), (2, None, "old"), (3, "", "old"), (4, "<script>x</script>", None)]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    found = rendered(pages)
    assert found.columns == ["page_id", "html", "text"]
    assert [row["text"] for row in found.orderBy("page_id").collect()] == ["one", "one", None, "", ""]
    assert rendered(pages.where("false")).count() == 0
