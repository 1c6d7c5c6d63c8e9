"""Tests for parsing postal directory pages. All pages, including malformed HTML and mojibake, are synthetic."""

from html import escape

import pytest
from hypothesis import given
from hypothesis import strategies as st

from areascope.plans.areas import directory
from areascope.sinks.versioned import Output
from areascope.sources.html_tables import table_grid
from tests.support import day, append_input_tables, rows

LAYOUT_TABLES_HTML = "<table><tr><td>menu<table><tr><td>search</table></table>"


def page(*places: tuple[str, str, str]) -> str:
    rows_html = "".join(
        f"<tr><td>{city}<td>{code}<tr><td colspan=2>{point}"
        for city, code, point in places
    )
    return f"{LAYOUT_TABLES_HTML}<table><tr><th>Place<th>Code{rows_html}</table>"


@pytest.mark.parametrize(
    ("html", "grid"),
    [
        ("<TABLE><TR><TH>a<TH>b<TR><TD>1</TABLE>", [["a", "b"], ["1", None]]),
        ("<table><tr><th>a<tr><td>1<td>surplus", [["a"], ["1"]]),
        ("<table><td>a</td> stray </tr><tr></tr><td>b", [["a"], [None], ["b"]]),
        (
            "<table><thead><tr><th>a</thead><tbody><td>1</tbody></table><tr><td>after",
            [["a"], ["1"]],
        ),
        (
            "<table><tr><td>a<td rowspan='2'>b<td>c<tr><td>1<td>3",
            [["a", "b", "c"], ["1", "b", "3"]],
        ),
        ("<table><tr><td>a<td ROWSPAN=9>b<tr>", [["a", "b"], [None, "b"]]),
        (
            '<table><tr><td colspan=x title="colspan=3 > 2">a<td colspan=0>b<td colspan=" 2">c',
            [list("abcc")],
        ),
        (
            "<table><tr><td>a <table><tr><td>b</td></tr></table> c<td>d",
            [["a b c", "d"]],
        ),
        (
            "<table><tr><td>&nbsp;x<!-- <td> -->y\n &lt;td&gt; &#xE4; 1 < 2<td> ",
            [["xy <td> ä 1 < 2", None]],
        ),
        (
            "<!-- <table> --><script>'<table><tr><td>x'</SCRIPT><table><tr><td>Ã\x85",
            [["Ã\x85"]],
        ),
        ("<table></table>", None),
        ("<p>No table here", None),
        (None, None),
    ],
)
def test_parses_html_table_into_grid(html, grid):
    assert table_grid(html, 0) == grid


@given(
    st.integers(1, 4).flatmap(
        lambda n: st.lists(st.tuples(*[st.text("ab<>&;\"'é/=!-")] * n), min_size=1)
    )
)
def test_escaped_table_round_trips(grid):
    html = "".join(
        "<tr>" + "".join(f'<td title="{escape(cell)}">{escape(cell)}' for cell in row)
        for row in grid
    )
    assert table_grid(f"{LAYOUT_TABLES_HTML}<table>{html}", 2) == [
        [cell or None for cell in row] for row in grid
    ]


def test_scans_html_table_and_merges_row_pairs(spark, tmp_path):
    html = "<table><tr><th><th>Place<tr><td><td>Town<tr><td><td>1.5/2.5<tr><td>x<td>x</table>"
    data_dir = append_input_tables(
        tmp_path, postal_pages=[(1, "u", day(0), html)] * 2 + [(2, "u", day(0), None)]
    )
    assert len(rows(directory.html_table_scan(spark, data_dir, position=0))) == 6
    assert rows(directory.fold_row_pairs(spark, data_dir, position=0)) == [
        (1, 0, 0, "Unnamed: 0", ""),
        (1, 0, 1, "Place", "Town 1.5/2.5"),
        (1, 1, 0, "Unnamed: 0", "x"),
        (1, 1, 1, "Place", "x"),
    ]


def test_keeps_latest_valid_record_and_reports_rejection_reasons(spark, tmp_path):
    latest_page = page(
        ("New/Town  am See", "007", "-1.5/180"),
        ("Second Listing", "7", "3/3"),
        ("Off", "8", "91/0"),
        ("Exponent", "9", "1e1/0"),
        ("", "10", "1/1"),
        ("Letters", "1x", "1/1"),
    )
    pages = [
        (1, "a", day(5), latest_page),
        (2, "b", day(1), page(("Old", "7", "9/9"), ("MÃ¼hl", "8", "2/2"))),
        (3, "c", day(1), "<p>Error"),
        (4, "d", day(1), page()),
        (5, "e", day(1), page(("Town", "11", "1/1")).replace("Code", "Zip")),
    ]
    data_dir = append_input_tables(
        tmp_path / "in",
        postal_pages=pages,
        name_rules=[(1, "place", None, "Ã¼", "ü", None, None)],
    )
    result = directory.postal_coordinates(spark, data_dir, tmp_path / "out")
    assert rows(result) == [(7, "New Town am See", -1.5, 180.0), (8, "Mühl", 2.0, 2.0)]
    assert rows(
        Output(spark, tmp_path / "out").read("rejected_places"),
        "page_id",
        "record_no",
        "reason",
    ) == [
        (1, 2, "bad_coordinates"),
        (1, 3, "bad_coordinates"),
        (1, 4, "no_city"),
        (1, 5, "bad_code"),
        (3, None, "no_table"),
        (4, None, "no_records"),
        (5, 0, "missing_column"),
    ]
    directory.postal_coordinates(spark, data_dir, tmp_path / "out", city="Mühl")
    assert rows(
        Output(spark, tmp_path / "out").read("postal_coordinates"), "postal_code"
    ) == [(8,)]


def test_colspan_is_truncated_to_header_width_and_oversized_header_raises():
    html = "<table><tr><th colspan=1200>a<th>b<tr><td>c<td colspan=999999999>d<td>e</table>"
    assert table_grid(html, 0) == [["a"] * 1200 + ["b"], ["c"] + ["d"] * 1200]
    with pytest.raises(ValueError, match="too large"):
        table_grid("<table><tr><th colspan=999999999>a</table>", 0)
