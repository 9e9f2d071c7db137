"""Tests for HTML parsing, the tree model and main-text extraction. All pages are synthetic."""

import random
from itertools import product

import numpy as np
import pytest

from lanewise.llm.dom import parse
from lanewise.llm.html_extraction import fit_content_model, with_main_text
from lanewise.llm.tree_model import Forest, compute_marginals
from tests.llm.corpora import get_physical_plan, random_text, with_clashing_columns
from tests.support import assert_same_rows, to_tuples


def blocks_with_paths(html):
    nodes = parse(html)

    def get_tag_path(node):
        return [*get_tag_path(nodes[node.parent]), node.tag] if node.depth else []

    return [
        ("/".join(get_tag_path(node)[:-1]), node.text) for node in nodes if node.text
    ]


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        ("<p> a\n <b>b</b>c&nbsp;&amp;&#233;&lt;i&gt; </p>", [("p", "a bc &é<i>")]),
        (
            "<P><b>one<br>two<p>three</DIV>four",
            [("p", "one"), ("p", "two"), ("p", "three"), ("p", "four")],
        ),
        (
            "<ul><li>a<li><p>b<li>c</ul>d",
            [("ul/li", "a"), ("ul/li/p", "b"), ("ul/li", "c"), ("", "d")],
        ),
        (
            "<table><tr><td>a<td>b<tr><td>c</table>",
            [("table/tr/td", letter) for letter in "abc"],
        ),
        (
            '<title>t</title><script>x="</p><p>"</script><style>p{}</style><!-- <p>c -->a<svg/>b',
            [("", "ab")],
        ),
        ('<div title="a > b">1 < 2</div><script>never closed', [("div", "1 < 2")]),
        ("<div><span>cut off</span><a href=", [("div", "cut off")]),
    ],
)
def test_parses_text_blocks_with_expected_dom_paths(html, expected):
    assert blocks_with_paths(html) == expected


def test_parses_numeric_character_references_of_any_length():
    zeros, nines = "0" * 5000, "9" * 5000
    html = f"&#{zeros}65;&#{zeros}128512;&#{zeros};&#{nines};&#{nines}z&#x{zeros}42;"
    assert blocks_with_paths(html) == [("", "A😀\ufffd\ufffd\ufffdzB")]


def test_message_passing_matches_brute_force_marginals():
    parents = np.array([-1, 0, 0, 1, 1, 4, -1, 6])
    depths = np.array([0, 1, 1, 2, 2, 3, 0, 1])
    weights = np.random.default_rng(0).normal(0, 2, 16)
    marginals = compute_marginals(
        Forest(parents, depths, np.arange(8)[:, None], np.arange(8, 16)[:, None]),
        weights,
    )

    node_labels = np.array(list(product((0, 1), repeat=8)))
    edge_labels = node_labels * node_labels[:, parents] * (depths > 0)
    potentials = np.exp(node_labels @ weights[:8] + edge_labels @ weights[8:])
    assert marginals.log_total == pytest.approx(np.log(potentials.sum()))
    assert marginals.on == pytest.approx(potentials @ node_labels / potentials.sum())
    assert marginals.on_with_parent == pytest.approx(
        potentials @ edge_labels / potentials.sum()
    )


def make_page(seed, with_teaser):
    """Build a labeled page with opaque class names; ``with_teaser`` labels the teaser as main text."""
    rng = random.Random(seed)
    title, teaser, comment, *lines = (
        random_text(rng.randint(1, 60), f"{seed} {n}")
        for n in range(rng.randint(4, 12))
    )
    html = (
        f'<nav><a href="/">Home</a></nav><div class="zq"><h1>{title}</h1><div class="kx"><p>{teaser}</p></div>'
        f"{''.join(f'<p>{line}' for line in lines)}</div><div id=comments><p>{comment}</div><footer>© site</footer>"
    )
    return seed, html, "\n".join([title, *[teaser] * with_teaser, *lines])


def make_pages_df(spark, rows):
    return spark.createDataFrame(rows, "page_id bigint, html string, main_text string")


@pytest.fixture(scope="module", params=[False, True])
def with_teaser(request):
    return request.param


@pytest.fixture(scope="module")
def model(spark, with_teaser):
    rows = [
        *(make_page(seed, with_teaser) for seed in range(60)),
        (None, "<p>a", "a"),
        (98, None, ""),
        (99, "<p>a", None),
    ]
    return fit_content_model(with_clashing_columns(make_pages_df(spark, rows)))


def test_model_learns_main_text_from_labels(spark, model, with_teaser):
    result = with_main_text(
        make_pages_df(
            spark, [make_page(seed, with_teaser) for seed in range(100, 160)]
        ),
        model,
    )
    assert all(
        row.text == row.main_text and row.n_chars == len(row.text)
        for row in result.collect()
    )
    assert get_physical_plan(result).count(
        "evaluate("
    ) == 1 and "Exchange" not in get_physical_plan(result)


def test_extraction_handles_edge_cases(spark, model):
    paragraphs = [random_text(20, seed) for seed in range(10_000)]
    rows = [(1, None, ""), (2, "", ""), (2, "", ""), (3, "<script>a</script>", "")]
    rows.append(
        (
            None,
            f"<div class=zq><h1>Long</h1><p>{'<p>'.join(paragraphs)}",
            "\n".join(["Long", *paragraphs]),
        )
    )
    pages_df = with_clashing_columns(make_pages_df(spark, rows)).withColumnsRenamed(
        {"key": "text", "row": "n_chars"}
    )
    result = with_main_text(pages_df, model).select("page_id", "text", "n_chars")
    assert_same_rows(result, [(page_id, text, len(text)) for page_id, _, text in rows])
    assert to_tuples(with_main_text(make_pages_df(spark, []), model)) == []


def test_parses_pathological_markup_without_recursion_or_backtracking(model):
    pages = [
        fragment * 20_000 + "end"
        for fragment in ("<div>", "</p>", "<!--", "<a b='", '<a ="', "< ")
    ]
    assert all(
        0 <= probability <= 1
        for blocks in model.block_marginals(pages)
        for _, probability in blocks
    )


def test_model_trained_on_empty_input_keeps_all_text(spark):
    model = fit_content_model(make_pages_df(spark, []))
    assert (
        with_main_text(make_pages_df(spark, [(1, "<nav>a</nav><p>b", None)]), model)
        .first()
        .text
        == "a\nb"
    )
