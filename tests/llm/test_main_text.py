"""Main text extraction: block cutting, slopes, quality on pages not trained on. All pages are made up for the tests."""

from __future__ import annotations

import re
import time
from html import unescape

import numpy as np
import pytest

from starmart.llm import main_text, page_blocks
from starmart.llm.page_samples import MAIN, Writer


def texts(html: str) -> list[str]:
    return [block.text for block in page_blocks.cut_blocks(html, page_blocks.Paths())]


@pytest.mark.parametrize("html, blocks", [
    ("", []),
    ("just text", ["just text"]),
    ("<p>a<b>b</b> c\n\t d<p>e<br>f", ["ab c d", "e f"]),
    ("<p>x &amp;&lt;p&gt; &eacute; &#8364; &amp", ["x &<p> é € &"]),
    ('<script>var t="</p>";</script><p title="a > b">in</p><!-- <p>no</p> --><style>p{}</style>out', ["in", "out"]),
    ("<title>no</title><div>a<div>b</div>c</div></p></ul>d", ["a", "b", "c", "d"]),
    ("<ul><li>one<li>two</ul>1 < 2 & 3 > 2", ["one", "two", "1 < 2 & 3 > 2"]),
    ("<SCRIPT>no</script ><P>yes<!-- never closed <p>no", ["yes"]),
    ("<td>a<td>b<tr>c", ["a", "b", "c"]),
])
def test_blocks(html, blocks):
    assert texts(html) == blocks


def test_paths_and_links():
    paths = page_blocks.Paths()
    blocks = page_blocks.cut_blocks('<nav class="top-menu"><a href=x>Home</a> now</nav><p>b</p>', paths)
    assert [(b.text, b.linked) for b in blocks] == [("Home now", 4), ("b", 0)]
    assert blocks[0].path != blocks[1].path
    assert paths.vectors[blocks[0].path].sum() == 2 * 3


def test_long_odd_pages_take_linear_time():
    began = time.time()
    for piece in ("<div>", "<b>", "<a href='", "<p x=\"", "<!--", "<li><ul>", "</div>", "<", "&amp;", "<script>", "= "):
        texts(piece * 100_000)
    assert time.time() - began < 60


def test_slopes_equal_differences():
    """Slopes found by going back through the steps equal changes of the loss."""
    chance = np.random.default_rng(0)
    model = main_text.new_model(chance)
    rows = chance.standard_normal((4, 3, main_text.INPUTS)).astype(np.float32)
    lengths, label = np.array([4, 2, 1]), chance.integers(0, 2, (4, 3)).astype(np.float32)

    def loss() -> float:
        dense = np.tanh(rows @ model["dense"] + model["dense_bias"])
        order, page = main_text.both_ways(rows, lengths), np.arange(3)
        out = main_text.read_pages(model, dense[order, page])
        chances = main_text.sigmoid((np.concatenate([out[0], out[1][order[1], page], dense], 2) @ model["out"] + model["out_bias"])[..., 0])
        inside = np.arange(4)[:, None] < lengths
        return float(-(np.log(np.where(label == 1, chances, 1 - chances)) * inside).sum() / inside.sum())

    found = main_text.slopes(model, rows, lengths, label)
    for name, slope in found.items():
        place = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        kept = model[name][place]
        model[name][place] = kept + 0.01
        more = loss()
        model[name][place] = kept - 0.01
        assert (more - loss()) / 0.02 == pytest.approx(slope[place], rel=0.05), name
        model[name][place] = kept


@pytest.fixture(scope="module")
def model():
    return main_text.train()


def test_quality_on_other_pages(model):
    paths, buckets = page_blocks.Paths(), main_text.Buckets()
    right = total = 0
    for seed in range(10_000, 10_200):
        blocks = page_blocks.cut_blocks(Writer(seed).page(), paths)
        truth = np.array([MAIN in block.text for block in blocks])
        blocks = [block._replace(text=block.text.replace(MAIN, "")) for block in blocks]
        right += (main_text.label_pages(model, [blocks], paths, buckets)[0] == truth).sum()
        total += len(blocks)
    assert right / total > 0.99


def test_articles_of_the_page_table(spark, sf001, model):
    """Pages whose main text stands in an article element, which the labeller isn't told."""
    pages = spark.read.parquet(f"{sf001}/pages.parquet")
    found = {r.page_id: r.text for r in main_text.extract_main_text(pages, model).collect()}
    right = 0
    for page in pages.collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        blocks = [" ".join(unescape(re.sub("<[^>]+>", " ", part)).split()) for part in re.split("</?(?:p|h1)>", article)]
        right += found[page.page_id] == "\n\n".join(filter(None, blocks))
    assert right >= 0.99 * len(found)


def test_pages(spark, model):
    article = "<article><h1>A title</h1>" + "<p>This says &amp; tells something, at some length.</p>" * 3 + "</article>"
    page = f"<body><nav><ul><li><a href=/>Home</a></li></ul></nav><div class=ad>Buy this now.</div>{article}<footer>&copy; us</footer></body>"
    rows = [(1, page, "u", "old", 5), (1, page, "u", "old", 5), (None, "", None, None, None), (3, None, "v", None, None), (4, "<nav><a>x</a></nav>", "w", None, 1)]
    pages = spark.createDataFrame(rows, "page_id long, html string, url string, text string, path int")
    got = sorted((r.page_id or 0, r.url, r.path, r.text) for r in main_text.extract_main_text(pages, model).collect())
    whole = "\n\n".join(["A title", *["This says & tells something, at some length."] * 3])
    assert got == [(0, None, None, ""), (1, "u", 5, whole), (1, "u", 5, whole), (3, "v", None, ""), (4, "w", 1, "")]
    assert main_text.extract_main_text(pages.limit(0), model).count() == 0
