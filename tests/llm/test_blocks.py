"""Main text of layouts that no page of the table has; all pages are made up."""

import time

import pytest

from payscope.llm import blocks

TEXTS = ["The old mill by the river was sold last week, and its new owner plans to open it again in spring.", "Neighbours who have walked past it for years were glad to hear that the wheel will turn once more."]
ARTICLE = "".join(f"<p>{text}</p>" for text in TEXTS)
MENU, FOOT = '<nav><a href="/">Home</a> <a href="/news">News</a></nav>', "<footer><p>Imprint Contact Privacy</p></footer>"
COMMENT = "<p>Great read, thanks for sharing this!</p>"
LAYOUTS = {
    "bare body": f"<body>{MENU}{ARTICLE}{FOOT}</body>",
    "theme names": f'<body>{MENU}<div class="td-post-content">{ARTICLE}</div><div id="disqus_thread">{COMMENT}</div>{FOOT}</body>',
    "double underscores": f'<body>{MENU}<div class="c-article__text">{ARTICLE}</div><div class="related-posts"><a href="/a">Five more old mills</a></div>{FOOT}</body>',
    "roles": f'<body>{MENU}<div role="main">{ARTICLE}</div><section id="replies">{COMMENT}</section>{FOOT}</body>',
    "meaningless names": f'<body><div class="x1"><a href="/">Home</a> <a href="/news">News</a></div><div class="x2">{ARTICLE}</div><div class="x3">Imprint Contact Privacy</div></body>',
    "consent bar": f'<body><div class="gdpr-bar">We use cookies. <button>Accept</button></div><main>{ARTICLE}</main>{FOOT}</body>',
}


@pytest.fixture(scope="module")
def labeller(spark, data_root):
    return blocks.learnt_labeller(spark.read.parquet(f"{data_root}/sf0.01/pages.parquet"))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_article_of_other_layouts(labeller, layout):
    assert blocks.main_texts([LAYOUTS[layout]], labeller, blocks.Inputs()) == [" ".join(TEXTS)]


def test_broken_tags_take_linear_time():
    start = time.perf_counter()
    for part in ("<a ", '<a "', "<a b='>' ", "<!", "<!--", "<p", "</"):
        blocks.page_blocks(f"<p>text</p>{part * (1_000_000 // len(part))}")
    assert time.perf_counter() - start < 7
    assert blocks.page_blocks('<p>a</p><p title="b>c') == [(("p",), "a")]
