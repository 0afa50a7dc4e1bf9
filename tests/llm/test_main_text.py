"""Tests for HTML main text extraction, with a brute-force check of its suffix array. All pages are synthetic."""

from collections import defaultdict
from random import Random

import numpy as np
import pytest

from loanbook.llm.main_text import extract_main_text
from loanbook.llm.suffix_array import sharing_pages
from tests.llm.support import add_conflicting_columns, generate_text
from tests.support.costs import costs
from tests.support.rows import collect_by_key, create_df

PAGE_SCHEMA = "page_id long, url string, html string"


def collect_main_texts(spark, pages, one_host: bool = True, **options) -> list[str]:
    rows = [
        (i, f"https://{0 if one_host else i}.example/{i}", html)
        for i, html in enumerate(pages)
    ]
    texts_by_id = collect_by_key(
        extract_main_text(create_df(spark, PAGE_SCHEMA, rows), **options), "text"
    )
    return [texts_by_id[page_id] for page_id in range(len(rows))]


@pytest.mark.parametrize("run", [1, 2, 5, 6, 8])
def test_suffix_array_matches_brute_force_ngram_search(run):
    rng = np.random.default_rng(run)
    tokens = rng.integers(3, size=1500)
    page_ids = np.sort(rng.integers(12, size=1500))
    starts = [
        start
        for start in range(len(tokens) - run + 1)
        if page_ids[start] == page_ids[start + run - 1]
    ]
    pages_by_ngram = defaultdict(set)
    expected = np.zeros(len(tokens), int)
    for start in starts:
        pages_by_ngram[tuple(tokens[start : start + run])].add(page_ids[start])
    for start in starts:
        page_counts = expected[start : start + run]
        np.maximum(
            page_counts,
            len(pages_by_ngram[tuple(tokens[start : start + run])]),
            out=page_counts,
        )
    assert np.array_equal(
        sharing_pages(tokens, page_ids, run).clip(1), expected.clip(1)
    )


@pytest.mark.parametrize("shard_bytes", [1 << 20, 40_000])
def test_removes_repeated_boilerplate_without_markup_hints(spark, shard_bytes):
    rng = Random(1)
    menu = "".join(f"<li>{word}</li>" for word in generate_text(rng, 5).split())
    disclaimer = generate_text(rng, 25)
    quotation = generate_text(rng, 55)
    adverts = [generate_text(rng, 12) for _ in range(3)]
    articles = [
        [generate_text(rng, 4), generate_text(rng, 40), *[quotation] * (i % 4 == 0)]
        for i in range(120)
    ]

    def render_page(page_id: int, article: list[str]) -> str:
        body = "".join(f"<p>{paragraph}" for paragraph in [*article, disclaimer])
        return f'<div class="q"><ul>{menu}</ul></div><div class="r">{adverts[page_id % 3]}</div><div>{body}</div>'

    pages = [render_page(page_id, article) for page_id, article in enumerate(articles)]
    assert collect_main_texts(spark, pages, shard_bytes=shard_bytes) == [
        "\n".join(article) for article in articles
    ]


@pytest.mark.parametrize("shard_bytes", [1 << 20, 3_000])
def test_removes_advert_shared_by_two_pages_regardless_of_shard_size(
    spark, shard_bytes
):
    rng = Random(5)
    adverts = [generate_text(rng, 12) for _ in range(30)]
    articles = [generate_text(rng, 60) for _ in range(60)]
    pages = [
        f'<main><p>{text}</p><div class="r">{adverts[i % 30]}</div></main>'
        for i, text in enumerate(articles)
    ]
    assert collect_main_texts(spark, pages, shard_bytes=shard_bytes) == articles


def test_sharding_counts_duplicates_once_and_isolates_hosts(spark):
    rng = Random(6)
    notice = generate_text(rng, 15)
    story = generate_text(rng, 80)
    shared_texts = [generate_text(rng, 12) for _ in range(25)]

    def render_div(css_class: str) -> str:
        return f"<div class={css_class}>{rng.choice([generate_text(rng, 12), rng.choice(shared_texts)])}</div>"

    pages_by_host = {
        "mixed": [
            f"<main>{render_div('q')}{render_div('r')}{render_div('s')}{notice * (i % 5 < 3)}</main>"
            for i in range(40)
        ],
        "articles": [
            f"<article><p>{notice}<p>{generate_text(rng, 40)}</article>{render_div('q')}"
            for _ in range(12)
        ],
        "copies": [
            f"<main id={i}><p>{shared_texts[i % 3] * 3}</p><div class=r>{shared_texts[3 + i % 3]}</div>"
            for i in range(30)
        ],
        "near": [f"<p>{story}<p>{i}" for i in range(12)],
        "tied": [
            f"<main><div class=q>{shared_texts[i % 4]}</div><div class=r>{shared_texts[4 + i % 3]}</div>"
            for i in range(12)
        ],
        "blank": [None, ""] * 20 + ["short"],
        "small": [f"<p>{notice}"],
    }
    rows = [
        (i, f"https://{host}.example/{i}", html)
        for host, pages in pages_by_host.items()
        for i, html in enumerate(pages)
    ]
    pages_df = create_df(spark, PAGE_SCHEMA, rows).coalesce(3)
    unsharded, sharded = (
        sorted(extract_main_text(pages_df, shard_bytes=size).collect())
        for size in (1 << 20, 2_000)
    )
    assert sharded == unsharded and len(unsharded) == len(rows)


def test_sharding_does_not_shuffle_text_or_per_word_hashes(spark):
    rng = Random(7)
    articles = [generate_text(rng, 5_000) for _ in range(30)]
    rows = [
        (i, f"https://a.example/{i}", f"<article><p>{text}</article>")
        for i, text in enumerate(articles)
    ]
    pages_df = create_df(spark, PAGE_SCHEMA, rows).localCheckpoint()
    with costs(spark) as metrics:
        assert collect_by_key(
            extract_main_text(pages_df, shard_bytes=200_000), "text"
        ) == dict(enumerate(articles))
    assert metrics["bytes_shuffled"] < 4 * 30 * 5_000


def test_removes_notice_repeated_in_every_article(spark):
    rng = Random(2)
    notice = generate_text(rng, 15)
    articles = [generate_text(rng, 50) for _ in range(8)]
    assert (
        collect_main_texts(
            spark,
            [f"<article><p>{notice}</p><p>{text}</p></article>" for text in articles],
        )
        == articles
    )


def test_preserves_article_when_host_has_only_exact_and_near_duplicates(spark):
    article = generate_text(Random(3), 80)
    suffixes = [*range(8), 0, 0]
    assert collect_main_texts(spark, [f"<p>{article}<p>{n}" for n in suffixes]) == [
        f"{article}\n{n}" for n in suffixes
    ]


def test_uses_markup_hints_for_single_page_hosts(spark):
    boilerplate = """<head><title>t</title><style>p{}</style><script>x="</p><article>"</script></head><header>h</header>
        <nav>n</nav><aside>s</aside><div class="ad-top">a</div><div id=cookie-notice>c</div>
        <form>f</form><!-- <p>x -->"""
    comments = '<section class="comments"><article><p>first!</p></article></section><footer>f</footer>'
    cases = {
        f"{boilerplate}<article><header><h1>T</h1></header><p>one</p></article>{comments}": "T\none",
        f"{boilerplate}<div><h1>T</h1><p>one</div>{comments}<div><a href=/>home</a></div>": "T\none",
        "<P>a\n\t b&nbsp;&amp;amp; <B>c</B>d&#x1F600;&#233;<br>e": "a b &amp; cd😀é e",
        "<p>a<p> </p><p title='x>y'>&lt;p&gt;": "a\n<p>",
        "<h1>T</h1><div class=x><p>the long story<div>a caption</div></div><div class=y><p>me too": (
            "T\nthe long story\na caption"
        ),
        "<div class=sidebar-layout><article><p>story</article><div>aside</div></div>": "story",
        "<form><main><p>kept <span hidden>not</span>whole</main></form>": "kept whole",
        '<body class="sidebar"><div class="has-sidebar"><p>1 < 2</i></div><p>cut <a href="': "1 < 2\ncut",
        "<ul><li>a<li>b</ul><table><tr><td>c<td>d</table>": "a\nb\nc\nd",
    }
    assert collect_main_texts(spark, cases, one_host=False) == list(cases.values())


def test_parses_long_and_adversarial_pages_without_truncation(spark):
    long_text = generate_text(Random(4), 300_000)
    pages = [
        f"<p>{long_text}<p>end",
        "<div><b>" * 30_000 + "end",
        "<b><p>" * 30_000 + "end",
        f"<p>&#{'9' * 5000};<p>end",
    ]
    assert collect_main_texts(spark, pages, one_host=False) == [
        f"{long_text}\nend",
        "end",
        "end",
        "�\nend",
    ]


def test_handles_edge_case_rows(spark):
    rows = [
        (None, None, None),
        (1, "", ""),
        (1, "no url", "plain"),
        *[(2, "http://a.example", "<p>same</p>")] * 200,
    ]
    pages_df = add_conflicting_columns(create_df(spark, PAGE_SCHEMA, rows))
    actual = (
        extract_main_text(pages_df, shard_bytes=500)
        .groupBy("page_id", "url", "text")
        .count()
        .collect()
    )
    assert set(actual) == {
        (None, None, "", 1),
        (1, "", "", 1),
        (*rows[2], 1),
        (*rows[3][:2], "same", 200),
    }
    assert extract_main_text(pages_df.limit(0)).isEmpty()
