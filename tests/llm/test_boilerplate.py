"""Tests for main text extraction from web pages. All sites and pages are synthetic."""

import random
from pathlib import Path

import numpy as np
import pytest

from ledgerflow.llm.boilerplate import (
    extract_main_text,
    extract_host_texts,
    find_cross_page_repeats,
)
from ledgerflow.llm.joins import BROADCAST_ROWS_SETTING
from tests.llm.corpus import prose, table, with_conflicting_columns
from tests.support import assert_same_rows, collect_rows

PAGE_SCHEMA = "page_id long, url string, html string"
SLOGAN = "The Daily Sample brings you all the news that fits, every day of the week"
SHARE_PROMPT = "If you liked this story then please tell all of your friends about it"


def make_unstructured_page(*paragraphs):
    """Build a page whose boilerplate can only be detected by repetition across pages."""
    body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    return f'<body><div class="a">{SLOGAN}</div>{body}<div class="c">{SHARE_PROMPT}</div></body>'


def make_paragraph(rng):
    return " ".join(prose(rng, 40).split())


@pytest.mark.parametrize("length", [1, 3, 8])
def test_cross_page_repeats_match_brute_force(length):
    rng = random.Random(length)
    pages = [
        rng.choices(range(40 // length**2 + 2), k=size) for size in (60, 2, 0, 45, 30)
    ]
    windows = [
        {tuple(page[pos : pos + length]) for pos in range(len(page) - length + 1)}
        for page in pages
    ]
    expected = []
    for page_index, page in enumerate(pages):
        other_windows = set().union(*windows[:page_index], *windows[page_index + 1 :])
        starts = [
            pos
            for pos in range(len(page))
            if tuple(page[pos : pos + length]) in other_windows
        ]
        expected += [
            any(0 <= pos - start < length for start in starts)
            for pos in range(len(page))
        ]
    page_indices = np.repeat(np.arange(len(pages)), list(map(len, pages)))
    assert (
        find_cross_page_repeats(np.array(sum(pages, [])), page_indices, length).tolist()
        == expected
    )
    assert 0 < sum(expected) < len(expected)


def test_repeat_detection_removes_template_and_keeps_duplicates_and_quotes(
    spark, no_broadcast
):
    rng = random.Random(13)
    articles = [[make_paragraph(rng), make_paragraph(rng)] for _ in range(120)]
    articles += [
        articles[0],
        [*articles[1], "Updated."],
        [make_paragraph(rng), articles[2][0]],
    ]
    rows = [
        (
            page_id,
            f"https://News.example:80/{page_id}",
            make_unstructured_page(*article),
        )
        for page_id, article in enumerate(articles)
    ]
    texts = [" ".join(article) for article in articles]
    single_page_text = f"{SLOGAN} Alone. {SHARE_PROMPT}"
    edge_cases = [
        ((None, None, None), ""),
        ((500, "no url", ""), ""),
        ((501, "//lone.test", make_unstructured_page("Alone.")), single_page_text),
    ]
    cases = [*zip(rows, texts), *edge_cases, *[(rows[5], texts[5])] * 200]
    pages_df = with_conflicting_columns(
        table(spark, PAGE_SCHEMA, [row for row, _ in cases[:-200]])
    )
    expected = [(*row[:2], text, len(text)) for row, text in cases]
    assert_same_rows(extract_main_text(pages_df, shard_bytes=20_000), expected[:-200])
    assert_same_rows(
        extract_main_text(
            table(spark, PAGE_SCHEMA, [row for row, _ in cases]), shard_bytes=40_000
        ),
        expected,
    )


@pytest.mark.parametrize("shard_bytes", [300, 4_000, 2 << 20])
def test_removes_rare_templates_regardless_of_shard_size(
    spark, no_broadcast, shard_bytes
):
    rng = random.Random(17)
    texts = [make_paragraph(rng) for _ in range(60)]
    pages = [
        f"<article><p>{text}</p><div>{SHARE_PROMPT}</div></article>"
        for text in texts[:4]
    ]
    pages += [f"<div class=a>{SLOGAN}</div><p>{text}</p>" for text in texts[4:6]]
    pages += [f"<h1>Title</h1><div class=x><p>{text}</div>" for text in texts[6:]]
    cases = [
        *zip(pages, texts[:6]),
        *((page, f"Title {text}") for page, text in zip(pages[6:], texts[6:])),
    ]
    # The short block can only be identified as the article from the host's other pages.
    cases += [
        (
            f"<h1>Title</h1><div class=x><p>Brief</div><div class=z><p>{make_paragraph(rng)}</div>",
            "Title Brief",
        )
    ]
    # Duplicates of a page under different URLs count as a single occurrence.
    duplicate_text = make_paragraph(rng)
    cases += [
        (
            f"<p>{duplicate_text}</p><div class=b>{SHARE_PROMPT}</div>",
            f"{duplicate_text} {SHARE_PROMPT}",
        )
    ] * 9 + [(None, ""), ("<p>", "")]
    rows = [
        (page_id, f"https://news.example/{page_id}", page)
        for page_id, (page, _) in enumerate(cases)
    ]
    expected = [(*row[:2], text, len(text)) for row, (_, text) in zip(rows, cases)]
    assert_same_rows(
        extract_main_text(table(spark, PAGE_SCHEMA, rows), shard_bytes=shard_bytes),
        expected,
    )


def test_sharded_host_shuffle_size_is_below_input_size(spark):
    rng = random.Random(18)
    articles = [[make_paragraph(rng) for _ in range(10)] for _ in range(600)]
    rows = [
        (page_id, f"https://news.example/{page_id}", make_unstructured_page(*article))
        for page_id, article in enumerate(articles)
    ]
    expected = [
        (*row[:2], text, len(text)) for row, text in zip(rows, map(" ".join, articles))
    ]
    local_dirs = list(
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files():
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    result_df = extract_main_text(table(spark, PAGE_SCHEMA, rows), shard_bytes=200_000)
    assert sorted(map(tuple, result_df.collect())) == expected
    assert (
        0
        < sum(file.stat().st_size for file in list_shuffle_files() - existing_files)
        < 0.7 * sum(len(row[2]) for row in rows)
    )


@pytest.mark.parametrize("repeat_tokens", [1, 4, 8])
def test_sharded_matches_unsharded_for_partially_repeated_blocks(spark, repeat_tokens):
    rng = random.Random(repeat_tokens)

    def make_words(count):
        return [f"w{rng.getrandbits(40)}é" for _ in range(count)]

    notices = [make_words(30) for _ in range(60)]
    pages = []
    for notice in notices * 2:
        notice_variant = " ".join(
            [*notice[rng.randrange(6) :], *make_words(rng.randrange(12))]
        )
        title, tail, *body = make_words(52)
        pages.append(
            f"<h1>{title}</h1><div class=a>{notice_variant}</div><div><p>{' '.join(body)}</div>{tail}"
        )
    texts = extract_host_texts(pages, repeat_tokens)
    assert 20 < sum(len(text.split()) == 51 for text in texts) < 100
    rows = [
        (page_id, f"https://news.example/{page_id}", page)
        for page_id, page in enumerate(pages)
    ]
    expected = [(*row[:2], text, len(text)) for row, text in zip(rows, texts)]
    sharded_df = extract_main_text(
        table(spark, PAGE_SCHEMA, rows), repeat_tokens=repeat_tokens, shard_bytes=3_000
    )
    assert_same_rows(sharded_df, expected)


@pytest.mark.parametrize("broadcast_rows", ["0", "200000"])
def test_preserves_all_rows_regardless_of_duplicate_count(
    spark, no_broadcast, broadcast_rows
):
    rng = random.Random(19)
    cases = []
    for num_copies in (1, 2, 16, 17, 40):
        first, second = make_paragraph(rng), make_paragraph(rng)
        cases += [
            (
                (page_id, f"//news.example/{page_id}", make_unstructured_page(first)),
                first,
            )
            for page_id in range(num_copies)
        ]
        cases += [((None, None, make_unstructured_page(second)), second)] * num_copies
    cases += [((8, "//news.example", None), "")] * 20
    spark.conf.set(BROADCAST_ROWS_SETTING, broadcast_rows)
    try:
        result_df = extract_main_text(
            table(spark, PAGE_SCHEMA, [row for row, _ in cases]), shard_bytes=5_000
        )
    finally:
        spark.conf.unset(BROADCAST_ROWS_SETTING)
    assert_same_rows(result_df, [(*row[:2], text, len(text)) for row, text in cases])


def test_removes_repeated_in_article_notice_and_keeps_near_duplicates():
    rng = random.Random(14)
    texts = [make_paragraph(rng) for _ in range(5)]
    assert (
        extract_host_texts(
            [
                f"<article><p>{text}</p><div>{SHARE_PROMPT}</div></article>"
                for text in texts
            ],
            8,
        )
        == texts
    )
    near_duplicates = [f"{texts[0]} {suffix}" for suffix in "abcde"]
    assert extract_host_texts(
        [f"<h1>{SLOGAN}</h1><p>{text}" for text in near_duplicates], 8
    ) == [f"{SLOGAN} {text}" for text in near_duplicates]


def test_removes_unique_text_around_untagged_article():
    rng = random.Random(16)
    advert, first, second, *comments = (make_paragraph(rng) for _ in range(8))
    article = f"<h1>Title</h1><div class=x><p>{first}<p><a href=y>A link</a><p>{second}<ul><li>Last</ul></div>"
    comments_html = "".join(f"<div class=z><p>{comment}</div>" for comment in comments)
    page = f"<nav>{'<p>Menu' * 9}</nav><div>{advert}</div>{article}{comments_html}"
    assert extract_host_texts([page], 8) == [f"Title {first} A link {second} Last"]


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<p>a &amp;amp; <b>b</b>c&nbsp;&#x64;<br>e\n\t f</p><ul><li>g<li>h</ul>",
            "a &amp; bc d e f g h",
        ),
        (
            '<title>t</title><style>p{}</style><script>s = "</p><p>";</script><!-- <p>c --><p id="a > b">1 < 2',
            "1 < 2",
        ),
        (
            "<header>h</header><nav>n</nav><p>x</p><aside>a</aside><form>f</form><footer>f",
            "x",
        ),
        (
            '<div class="top-ad">a</div><div id=cookieNotice>c</div><p hidden>h<p class="read loaded">x',
            "x",
        ),
        (
            "<article><header><h1>T</h1></header><p><b>x<p><a href=y>y</a><div class=comments><article>c</div>",
            "T x y",
        ),
        ('<form><div class="sidebar-layout"><main>x</main>s</div></form>', "x"),
        (
            "<div><a href=/>Home</a> <a href=/>About</a></div><div>See <a href=/>this</a> page.</div>",
            "See this page.",
        ),
        ("<div>outside</div><article>the story</article>", "the story"),
        (
            "<article>teaser</article><div>a story that is much longer</div>",
            "teaser a story that is much longer",
        ),
        ("plain &lt;p&gt; text</div></p><script>never closed", "plain <p> text"),
    ],
)
def test_extracts_single_page_text_from_markup(html, text):
    assert extract_host_texts([html], 8) == [text]


@pytest.mark.parametrize(
    "piece", ["<div>", "<b>", '<a x="', "<!--", "<", "</p>", "&#", "<p a=b "]
)
def test_parses_long_malformed_pages(piece):
    assert extract_host_texts(["start " + piece * 50_000], 8)[0].startswith("start")


def test_decodes_character_references_of_any_length():
    assert extract_host_texts([f"&#{'0' * 5000}65; &#{'9' * 5000};"], 8) == ["A \ufffd"]


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(extract_main_text(table(spark, PAGE_SCHEMA, []))) == []
