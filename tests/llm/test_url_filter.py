"""The URL model on made-up labelled addresses."""

from __future__ import annotations

import random

from starboard.llm.url_filter import filter_urls


def address(draw: random.Random, spam: bool) -> str:
    """An invented address; those of spam have digits, hyphens and many parameters."""
    word = "".join(draw.choices("aeilmnorst", k=8))
    if not spam:
        return f"https://www.{word}.org/news/{word}"
    number = draw.randrange(10**6, 10**7)
    return f"http://{word}-win-{number}.org/{number}?a={number}&b={number}&c={number}"


def test_model_learns_from_labels_and_blocks_uncovered_urls(spark):
    draw = random.Random(4)
    labels = [(address(draw, spam), spam) for spam in [True, False] * 150] + [(None, False), ("x", None)]
    labelled = spark.createDataFrame(labels, "url string, blocked boolean")
    # Unseen addresses; a rule goes before the model, and repeated rows are judged alike.
    truth = [spam for spam in [True, False] * 50]
    urls = [address(draw, spam) for spam in truth]
    pages = spark.createDataFrame(
        [*enumerate(urls), (0, urls[0]), (900, "http://a-win-1234567.org/fr/1234567?a=1&b=2&c=3"), (901, None)],
        "page_id long, url string",
    )
    rows = filter_urls(pages, labelled=labelled).collect()
    assert len(rows) == len(urls) + 3
    verdicts = {row.page_id: (row.rule, row.verdict) for row in rows}
    assert verdicts[900] == ("org/fr/", "allow")
    assert [verdicts[k] for k in range(len(urls))] == [(None, "block" if spam else "allow") for spam in truth]


def test_without_labels_uncovered_urls_count_as_not_blocked(spark):
    # A repeated address that no rule covers outweighs a blocked one of its host.
    urls = ["http://a.example.com/de/x"] + ["http://a.example.com/en/x"] * 5
    pages = spark.createDataFrame([*enumerate(urls)], "page_id long, url string")
    expected = {k: "allow" if k else "block" for k in range(len(urls))}
    no_labels = spark.createDataFrame([], "url string, blocked boolean")
    for labelled in (None, no_labels):
        assert {row.page_id: row.verdict for row in filter_urls(pages, labelled=labelled).collect()} == expected
