"""Test analyses against hand-computed results on small tables. All input data is synthetic."""

import json
from concurrent.futures import ThreadPoolExecutor

import pytest

from starsift.plans import (
    features,
    ingestion,
    moderation,
    sentiment,
    stores,
    streams,
    terms,
)
from tests.support import assert_same_rows, at_minute, rows_of, write_tables

GOOD, BAD = 0.4404, -0.5423


def make_review(
    review_id, reviewer_id, product_id, text, rating, review_time, category
):
    return (
        review_id,
        reviewer_id,
        product_id,
        None,
        None,
        text,
        rating,
        None,
        review_time,
        None,
        category,
    )


def upload(upload_id, key, minute, reviewer_id, text):
    body = json.dumps({"reviewerID": reviewer_id, "reviewText": text})
    return upload_id, key, at_minute(minute), body


def make_labelled_reviews(*rows):
    return [
        make_review(n, None, None, text, None, None, category)
        for n, (category, text) in enumerate(rows)
    ]


def make_ranked_rows(*group_keys, **scores):
    return [
        (*group_keys, term, rank, chi2)
        for rank, (term, chi2) in enumerate(scores.items(), 1)
    ]


WORD_LISTS = {
    "stopword_lines": [("the",)],
    "noun_index": [("apple",), ("darn",)],
    "profanity_words": [(" Darn ",), ("darn",), ("dog gone",), ("unused",), ("",)],
    "sentiment_lexicon": [(1, "good", 1.9), (2, "bad", -2.5)],
}
TABLES = {
    "main": {
        "reviews": [
            make_review(1, "ann", "p1", "darn good apple", 5.0, 10, "X"),
            make_review(2, "ann", "p1", "darn bad", 1.0, 10, "X"),
            make_review(3, "ann", "p2", "darns heck", 9.0, None, "Y"),
            make_review(4, "ann", "p2", "darn dog gone heck", None, 5, "Y"),
            make_review(5, "bo", "p1", "bad apples", 3.0, 7, "X"),
            make_review(6, None, None, "the", 2.0, 1, None),
            make_review(7, "", "p2", "good sky darn", 4.0, 2, "Y"),
            make_review(8, "bo", "p1", "apple sky", None, None, "Y"),
        ],
        # In arrival order: 4 and 6 share a timestamp, 4 is duplicated, 7 is malformed JSON,
        # and the oldest upload arrives last.
        "review_uploads": [
            upload(5, "e", 70, "ann", "darn good"),
            upload(4, "d", 60, "ann", "darn"),
            upload(6, "a", 60, "ann", "good"),
            upload(2, "b", 10, "ann", "darn"),
            upload(3, "c", 59, "ann", "darns bad"),
            (7, "b", at_minute(61), "{"),
            upload(4, "d", 60, "ann", "darn"),
            upload(8, "f", 20, None, "darn the sky"),
            upload(9, "g", 5, "bo", "the darn apples"),
            upload(1, "a", 0, "ann", "darn"),
        ],
        "review_lines": [
            *(
                (n, "dump", '{"reviewerID": "bo", "reviewText": "darn"}')
                for n in (1, 2, 3)
            ),
            (4, "dump", "{"),
        ],
        "stopword_versions": [
            (2, at_minute(20), " darn \r\n"),
            (1, at_minute(20), "sky"),
            (3, at_minute(61), ""),
        ],
        "lookup_requests": [
            (1, "reviews", "b"),
            (2, "sentiment", "b"),
            (3, "sentiment", "a"),
            (4, "profanity", "ann"),
            (5, "profanity", "ann"),
            (6, "profanity", "Ann"),
            (7, "sentiment", None),
            (8, "processed", "a"),
        ],
    },
    # Both "shared" and "rare" rank below the top-term cutoff for A; "shared" is a top term for B.
    "wide": {
        "reviews": make_labelled_reviews(
            *2
            * [
                (
                    "A",
                    " ".join(a + b for a in "abc" for b in "abcdefghijklmnopqrstuvwxy"),
                )
            ],
            *[
                ("A", "shared"),
                ("A", "rare"),
                ("B", "shared"),
                ("B", "other"),
                (None, "the"),
            ],
        )
    },
    "repeated": {
        "reviews": make_labelled_reviews(
            *5 * [("X", "apple pear"), ("Y", "sky")], ("Y", "new")
        ),
        "review_lines": [
            (1, "dump", '{"reviewText": "apple Apple sky new"}'),
            (2, "dump", '{"reviewText": "apple"}'),
            (3, "dump", '{"reviewText": "pear"'),
            (4, "dump", "{}"),
        ],
    },
}
OTHER_TABLES = {
    terms.dictionary_coverage: "wide",
    features.dump_active_terms: "repeated",
}

EXPECTED = {
    stores.lookup_results: [
        (1, True, "{", None),
        (2, True, "neutral", None),
        (3, True, "positive", None),
        *((n, True, "banned", 5) for n in (4, 5)),
        *((n, False, None, None) for n in (6, 7, 8)),
    ],
    moderation.uploads_after_ban: [(6, "a", "ann", 4, False), (5, "e", "ann", 4, True)],
    streams.stream_hourly_moderation: [
        (at_minute(0), 5, 0, 0, 4, 1, 5),
        (at_minute(60), 4, 1, 2, 1, 0, 2),
    ],
    streams.stream_stopword_refresh: [
        ("a", 2, "", "good"),
        ("b", None, "", "darn"),
        ("c", 2, "", "darn bad"),
        ("d", 2, "", ""),
        ("e", 3, "", "darn good"),
        ("f", 2, "", "the sky"),
        ("g", None, "", "darn apple"),
    ],
    streams.moderation_live_stopwords_job: [
        ("a", 6, "ann", 2, "", "good", "positive", False, 4, "banned"),
        ("b", 2, "ann", None, "", "darn", "neutral", True, 4, "banned"),
        ("c", 3, "ann", 2, "", "darn bad", "negative", True, 4, "banned"),
        ("d", 4, "ann", 2, "", "", "neutral", False, 4, "banned"),
        ("e", 5, "ann", 3, "", "darn good", "positive", True, 4, "banned"),
        ("f", 8, None, 2, "", "the sky", "neutral", False, None, None),
        ("g", 9, "bo", None, "", "darn apple", "neutral", True, 1, "ok"),
    ],
    streams.backfill_handover_job: [
        *(
            ("dump", n, "bo", "", "darn", "neutral", True, 4, "banned")
            for n in (1, 2, 3)
        ),
        ("upload", 6, "ann", "", "good", "positive", False, 5, "banned"),
        ("upload", 2, "ann", "", "darn", "neutral", True, 5, "banned"),
        ("upload", 3, "ann", "", "darn bad", "negative", True, 5, "banned"),
        ("upload", 4, "ann", "", "darn", "neutral", True, 5, "banned"),
        ("upload", 5, "ann", "", "darn good", "positive", True, 5, "banned"),
        ("upload", 8, None, "", "darn sky", "neutral", True, None, None),
        ("upload", 9, "bo", "", "darn apple", "neutral", True, 4, "banned"),
    ],
    moderation.category_moderation_summary: [
        ("X", 3, 1, 0, 2, (GOOD + 2 * BAD) / 3, 2, 2),
        ("Y", 4, 1, 3, 0, GOOD / 4, 3, 2),
        ("", 1, 0, 1, 0, 0.0, 0, 0),
    ],
    sentiment.product_sentiment_summary: [
        ("p1", 4, 1, 2, 3.0, BAD, 2),
        ("p2", 3, 1, 0, 4.0, 0.0, 3),
    ],
    moderation.profanity_entry_hits: [
        ("darn", 5, 1, 4),
        ("dog gone", 1, 1, 0),
        ("unused", 0, 0, 0),
    ],
    moderation.profanity_term_candidates: [
        ("heck", 1, 2, 0, 1.6),
        ("good", 2, 2, 0, 1.6),
        ("gone", 3, 1, 0, 24 / 35),
        ("dog", 4, 1, 0, 24 / 35),
    ],
    terms.stopword_candidates: [
        ("good", 1, 2, 8 / 45),
        ("apple", 2, 2, 8 / 45),
        ("darn", 3, 4, 8 / 15),
        ("gone", 4, 1, 8 / 7),
        ("dog", 5, 1, 8 / 7),
        ("darns", 6, 1, 8 / 7),
        ("apples", 7, 1, 40 / 21),
        ("sky", 8, 2, 8 / 3),
        ("heck", 9, 2, 8 / 3),
        ("bad", 10, 2, 40 / 9),
    ],
    terms.dictionary_coverage: [("A", 4, 2, 3, 0), ("B", 2, 2, 2, 0), ("", 1, 0, 0, 1)],
    sentiment.top_terms_by_sentiment: [
        *make_ranked_rows("X", "positive", good=3.0, apple=3.0, darn=0.75),
        *make_ranked_rows("X", "negative", bad=3.0, darn=0.75, apples=0.75),
        *make_ranked_rows("Y", "positive", good=4.0, sky=4 / 3, darn=4 / 3),
        *make_ranked_rows(
            "Y",
            "neutral",
            **dict.fromkeys(["sky", "heck", "darn"], 4 / 3),
            **dict.fromkeys(["gone", "dog", "darns", "apple"], 4 / 9),
        ),
    ],
    moderation.top_terms_without_banned: [
        *make_ranked_rows("X", bad=4.0, apples=4.0),
        *make_ranked_rows("Y", sky=4.0, good=4 / 3, darn=4 / 3, apple=4 / 3),
    ],
    terms.top_lemmas: [
        *make_ranked_rows("X", bad=40 / 9, apple=392 / 225, good=8 / 45, darn=8 / 225),
        *make_ranked_rows(
            "Y",
            sky=8 / 3,
            heck=8 / 3,
            gone=8 / 7,
            dog=8 / 7,
            darn=8 / 15,
            apple=8 / 15,
            good=0.0,
        ),
    ],
    ingestion.latest_review_per_key: [
        ("ann_p1", 2, 2, "X", 1.0),
        ("ann_p2", 2, 4, "Y", None),
        ("bo_p1", 2, 5, "X", 3.0),
        ("_", 1, 6, None, 2.0),
        ("_p2", 1, 7, "Y", 4.0),
    ],
    features.active_terms_job: [
        ("apple", 1, 2),
        ("apples", 2, 1),
        ("bad", 3, 2),
        ("darn", 4, 4),
        ("darns", 5, 1),
        ("dog", 6, 1),
        ("gone", 7, 1),
        ("good", 8, 2),
        ("heck", 9, 2),
        ("sky", 10, 2),
    ],
    features.dump_active_terms: [("apple", 2), ("sky", 1)],
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Yield futures for the selected analyses, run concurrently as each leaves most cores idle."""
    dataset_dirs = {name: tmp_path_factory.mktemp(name) for name in TABLES}
    for name, tables in TABLES.items():
        write_tables(dataset_dirs[name], {**WORD_LISTS, **tables})

    def run_analysis(analysis):
        return rows_of(
            analysis(spark, str(dataset_dirs[OTHER_TABLES.get(analysis, "main")]))
        )

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    with ThreadPoolExecutor(max_workers=6) as pool:
        analyses = (item.callspec.params["analysis"] for item in selected_tests)
        yield {analysis: pool.submit(run_analysis, analysis) for analysis in analyses}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("analysis", EXPECTED, ids=lambda analysis: analysis.__name__)
def test_analysis_returns_expected_rows(results, analysis):
    assert_same_rows(results[analysis].result(), EXPECTED[analysis])
