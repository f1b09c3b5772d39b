"""Tests comparing approximate aggregations with exact results."""

import bisect
import random
from collections import Counter, defaultdict

from cliptally.reports import estimates
from tests.builders import timestamp_at, day, make_df, make_raw_df


def test_commenter_estimates_are_within_tolerance_and_count_repeat_commenters_once(
    spark,
):
    commenters_by_brand = {
        "small": ["ada", "Ada", "ada ", "", "ada"],
        "large": [f"viewer {n}" for n in range(20_000)],
    }
    rows = [
        (brand, "youtube", name, timestamp_at(n))
        for brand, names in commenters_by_brand.items()
        for name in names
        for n in (1, 40)
    ]
    rows += [
        (None, "youtube", "x", timestamp_at(1)),
        ("small", "youtube", None, timestamp_at(1)),
        ("small", "youtube", "x", None),
    ]
    comments_df = make_df(
        spark,
        rows,
        brand_id="string",
        platform="string",
        commenter_name="string",
        comment_published_at="timestamp_ntz",
    )
    actual = {
        (row.brand_id, row.month_start): row
        for row in estimates.distinct_commenters(comments_df).collect()
    }
    assert set(actual) == {
        (brand, month)
        for brand in commenters_by_brand
        for month in (day(1), day(32), None)
    }
    for (brand, month), row in actual.items():
        assert row.comment_count == len(commenters_by_brand[brand]) * (
            1 if month else 2
        )
        assert abs(row.commenters / len(set(commenters_by_brand[brand])) - 1) <= 0.03


def test_percentile_rank_error_is_within_one_percent(spark):
    rng = random.Random(0)
    gains_by_week = defaultdict(list)
    samples = [
        (rng.choice([0, 6, 6, 7]), int(rng.paretovariate(0.5))) for _ in range(20_000)
    ] + [(70, 3)]
    for age, gain in sorted(samples, key=lambda sample: sample[1]):
        gains_by_week[age // 7].append(gain)
    daily_rows = [
        ("youtube", day(1), day(1 + age), gain, "complete") for age, gain in samples
    ]
    gains_df = make_df(
        spark,
        [*daily_rows, ("youtube", day(1), day(30), None, "pending")],
        platform="string",
        platform_publish_date="date",
        metric_date="date",
        views_gain="bigint",
        completeness_status="string",
    )
    actual = estimates.gain_percentiles(gains_df).collect()
    assert {row.age_week: row.row_count for row in actual} == {
        week: len(week_gains) for week, week_gains in gains_by_week.items()
    }
    for row in actual:
        week_gains, tolerance = gains_by_week[row.age_week], 0.01 * row.row_count + 1
        for column, quantile in estimates.PERCENTILES.items():
            min_rank = bisect.bisect_left(week_gains, row[column]) + 1
            max_rank = bisect.bisect_right(week_gains, row[column])
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * row.row_count
                <= max_rank + tolerance
            )


def test_most_commented_videos_match_exact_top_k(spark):
    counts = Counter(
        {("youtube", f"v{n}"): n for n in range(1, 60)} | {("YouTube", "v59"): 70}
    )
    null_key_counts = Counter({(None, "v1"): 99, ("youtube", None): 99})
    comments_df = make_raw_df(
        spark,
        "comment_cache",
        [
            {"platform": p, "video_id": v}
            for p, v in (counts + null_key_counts).elements()
        ],
    )
    expected = [
        (rank, *video_key, count)
        for rank, (video_key, count) in enumerate(counts.most_common(50), start=1)
    ]
    assert (
        sorted(map(tuple, estimates.most_commented_videos(comments_df).collect()))
        == expected
    )
    assert estimates.most_commented_videos(comments_df.limit(0)).isEmpty()
