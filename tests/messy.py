"""Generate synthetic raw tables with frequent nulls, ties, duplicates, ID collisions and malformed text.

Values are sampled from small ranges to force collisions, and the dates span a daylight saving time (DST) transition.
"""

import datetime
import random

_FIRST_DAY = datetime.datetime(2025, 2, 26)
_DAYS = 18
_BRANDS = ["b1", "b1", "b1", "b2", "B2", ""]
_PLATFORMS = ["youtube", "instagram", "facebook", "tiktok"]
_IDS = ["v1", "v2", "v3", "v4", "V4", "é", ""]
_TITLES = ["one", "Two", "üç", "", "a\tb\n"]
_STATUSES = ["published"] * 7 + ["Published", "failed", "draft"]
_SOURCE_TYPES = [
    "SHORTS",
    "SHORTS",
    "shorts",
    "YT_SEARCH",
    "EXT_URL",
    "SUBSCRIBER",
    "YT_CHANNEL",
    "NOTIFICATION",
    "X",
]
_CLIP_PLANS = [
    '{"start": 12.5, "end": 42.55}',
    '{"start": "1.25", "end": "31"}',
    '{"start": 40.05, "end": 10}',
    '{"start": "0:10", "end": 30}',
    '{"cue": {"start": 0, "end": 2}}',
    "[1, 2]",
    "not json",
]
_TIMESTAMP_FORMATS = ["{}T{}Z", "{} {}", "{}T{}+03:00", " {} {}.250  ", "{}T{}-0800"]
_EDGE_CASE_TIMESTAMP_FORMATS = ["{}", "{}Z", "{}T{} UTC", "", "2025-02-30"]


class _RandomValueGenerator(random.Random):
    def maybe(self, choices, null_rate: float = 0.12):
        return None if self.random() < null_rate else self.choice(choices)

    def time(self, days: int = _DAYS, null_rate: float = 0.12):
        """Sample a nullable timestamp. Hours 7 and 8 straddle midnight in Los Angeles; DST start skips hour 2."""
        offsets = [
            datetime.timedelta(days=d, hours=h, minutes=30)
            for d in range(days)
            for h in (2, 7, 8, 23.5)
        ]
        return self.maybe([_FIRST_DAY + offset for offset in offsets], null_rate)


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    rng = _RandomValueGenerator(seed)
    tables = {
        "generated_videos": _deduplicate(
            [_random_video(rng) for _ in range(45)], "id", "created_at", "updated_at"
        ),
        "video_captures": _random_captures(rng),
        "instagram_queue": [_random_queue_entry(rng) for _ in range(40)],
        "video_snapshots": _random_snapshots(rng),
        "snapshot_updates": _random_updates(rng),
        "channel_subscribers": _random_subscribers(rng),
        "traffic_sources": [_random_traffic(rng) for _ in range(200)],
        "video_retention": [_random_retention(rng) for _ in range(90)],
        "channel_content_types": [_random_content_type(rng) for _ in range(120)],
        "comment_cache": [_random_comment(rng) for _ in range(500)],
    }
    tables_with_duplicates = {
        name: [row for row in rows for _ in range(rng.choice([1] * 8 + [2, 3]))]
        for name, rows in tables.items()
    }
    brands = [
        {"id": "b1", "owner_user_id": "o1"},
        {"id": "b2", "owner_user_id": "o1"},
        {"id": ""},
    ]
    return {"brands": brands, **tables_with_duplicates}


def _deduplicate(rows: list[dict], *keys: str) -> list[dict]:
    return list({tuple(row[key] for key in keys): row for row in rows}.values())


def _date(offset: int) -> datetime.date:
    return (_FIRST_DAY + datetime.timedelta(days=offset)).date()


def _random_record(rng: _RandomValueGenerator) -> dict:
    return {
        "brand_id": rng.maybe(_BRANDS),
        "source_video_id": rng.maybe(["s1", "s2", "v1"]),
        "publish_status": rng.maybe(_STATUSES),
        "generated_title": rng.maybe(_TITLES),
        "planned_publish_at": rng.time(6),
        "created_at": rng.time(1),
        **{
            f"{platform}_published_at": rng.time(rng.choice([4, 22]), 0.3)
            for platform in _PLATFORMS
        },
    }


def _random_video(rng: _RandomValueGenerator) -> dict:
    id_columns = [
        "youtube_video_id",
        "instagram_media_id",
        "facebook_video_id",
        "tiktok_video_id",
    ]
    return {
        **_random_record(rng),
        **{
            column: rng.maybe(_IDS, null_rate)
            for column, null_rate in zip(id_columns, [0.3, 0.6, 0.7, 0.9])
        },
        "id": rng.randrange(-2, 34),
        "raw_plan_entry_json": rng.maybe(_CLIP_PLANS),
        "updated_at": rng.time(1),
    }


def _random_captures(rng: _RandomValueGenerator) -> list[dict]:
    return [
        {
            **_random_record(rng),
            "id": clip_id,
            "captured_at": _date(5 * run),
            "updated_at": rng.time(5 * run),
        }
        for run in range(1, 5)
        for clip_id in range(34)
        if rng.random() < 0.8
    ]


def _random_queue_entry(rng: _RandomValueGenerator) -> dict:
    return {
        "id": rng.maybe([1, 2]),
        "brand_id": rng.maybe(_BRANDS),
        "instagram_media_id": rng.maybe(_IDS),
        "permalink": rng.maybe(["link/a", "link/B"]),
        "updated_at": rng.time(1, 0.5),
    }


def _random_reading(
    rng: _RandomValueGenerator, platform: str, video_id: str, offset: int
) -> dict:
    counters = ["impressions", "views", "comments", "likes", "shares", "reach", "saved"]
    counter_values = [90 * offset] * 6 + [90 * offset + 700, 0, -5]
    effective_times = [
        _FIRST_DAY + datetime.timedelta(days=offset, hours=hours)
        for hours in [20] * 12 + [7.5, 44]
    ]
    return {
        "snapshot_date": _date(offset),
        "effective_at": rng.maybe(effective_times),
        "channel_type": platform,
        "video_id": video_id,
        "stats_source": rng.maybe(["api", "export"]),
        "brand_id": rng.maybe(_BRANDS) if rng.random() < 0.15 else "b1",
        **{counter: rng.maybe(counter_values, 0.05) for counter in counters},
    }


def _random_snapshots(rng: _RandomValueGenerator) -> list[dict]:
    keys = [
        (platform, video_id, offset)
        for offset in range(_DAYS)
        for platform in _PLATFORMS
        for video_id in _IDS[1:]
    ]
    return [_random_reading(rng, *key) for key in keys if rng.random() < 0.9]


def _random_updates(rng: _RandomValueGenerator) -> list[dict]:
    days_late = [0, 1, 1, 2, 4, 5, 9]
    rows = [
        _random_reading(
            rng,
            rng.choice(_PLATFORMS[:2]),
            rng.choice(_IDS),
            _DAYS + batch - rng.choice(days_late),
        )
        | {
            "loaded_at": _FIRST_DAY
            + datetime.timedelta(days=_DAYS + batch, seconds=batch / 4)
        }
        for batch in range(2)
        for _ in range(60)
    ]
    return _deduplicate(rows, "loaded_at", "snapshot_date", "channel_type", "video_id")


def _random_subscribers(rng: _RandomValueGenerator) -> list[dict]:
    count_columns = [
        "subscriber_count",
        "subscriber_count_exact",
        "subscriber_count_api_rounded",
    ]
    delta_columns = ["subscribers_gained", "subscribers_lost", "subscribers_net"]
    return [
        {
            "snapshot_date": _date(offset),
            "effective_at": rng.time(),
            "channel_type": platform,
            "channel_id": channel_id,
            "channel_name": rng.maybe(_TITLES),
            "brand_id": rng.maybe(_BRANDS),
            **{column: rng.maybe([0, 10, 11, 500], 0.55) for column in count_columns},
            **{column: rng.maybe([0, 1, 2], 0.4) for column in delta_columns},
        }
        for platform in _PLATFORMS[:2]
        for channel_id, sample_rate in [("c1", 0.8), ("c2", 0.15)]
        for offset in range(-30, _DAYS)
        if rng.random() < sample_rate
    ]


def _random_feed_row(rng: _RandomValueGenerator) -> dict:
    return {
        "snapshot_date": _date(rng.randrange(9)),
        "video_id": rng.choice([*_IDS[:-1], "unknown"]),
        "views": rng.maybe([-30, 0, 5, 6, 30, 70, 90]),
        "fetched_at": rng.time(),
        "generated_video_id": rng.maybe(range(8), 0.3),
        "owner_user_id": rng.maybe(["o1", "O2"], 0.3),
        "brand_id": rng.maybe(_BRANDS, 0.3),
    }


def _random_traffic(rng: _RandomValueGenerator) -> dict:
    return _random_feed_row(rng) | {"traffic_source_type": rng.maybe(_SOURCE_TYPES)}


def _random_retention(rng: _RandomValueGenerator) -> dict:
    return _random_feed_row(rng) | {
        "average_view_duration_seconds": rng.maybe([0, 15.05, 16.555, 22.25, -3.15]),
        "average_view_percentage": rng.maybe([0, 50, 75.05, 100, 100.000001, 130]),
        "subscribers_gained": rng.maybe([0, 3], 0.6),
    }


def _random_content_type(rng: _RandomValueGenerator) -> dict:
    return {
        "brand_id": rng.maybe(_BRANDS),
        "owner_user_id": rng.maybe(["o1", "O2"]),
        "channel_id": rng.maybe(["c1", "c2"]),
        "metric_date": rng.maybe([_date(offset) for offset in range(3)]),
        "creator_content_type": rng.maybe(
            ["SHORTS", "shorts", "SHORTS ", "VIDEO_ON_DEMAND", "Live_Stream", "STORY"]
        ),
        "views": rng.maybe([-1, 0, 7, 10]),
        "fetched_at": rng.time(1),
    }


def _random_comment(rng: _RandomValueGenerator) -> dict:
    comment_ids = [f"c{number}" for number in range(40)] + [""]
    # Sample times near the Sunday/Monday week boundary, or near the DST gap on that Sunday.
    boundary = datetime.datetime(2025, 3, *rng.choice([(10, 0), (9, 2)]))
    published_at = boundary + datetime.timedelta(minutes=15 * rng.randrange(-8, 8))
    timestamp_format = rng.maybe(_TIMESTAMP_FORMATS * 4 + _EDGE_CASE_TIMESTAMP_FORMATS)
    return {
        "platform": rng.maybe([*_PLATFORMS[:3] * 3, "YouTube"], 0.05),
        "comment_id": rng.maybe(comment_ids, 0.03),
        "parent_id": rng.maybe([*comment_ids, "gone"], 0.25),
        "video_id": rng.maybe(["v1", "v1", "v2", "s1", "s1", "", "unknown"]),
        "instagram_media_id": rng.maybe(_IDS, 0.5),
        "owner_user_id": rng.maybe(["o1", "O2"]),
        "author": rng.maybe(["ada", "Ada", "bo", ""]),
        "text": rng.maybe(["nice", "win a prize", " "]),
        "published_at": timestamp_format
        and timestamp_format.format(published_at.date(), published_at.time()),
        "like_count": rng.maybe([0, 1]),
        "moderation_flagged": rng.maybe([True, False]),
        "moderation_checked_at": rng.time(),
        "updated_at": rng.time(1, 0.6),
    }
