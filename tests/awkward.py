"""Small edge-case tables with many ties, duplicates, nulls and boundary timestamps. All rows are synthetic."""

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

from tests.support import (
    NEGATIVE,
    POSITIVE,
    message,
    make_term_rows,
    make_word_rows,
    write_tables,
)

TEXT_FRAGMENTS = [
    *POSITIVE,
    *NEGATIVE,
    *[
        "Good",
        "bad!",
        "(sad)",
        "not",
        "no,",
        "NEVER",
        "día",
        "ÉCLAIR",
        "éclair",
        "日本",
        "𝒜goal",
        "🙂",
        "2024",
        "c++",
    ],
    *[
        "Manchester",
        "manchester's",
        "colleague",
        "GOAL",
        "Real",
        "Madrid",
        "FCB",
        "it",
        "a.m.",
        "50%",
        "\\E",
        "\\N",
    ],
    *[
        "@Ana",
        "@bo",
        "@bot_1",
        "@@cy",
        "x@dee",
        "@bo@eve",
        '"quoted"',
        "[x]",
        "a,b",
        "rain",
        "train",
        "tram",
        "",
    ],
]
SEPARATORS = [" "] * 12 + ["  ", "\n", "\r\n", "\n\r", "\r", "\t", "\xa0", "\x0b"]
NAMES = [
    "ana",
    "Ana",
    "bo",
    "cy",
    "bot_1",
    "bot_1",
    "bot_1",
    " Jo, K\nL ",
    '"q"',
    "[x]\r",
    "",
    None,
]
COUNTRIES = [
    "UK",
    "UK",
    "uk",
    "España",
    "Korea, South",
    " (x) ",
    "\\N",
    "null",
    "",
    None,
    None,
]
TAGS = [
    "ManchesterWalks",
    "goal",
    "Goal",
    "rain",
    "café",
    "CAFÉ",
    "tram_2",
    "x",
    "y",
    "z",
    "日本",
    "𝒜",
    "ｚ",
]
TAG_CHAIN = ["trainspotting", *[f"link{i}" for i in range(14)]]
REPEATED_TEXTS = [
    "good day",
    "bad tram\nagain",
    "Manchester is great",
    "",
    "RT @bo: good day",
]
WATCH_LISTS = {
    "football": ["goal", "GOAL", "league", "Real Madrid", "go"],
    "transport/rail": ["train", "tram", "a.m.", "rain"],
    "weather": ["rain", ""],
    "día [1]*": ["DÍA", "éclair", "🙂", "日", "café"],
    "007": ["c++", "50%", " it ", "\\E", "(sad)"],
    "": ["manchester"],
    "unused": ["nothing matches this"],
    "blank": [""],
}
ALIASES = [
    ("Uk ", "Britain"),
    ("uk", "Britain"),
    ("Spain", "ESPAÑA"),
    ("(X)", "A"),
    ("(x)", "B"),
    ("", "Nowhere"),
]
MALFORMED_PAYLOADS = [
    None,
    b"",
    b"null",
    b"[1]",
    b"{}",
    b'{"id":1',
    b'{"id":"7"}',
    b'{"id":7,"name":5}',
    b"\xff\xfe{}",
]
FIRST_HOUR = datetime(2024, 3, 8, 22, tzinfo=UTC)
ONE_MICROSECOND = timedelta(microseconds=1)


def write_edge_case_tables(output_dir: Path, seed: int = 0, n_rows: int = 900) -> str:
    rng = random.Random(seed)
    return write_tables(
        output_dir,
        tweets=_with_duplicates(
            rng, [_random_tweet(rng, n_rows) for _ in range(n_rows)]
        )
        + _make_tag_chain_tweets(rng),
        tweet_messages=_random_messages(rng, n_rows),
        tweet_labels=_with_duplicates(
            rng, [_random_rating(rng, n_rows) for _ in range(n_rows)]
        ),
        positive_words=make_word_rows(
            [*POSITIVE, "GOOD", "ÉCLAIR", " win", "two words", "c++"]
        ),
        negative_words=make_word_rows([*NEGATIVE, "bad", "", "\\e"]),
        topic_terms=make_term_rows(WATCH_LISTS),
        country_aliases=[
            {"spelling": spelling, "country": country} for spelling, country in ALIASES
        ],
    )


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    return rows + rng.choices(rows, k=len(rows) // 10)


def _random_id(rng: random.Random, n_rows: int) -> int:
    return 2**62 + (0 if rng.random() < 0.03 else rng.randrange(n_rows))


def _random_date(rng: random.Random) -> datetime | None:
    """Return a timestamp within a microsecond of a quarter hour, or occasionally None. Values spike around one midnight."""
    if rng.random() < 0.04:
        return None
    quarter_hours = (
        rng.randrange(194, 206)
        if rng.random() < 0.4
        else rng.randrange(4 * 24 * rng.choice([1, 10]))
    )
    return (
        FIRST_HOUR
        + timedelta(minutes=15 * quarter_hours)
        + rng.choice([0, 0, 0, -1, 1]) * ONE_MICROSECOND
    )


def _random_text(rng: random.Random) -> str | None:
    random_value = rng.random()
    if random_value < 0.06:
        return rng.choice(
            [None, " ", "   ", "\n", " \n ", "\\N", "RT @: x", "RT @bo:x"]
        )
    if random_value < 0.26:
        return rng.choice(REPEATED_TEXTS)
    if random_value < 0.5:
        return f"RT @{rng.choice(['ANA', 'bo', 'bot_1'])}: {rng.choice(REPEATED_TEXTS)}"
    fragments = [
        rng.choice(TEXT_FRAGMENTS) + rng.choice(SEPARATORS)
        for _ in range(rng.randrange(9))
    ]
    return "".join(fragments) + rng.choice(TEXT_FRAGMENTS)


def _random_tweet(rng: random.Random, n_rows: int) -> dict:
    tags = [
        rng.choice(["", "#"]) + tag for tag in rng.choices(TAGS, k=rng.randrange(4))
    ]
    return {
        "id": _random_id(rng, n_rows),
        "date": _random_date(rng),
        "name": rng.choice(NAMES),
        "text": _random_text(rng),
        "retweets": rng.choice([None, -1, 0, 0, 0, 3, 10, 11, 2**31 - 1]),
        "country": rng.choice(COUNTRIES),
        "hashtags": (
            None
            if rng.random() < 0.1
            else rng.choice([" ", ",", "\n", "\r"]).join(tags)
        ),
    }


def _make_tag_chain_tweets(rng: random.Random) -> list[dict]:
    tag_pairs = [f"{tag} {next_tag}" for tag, next_tag in zip(TAG_CHAIN, TAG_CHAIN[1:])]
    return [
        _random_tweet(rng, 50) | {"hashtags": hashtags} for hashtags in tag_pairs * 2
    ]


def _random_rating(rng: random.Random, n_rows: int) -> dict:
    return {
        "id": _random_id(rng, n_rows),
        "rater": f"rater{rng.randrange(5)}",
        "sentiment": rng.choice([-1, 0, 1, 1, None]),
        "football": rng.choice([True, False, None]),
    }


def _random_messages(rng: random.Random, n_rows: int) -> list[dict]:
    hour = timedelta(hours=1)
    delays = [
        0 * hour,
        0 * hour,
        ONE_MICROSECOND,
        -hour,
        hour,
        hour + ONE_MICROSECOND,
        5 * hour,
        24 * hour,
        24 * hour + ONE_MICROSECOND,
    ]
    tweets = _with_duplicates(rng, [_random_tweet(rng, n_rows) for _ in range(n_rows)])
    rows = []
    for msg_id, tweet in zip(rng.sample(range(10 * n_rows), len(tweets)), tweets):
        received_at = (tweet["date"] or FIRST_HOUR) + rng.choice(delays)
        fields = {
            name: value
            for name, value in tweet.items()
            if value is not None or rng.random() < 0.5
        }
        payload = json.dumps(
            fields, default=datetime.isoformat, ensure_ascii=rng.random() < 0.5
        ).encode()
        rows.append(
            message(
                msg_id,
                rng.choice(MALFORMED_PAYLOADS) if rng.random() < 0.05 else payload,
                received_at,
            )
        )
    return rows
