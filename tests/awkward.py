"""A small dataset covering edge cases, ties and boundary values.

All data is synthetic, and much of it is intentionally malformed.
"""

import json
from datetime import UTC, datetime, timedelta
from random import Random

from tests.builders import at, make_message, make_sighting

FORUM_URL = "https://www.forum.example"
POST_IDS = [f"p{i}" for i in range(70)] + [
    "",
    " p1",
    "p1 ",
    "P1",
    "12",
    "é",
    "～",
    "😀",
]
COMMUNITIES = ["big"] * 6 + [
    "Big",
    "small",
    "tiny",
    "*",
    "",
    "hub",
    "o'clock",
    "😀",
    "～",
]
AUTHORS = ["bot"] * 8 + [
    None,
    "None",
    "none",
    "",
    "Ann",
    "ann",
    "😀",
    "～",
    *"abcdefghijklmnop",
]
COUNTS = [None, -(2**31), -3, 0, 0, 1, 1, 1, 2, 5, 99, 100, 2**31 - 1]
WORDS = [
    "Alpha",
    "alpha",
    "beta,",
    "3.5%",
    "naïve",
    "a_b",
    '"quoted"',
    "back\\slash",
    "日本",
    "\0",
]
LINKS = [
    *["https://hot.example/x"] * 6,
    *(f"http://site{i % 3}.example/{i}" for i in range(14)),
    None,
    "",
    "/relative",
    "https://",
    "https://www.",
    "https://WWW.Hot.example:8080?q",
    "https://www.www.example#top",
    "https://ÄB.example\n",
    "HTTPS://hot.example/x",
    FORUM_URL,
]
BODIES = [
    None,
    "",
    "no link",
    "https:// spaced",
    "[a](https://a.example/1). then xhttp://b.example/http://c tail",
    "http://a.example\u001fhttp://a.example​joined　end",
]
# Minutes since midnight, on and around poll, session and window boundaries.
MINUTE_OFFSETS = [0, 0, 10, 10.0000001, 30, 60, 60.0000001, 90, 360, 1439.9999999]
DAY_OFFSETS = [0, 1, 2, 5, 8, 9, 15, 16, 17]
PRE_EPOCH_TIMESTAMPS = [
    datetime(1969, 12, 31, 23, 59, 59, 999_999, UTC),
    datetime(1600, 1, 1, tzinfo=UTC),
]
PAYLOADS_WITHOUT_TEXT = [
    {"id": "titled"},
    {"id": "titled", "title": "t"},
    {"id": "sighted"},
    {"id": "unknown"},
]
TRUNCATED_PAYLOAD = b'{"id": "p1", "text":'
MALFORMED_PAYLOADS = [
    None,
    b"",
    b" ",
    b"null",
    b"[]",
    b"7",
    b'"a"',
    b"{}",
    b"\x00\xff",
    TRUNCATED_PAYLOAD,
]


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    generator = _RowGenerator(seed)
    return {
        "submissions": [*generator.sightings(), make_sighting("sighted")],
        "topic_messages": [
            *generator.messages(),
            *(
                make_message(offset, value, msg_partition=9)
                for offset, value in enumerate(PAYLOADS_WITHOUT_TEXT)
            ),
        ],
        "posts": generator.posts(),
        "dump_lines": generator.dump_lines(),
        "staged_posts": generator.staged_posts(),
        "marks": generator.marks(),
        "consumer_offsets": generator.commits(),
        "feeds": [
            {"subreddit": name, "fetch_limit": limit}
            for name, limit in zip(
                ["big", "small", "tiny", "*", "", "hub", "😀", "silent"],
                [None, 2, 0, -1, 1, 1000, 3, 5],
                strict=True,
            )
        ],
    }


class _RowGenerator(Random):
    def time(self) -> datetime:
        return at(days=self.choice(DAY_OFFSETS), minutes=self.choice(MINUTE_OFFSETS))

    def seconds_before(self, reference_time: datetime) -> float | None:
        age = self.choice(
            [-60, 0, 0.25, 21_600, 21_599.999999, 86_400, 200_000, 700_000]
        )
        return self.choice([None, 0.0, *[reference_time.timestamp() - age] * 10])

    def post_id(self) -> str:
        return "p0" if self.random() < 0.3 else self.choice(POST_IDS)

    def headline(self) -> str:
        return self.choice([" ", "\n", " "]).join(
            self.choices(WORDS, k=self.randrange(5))
        )

    def submission(self, post_id: str, fetched_at: datetime) -> dict:
        default_subreddit = Random(post_id).choice(COMMUNITIES)
        return {
            "id": post_id,
            "title": self.headline() if self.random() < 0.85 else None,
            "selftext": self.choice(BODIES),
            "url": self.choice(LINKS),
            "permalink": self.choice([None, "", f"/{post_id}"]),
            "author": self.choice([None, self.choice(AUTHORS), "bot"]),
            "subreddit": (
                default_subreddit if self.random() < 0.9 else self.choice(COMMUNITIES)
            ),
            "score": self.choice([1, self.choice(COUNTS)]),
            "num_comments": self.choice([None, 2, 2, 2]),
            "created_utc": self.seconds_before(fetched_at),
        }

    def sightings(self) -> list[dict]:
        keys = dict.fromkeys((self.post_id(), self.time()) for _ in range(400))
        rows = [{**self.submission(*key), "fetched_at": key[1]} for key in keys]
        return rows + self.choices(rows, k=40)

    def post(self, post_id: str | None) -> dict:
        recent_time = self.time() - timedelta(weeks=self.choice([0, 0, 3]))
        return {
            "id": post_id,
            "text": self.headline(),
            "author": self.choice(AUTHORS),
            "subreddit": self.choice([None, *COMMUNITIES]),
            "upvotes": self.choice(COUNTS),
            "downvotes": self.choice([None, 0]),
            "num_comments": self.choice([None, 2, 2**31 - 1]),
            "created_utc": self.choice(
                [None, None, None, *PRE_EPOCH_TIMESTAMPS, *[recent_time] * 20]
            ),
            "url": self.choice(
                [None, f"{FORUM_URL}/p3", *[f"{FORUM_URL}/{post_id}"] * 10]
            ),
            "source_url": self.choice(
                [self.choice(LINKS), f"{FORUM_URL}/{self.choice(POST_IDS)}"]
            ),
        }

    def posts(self) -> list[dict]:
        rows = [
            self.post(post_id)
            for post_id in POST_IDS[1::2] + [f"old{n}" for n in range(80)]
        ]
        chain = {f"chain{n + 1}": f"chain{n}" for n in range(11)}
        cycle = {"ring0": "ring1", "ring1": "ring2", "ring2": "ring0", "tail": "ring1"}
        for post_id, cited_id in (chain | cycle).items():
            links = {
                "url": f"{FORUM_URL}/{post_id}",
                "source_url": f"{FORUM_URL}/{cited_id}",
            }
            rows.append(self.post(post_id) | links)
        for i, author in enumerate("zyyxxwvu"):
            overrides = {
                "author": author,
                "source_url": f"https://pair.example/{i // 2}",
            }
            rows.append(self.post(f"pair{i}") | overrides)
        return rows

    def message_value(self) -> bytes | None:
        if self.random() < 0.08:
            return self.choice(MALFORMED_PAYLOADS)
        created = self.time()
        ts_variants = [
            None,
            "soon",
            True,
            4e28,
            int(created.timestamp()) * 1000,
            created.isoformat(),
        ]
        ts_variants += [
            "2025-03-09T02:30:00",
            "2025-03-02T04:17:00+02:00",
            str(created.timestamp()),
        ]
        fields = self.post(self.post_id())
        fields["created_utc"] = self.choice([*ts_variants, *[created.timestamp()] * 20])
        overrides = [
            {"id": None},
            {"id": 12},
            {"text": None, "title": "t"},
            {"upvotes": "7"},
        ]
        overrides += [
            {"upvotes": 7.0},
            {"upvotes": 2**31},
            {"upvotes": {"id": 1}},
            {"author": [1]},
        ]
        overrides += [{"ID": "x", "": False}, {"text": "b?d"}]
        fields |= self.choice([*overrides, *[{}] * 20])
        encoded = json.dumps(fields, ensure_ascii=self.random() < 0.5).encode()
        return encoded.replace(b"b?d", b"b\xffd")

    def messages(self) -> list[dict]:
        payloads = [self.message_value() for _ in range(330)]
        payloads += self.choices(payloads, k=30)
        rows, offsets = [], {}
        for value in payloads:
            partition = self.choice([0, 0, 1, 7])
            offsets[partition] = offsets.get(partition, 2**32) + self.choice(
                [1] * 8 + [2, 20_000]
            )
            envelope = {"msg_partition": partition, "msg_timestamp": self.time()}
            rows.append(make_message(offsets[partition], value, **envelope))
        return rows

    def dump_lines(self) -> list[dict]:
        overrides = [
            {},
            {},
            {},
            {"id": None},
            {"id": 5},
            {"score": "4"},
            {"score": 1.5},
        ]
        overrides += [
            {"created_utc": "17"},
            {"created_utc": 1.7e12},
            {"created_utc": -5},
        ]
        lines = [
            json.dumps(
                self.submission(self.post_id(), self.time()) | self.choice(overrides)
            )
            for _ in range(120)
        ]
        malformed_lines = [
            "",
            " \t",
            "<html>",
            '{"error": 429}',
            '{"id": "cut", "title": "t',
        ]
        lines += [*malformed_lines, *lines[:5]] * 2
        self.shuffle(lines)
        return [
            {
                "line_id": line_id,
                "dump_file": f"dumps/{line_id // 50}.jsonl",
                "raw_line": line,
            }
            for line_id, line in enumerate(lines)
        ]

    def staged_posts(self) -> list[dict]:
        overrides = [
            {},
            {},
            {"id": None},
            {"text": None, "title": "t"},
            {"upvotes": 2**31},
        ]
        return [
            self.post(self.post_id()) | self.choice(overrides) | {"stage_id": stage_id}
            for stage_id in self.sample(range(1000), 90)
        ]

    def marks(self) -> list[dict]:
        rows = [
            {
                "subreddit": self.choice(
                    ["big", "big", "small", "tiny", "😀", "unfollowed"]
                ),
                "last_processed": self.choice(
                    [None, 0.0, at(days=self.choice(DAY_OFFSETS[:6])).timestamp()]
                ),
                "saved_at": at(days=self.choice(DAY_OFFSETS[:3])),
            }
            for _ in range(24)
        ]
        return rows + rows[:4]

    def commits(self) -> list[dict]:
        return [
            {
                "commit_id": commit_id,
                "consumer": self.choice(
                    ["table_load", "table_load", "Table_Load", "", "😀"]
                ),
                "msg_partition": self.choice([0, 0, 1, 5, 9]),
                "committed_offset": self.choice(
                    [0, 2, 4, 2**32 + 30, 2**32 + 90_000, 2**40]
                ),
                "committed_at": at(days=self.choice(DAY_OFFSETS[:3])),
            }
            for commit_id in self.sample(range(1000), 40)
        ]
