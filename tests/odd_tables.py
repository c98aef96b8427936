"""Edge-case input tables. All data, including the corrupt text, is synthetic.

Keys are skewed: one coordinate pair, one device and one group each account for about a third
of their table's rows.
"""

import json
import math
import random
from datetime import UTC, datetime

from gridfence.functions.boxes import LONDON
from gridfence.operators.lines import HEADER
from tests.tables import CAMDEN, CARDIFF, GREENWICH, LEEDS, at

MAX_BIGINT = 2**63 - 1

EDGE_CASE_NAMES = [
    "Spare",
    "spare ",
    " SPARE\t",
    "Spare ",
    "",
    " ",
    "NULL",
    "#1, the best",
    'The "A" team',
    "back\\",
    "two\nlines",
    "two\r\nlines",
    "two\rlines",
    "Équipe",
    "équipe",
    "Équipe",
    "Ｋ wide",
    "\U0001f6f0 orbit",
    "long " * 900,
]

_EDGE_CASE_PAIRS = [
    (None, None),
    (None, 5),
    (5, None),
    (0, 0),
    (700_000, 1_300_000),
    (0, 1_300_000),
    (700_001, 5),
    (-1, 5),
    (-9999, -9999),
    (MAX_BIGINT, MAX_BIGINT),
    (-MAX_BIGINT - 1, 2**40),
]

_EDGE_CASE_POSITIONS = [
    (51.5, None),
    (None, -0.1),
    (math.nan, 0.0),
    (51.5, math.nan),
    (math.inf, -math.inf),
    (0.0, 0.0),
    (-0.0, 0.0),
    (1e300, -1e300),
    (-0.1413, 51.5402),
    (51.5402, -0.1413),
    (LONDON.north, LONDON.west),
    (LONDON.south, LONDON.east),
    (51.6929, -0.5114),
    (51.69191, 0.0),
]

_BAD_BODIES = [
    None,
    "",
    "null",
    "<html>busy</html>",
    '{"status":"error"}',
    '{"status":"OK","latitude":51,"longitude":0}',
    '{"status":"ok","latitude":51}',
    '{"status":"ok","latitude":"NaN","longitude":0}',
    '{"status":"ok","latitude":51,"longitude":0',
    '{"status":"ok","latitude":51,"longitude":0} more',
    '[{"status":"ok","latitude":51,"longitude":0}]',
]

_EDGE_CASE_LINES = [
    None,
    "",
    " ",
    HEADER,
    f" {HEADER}",
    ",1,2,3",
    "1,2,3",
    "1,2,3,4,",
    "1;2;3;4",
    "2,,,",
    " +02 , 7 , -0.9 , 5.999 ",
    "3,1,5e3,1",
    "3,1.5,1,1",
    "3,1,1.,1",
    "3,1,.5,1",
    "3,1,1,1\n",
    "3,\t1,1,1",
    "3,1,٣,1",
    "3,1,1 1,1",
    "3,1,1,1",
    "9" * 18 + ",1,-" + "9" * 18 + "." + "9" * 40 + ",1",
    "9" * 19 + ",1,1,1",
]

_FENCES = [
    ("London", LONDON.north, LONDON.south, LONDON.west, LONDON.east),
    (None, LONDON.north, LONDON.south, LONDON.west, LONDON.east),
    ("Yard", 51.5403, 51.5401, -0.1414, -0.1412),
    ("On cell edges", 54.0, 51.5, -2.0, 0.0),
    ("Country", 61.0, 49.0, -9.0, 2.0),
    ("Everything", math.inf, -math.inf, -math.inf, math.inf),
    ("Far out", 1e301, 1e299, -1e301, -1e299),
    ("Ocean", -10.0, -20.0, -30.0, -20.0),
    ("Inverted", 51.0, 52.0, -1.0, 1.0),
    ("Flat", 51.5, 51.5, -1.0, 1.0),
    ("Date line", 54.0, 50.0, 170.0, -170.0),
    ("Draft", None, 50.0, -1.0, 1.0),
    ("Draft", math.nan, 50.0, -1.0, 1.0),
]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Generate deterministic rows for every input table."""
    generator = _RandomDataGenerator(7)
    return {
        "device_groups": [
            (index - 2, name)
            for index, name in enumerate(EDGE_CASE_NAMES + ["Spare"] * 9)
        ],
        "devices": [(device_id, generator.group()) for device_id in range(-2, 70)],
        "captures": generator.captures(),
        "capture_uploads": generator.uploads(),
        "capture_lines": generator.lines(),
        "lookup_replies": generator.replies(),
        "position_fixes": [
            (
                fix_id,
                *generator.pair(),
                *generator.position(),
                generator.choice([None, at(0), at(60)]),
            )
            for fix_id in range(120)
        ],
        "geofences": [(fence_id, *fence) for fence_id, fence in enumerate(_FENCES)],
    }


class _RandomDataGenerator(random.Random):
    def group(self) -> int | None:
        return 1 if self.random() < 1 / 3 else self.choice([None, 999, *range(-2, 24)])

    def device(self) -> int | None:
        return (
            1
            if self.random() < 1 / 3
            else self.choice([None, 998, MAX_BIGINT, *range(-2, 60)])
        )

    def pair(self) -> tuple:
        random_value = self.random()
        if random_value < 1 / 3:
            return CAMDEN
        if random_value < 0.45:
            return self.choice(_EDGE_CASE_PAIRS)
        easting, northing = self.choice([CAMDEN, GREENWICH, LEEDS, CARDIFF])
        offsets = [0, 3, 4, 6, 8, 10, 11, 50, 101]
        return easting + self.choice(offsets), northing + self.choice(offsets)

    def position(self) -> tuple:
        typical_position = self.choice(
            [(None, None), (53.797, -1.546), (51.481, -3.182)]
        )
        return (
            typical_position
            if self.random() < 0.7
            else self.choice(_EDGE_CASE_POSITIONS)
        )

    def captures(self) -> list[tuple]:
        ids = [-MAX_BIGINT - 1, MAX_BIGINT, *range(-10, 1800, 3)]
        self.shuffle(ids)
        return [
            (capture_id, self.device(), *self.pair(), *self.position())
            for capture_id in ids
        ]

    def uploads(self) -> list[tuple]:
        bad_timestamps = [
            None,
            datetime(1969, 12, 31, 23, 30, tzinfo=UTC),
            at(-500_000),
        ]
        uploads = []
        for upload_id in range(-5, 400):
            captured_at = at(30 * self.randrange(40))
            captured_at = (
                captured_at if self.random() < 0.9 else self.choice(bad_timestamps)
            )
            received_at = at(self.choice([0, 60, 600, 1439.99, 1440, 2000, 9000]))
            capture_id = self.randrange(-10, 250)
            uploads.append(
                (
                    upload_id,
                    capture_id,
                    self.device(),
                    *self.pair(),
                    captured_at,
                    received_at,
                )
            )
        uploads += self.choices(uploads, k=40) + [uploads[9]] * 200
        self.shuffle(uploads)
        return uploads

    def lines(self) -> list[tuple]:
        valid_lines = [
            f"{self.choice([7, self.randrange(90)])},1,529000,184000"
            for _ in range(150)
        ]
        lines = enumerate(_EDGE_CASE_LINES + valid_lines + _EDGE_CASE_LINES, start=-3)
        return [
            (line_id, f"export_{line_id // 50}.csv", line) for line_id, line in lines
        ]

    def replies(self) -> list[tuple]:
        replies = []
        for reply_id in self.sample(range(-10, 5000), 1200):
            position = {
                "latitude": self.uniform(51, 52),
                "longitude": str(self.uniform(-1, 1)),
            }
            valid_body = json.dumps({"status": "ok", **position})
            body = valid_body if self.random() < 0.4 else self.choice(_BAD_BODIES)
            status = self.choice([200, 200, 200, 200, 399, 600, -1, 400, 599, None])
            elapsed_ms = self.choice([None, 2**31 - 1, self.randrange(900)])
            pair = self.pair()
            if None not in pair:
                replies.append(
                    (
                        reply_id,
                        *pair,
                        at(7.5 * self.randrange(400)),
                        status,
                        elapsed_ms,
                        body,
                    )
                )
        return replies
