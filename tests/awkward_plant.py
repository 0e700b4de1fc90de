"""Synthetic plant data covering edge cases: ties, boundary values, DST transitions, nulls and orphaned foreign keys.

Timestamps and values are sampled from small discrete sets, so collisions that are rare in real data occur often.
"""

import random
import unicodedata
from datetime import UTC, datetime, timedelta

# Sessions start shortly before day, hour and range boundaries, and before DST fall-back transitions.
SESSION_BOUNDARIES = [
    datetime(2026, month, day, hour, minute, tzinfo=UTC)
    for month, day, hour, minute in [
        (10, 24, 22, 0),
        (10, 25, 1, 0),
        (10, 26, 0, 0),
        (10, 29, 18, 30),
        (11, 1, 0, 0),
        (11, 1, 6, 0),
        (11, 2, 0, 0),
        (11, 3, 5, 0),
    ]
]
STEP_SECONDS = [
    0,
    0,
    0.000001,
    5,
    5,
    10,
    10,
    10,
    15,
    15,
    15,
    29.999999,
    30,
    30,
    30.000001,
    45,
    60,
    75,
]
VALUES = [
    25,
    25,
    30,
    38,
    39,
    40,
    40.000001,
    41,
    42,
    45,
    55,
    55,
    60.25,
    0.35,
    -0.04,
    -50,
    500,
    -999,
    3276.7,
]
UNITS = ["C"] * 12 + ["°C", "c ", "F", "°F", "K", "rpm", ""]

HOT_TAG = "BELT"
ACCENTED_TAG = "INJEÇÃO"
MACHINES = [
    (HOT_TAG, 1, 1, "conveyor", "PACKER", None),
    ("PRESS", 1, 1, "press", HOT_TAG, "two\nlines"),
    ("MIXER", 1, 2, "press", "PRESS", None),
    (ACCENTED_TAG, 2, 3, None, "MIXER", None),
    ("PACKER", 2, 4, "unknown", ACCENTED_TAG, None),
    ("", None, None, "mixer", "", None),
    ("Ａ", 2, 99, "mixer", "NOWHERE", None),
    ("NEVER HEARD", 1, 1, "packer", HOT_TAG, None),
]
UNREGISTERED_TAGS = [
    "belt",
    "BELT ",
    unicodedata.normalize("NFD", ACCENTED_TAG),
    "\U0001f600",
    'it\'s "long",/' * 40,
]
SITES = [
    (1, "A", "America/New_York"),
    (2, "B", "Europe/Berlin"),
    (3, "Ç", "Asia/Kolkata"),
    (4, "D", "Mars/Olympus"),
]

# Synthetic spool lines, most of them intentionally malformed.
SPOOL_TEXTS = [
    None,
    "",
    " ",
    "time;tag;value;unit",
    "time;tag;value;unit ",
    ";;;",
    "2026-10-26T00:00:00Z;BELT;1",
    "2026-10-26T00:00:00Z;BELT;1;C;",
    "2026-10-26T00:00:00Z;;1;C",
    "2026-10-27T00:00:00Z;NEW;1;",
    "2026-10-27T00:00:00Z; ;1;C\n",
    *(
        f"{time};BELT;50;C"
        for time in [
            "2026-10-27T10:00:00",
            "2026-10-27 10:00:00Z",
            "2026-10-27T10:00Z",
            "2026-10-27T10:00:00z",
            "2026-10-27T10:00:00Z\n",
            "2026-10-27T24:00:00Z",
            "2026-10-27T10:60:00Z",
            "2026-10-27T10:00:60Z",
            "2026-02-29T10:00:00Z",
            "2026-13-01T10:00:00Z",
            "0000-01-01T10:00:00Z",
            "2026-10-27T10:00:00.Z",
            "2026-10-27T10:00:00.5Z",
            "2026-10-27T10:00:00.123456-00:00",
            "2026-10-27T10:00:00.1234567Z",
            "2026-10-27T10:00:00+18:00",
            "2026-10-27T10:00:00-18:00",
            "2026-10-27T10:00:00+18:01",
            "2026-10-27T10:00:00+05:60",
            "2026-10-27T10:00:00+0530",
            "2026-10-27T15:30:00.5+05:30",
            "2026-10-27T1٠:00:00Z",
            "2024-02-29T10:00:00Z",
        ]
    ),
    *(
        f"2026-10-28T00:00:{second:02}Z;PRESS;{value};C"
        for second, value in enumerate(
            [
                "NaN",
                "1,5",
                " 1",
                "1.",
                ".5",
                "+1",
                "1e3",
                "-0.5",
                "1\n",
                "1.1234567",
                "9" * 12,
                "9" * 13,
                "007",
            ]
        )
    ),
]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    tags = [machine[0] for machine in MACHINES[:-1]] + UNREGISTERED_TAGS

    def pick_time() -> datetime:
        return rng.choice(SESSION_BOUNDARIES) + timedelta(
            seconds=5 * rng.randint(-60, 60)
        )

    def pick_end(start: datetime) -> datetime | None:
        seconds = rng.choice(
            [
                None,
                -30,
                0,
                15,
                45,
                120,
                300,
                900,
                86_400,
                5 * 86_400,
                3000 * 365 * 86_400,
            ]
        )
        return None if seconds is None else start + timedelta(seconds=seconds)

    def pick_tag() -> str:
        return rng.choice([HOT_TAG, rng.choice(tags)])

    readings = [
        row
        for tag in tags
        for ts in SESSION_BOUNDARIES
        for row in _generate_session_readings(rng, tag, ts)
    ]
    readings += [rng.choice([row for row in readings if row[1] == HOT_TAG])] * 130
    readings += [(SESSION_BOUNDARIES[0], "ONCE", 50, "C")] + [
        (SESSION_BOUNDARIES[1], "ONE INSTANT", v % 3, "C") for v in range(45)
    ]
    latest_time = max(row[0] for row in readings) + timedelta(seconds=31)
    readings += [
        (latest_time, tag, value, "C")
        for tag in ("Ａ", "\U0001f600")
        for value in (25, 55, 55)
    ]
    rng.shuffle(readings)

    arrivals = [(pick_time(), pick_tag(), rng.choice(VALUES), "C") for _ in range(60)]
    arrivals += [
        (time, tag, rng.choice([value, 44]), unit)
        for time, tag, value, unit in rng.sample(readings, 30)
    ]
    for value in rng.choices([25, 55], k=40):
        time = latest_time + timedelta(minutes=rng.choice([-60, -10, 0, 0, 10, 50, 60]))
        arrivals.append((time, rng.choice([HOT_TAG, "ONCE", "NEW"]), value, "C"))
    arrival_ids = rng.sample(range(1000), len(arrivals))

    orders = [
        (
            n,
            pick_tag(),
            None,
            rng.choice([None, *[start := pick_time()] * 6]),
            pick_end(start),
            rng.choice([None, 0, 2.5]),
        )
        for n in range(50)
    ]
    quantities = [None, -5, 0, 3, 2**31 - 1]
    reports = [
        (
            n,
            rng.randrange(55),
            pick_time(),
            rng.choice(quantities),
            rng.choice(quantities),
        )
        for n in range(150)
    ]
    reasons = [
        None,
        "",
        " ",
        "jam",
        " JAM ",
        "Overheat",
        "cleaning",
        "unreported",
        "ÉTAPE",
    ]
    planned_flags = [None, False, True]
    arrival_lines = [
        f"{time.isoformat()};{tag};{value};{unit}"
        for time, tag, value, unit in arrivals[:90]
    ]
    return {
        "sensor_readings": readings,
        "reading_arrivals": [
            (n, rng.choice([1, 2, 5]), pick_time(), *row)
            for n, row in zip(arrival_ids, arrivals)
        ],
        "spool_lines": [
            (n, f"file-{n % 3}.txt", text)
            for n, text in enumerate(SPOOL_TEXTS + arrival_lines)
        ],
        "machines": MACHINES,
        "sites": SITES,
        "threshold_changes": [
            (
                n,
                pick_tag(),
                changed_at,
                rng.choice([None, None, 40, 45, -1]),
                rng.choice([None, None, 30, 10, 0, 75]),
            )
            for n, changed_at in enumerate(
                rng.choices([pick_time() for _ in range(30)], k=70)
            )
        ],
        "work_orders": orders,
        "production_reports": reports + rng.choices(reports, k=40),
        "downtime_notes": [
            (
                n,
                pick_tag(),
                start := pick_time(),
                pick_end(start),
                rng.choice(reasons),
                rng.choice(planned_flags),
                remark,
            )
            for n, remark in enumerate(
                rng.choices([None, " ", "belt JAM", "quente demais"], k=70)
            )
        ],
        "shift_calendar": [
            (
                n,
                rng.choice([1, 2, 99]),
                "early",
                start := pick_time(),
                pick_end(start) or start,
            )
            for n in range(30)
        ],
        "events": [
            (
                n // 2,
                rng.choice([None, *[pick_time()] * 5]),
                rng.choice([None, 1, 2, -3]),
                "view",
                value,
                None,
            )
            for n, value in enumerate(
                rng.choices([None, float("nan"), 40.0, 55.0, 20.0], k=300)
            )
        ],
    }


def _generate_session_readings(
    rng: random.Random, tag: str, boundary: datetime
) -> list[tuple]:
    """Generate readings around ``boundary``. Depending on the session, the value changes rarely or up to every step."""
    time = boundary - timedelta(seconds=15 * rng.randint(0, 14))
    n_readings = (
        rng.randint(45, 70)
        if tag in (HOT_TAG, "PRESS")
        else rng.choice([0, 1, 2, 12, 25, 35, 35])
    )
    change_probability = rng.choice([0.08, 0.3, 1])
    value, rows = rng.choice(VALUES), []
    for _ in range(n_readings):
        rows.append((time, tag, value, rng.choice(UNITS)))
        time += timedelta(seconds=rng.choice(STEP_SECONDS))
        value = rng.choice(VALUES) if rng.random() < change_probability else value
    return rows
