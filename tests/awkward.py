"""Edge-case rows for the input tables. All data, including the corrupt records, is synthetic."""

import random
from datetime import datetime, timedelta

from reelkeep import schemas

INT_MAX = 2**31 - 1
INT_MIN = -(2**31)

IDS = [f"tt999{number:04d}" for number in range(60)]
ORPHAN_IDS = [None, "", "\\N", "TT9990001", "tt9990001 ", "tt9999999"]
TYPES = ["movie"] * 9 + [
    "tvSeries",
    "tvMiniSeries",
    "Movie",
    "movie ",
    "",
    None,
    "a/b=c%",
    "007",
]
REGIONS = ["US", "US", "us", "CA", "JP", "XWW", "NA", "", None, "ZZ"]
LANGUAGES = ["en", "fr", "ja", "", None, None]
GENRES = [
    "Drama",
    "Drama,Drama",
    " Drama , War",
    "drama",
    ",",
    "",
    None,
    "Film Noir,,War",
    "\tWar",
]
YEARS = [1999, 2000, 2000, 2001, 1850, 2024, 2030, -5, 0, INT_MAX, INT_MIN + 8, None]
RUNTIMES = [90, 90, 1, 2, 0, -7, 50_000, INT_MAX, INT_MAX, INT_MIN, None]
ONE_LINE_NAMES = [
    "Night Train",
    "night  train ",
    " Night Train",
    "Night Trains",
    '"Open quote',
    '"Quoted"',
    'a, "b", c',
    "back\\slash\\",
    '\\"',
    "# hash",
    "Cafe\u0301",
    "Café",
    "\U0001f3ac\U0001f3a5\U0001f39e",
    "\uffee last in the basic plane",
    "\U00020000\U00020001\U00020002\U00020003",
    "İstanbul",
    "ΟΔΟΣ",
    "\ufeffmarked",
    "\x00nul\x00",
    "line\u2028separator",
    "null",
    "NA",
    "1984",
    "\\N",
    "",
    "   ",
    "very long " * 4000,
]
NAMES = [*ONE_LINE_NAMES, None, "two\nlines", "two\r\nlines", "return\r", "tab\tinside"]
INTEGER_FIELDS = [
    "1",
    "0",
    "2",
    "+1",
    "-0",
    "007",
    " 5",
    "5 ",
    "7.0",
    "1e3",
    "٣",
    "ten",
    "",
]
INTEGER_FIELDS += [
    "\\N",
    "-",
    str(INT_MAX),
    str(INT_MAX + 1),
    str(INT_MIN),
    "0" * 30 + "1",
]
TIME_FIELDS = [
    "2024-04-01T18:05:09",
    "2024-03-10T02:30:00",
    "2024-02-29T23:59:59",
    "1500-01-01T00:00:00",
    "9999-12-31T23:59:59",
    "2023-02-29T00:00:00",
    "2024-04-01T24:00:00",
    "2024-04-01T18:05:60",
    "2024-4-1T18:05:09",
    "2024-04-01 18:05:09",
    "2024-04-01T18:05:09Z",
    "2024-04-01T18:05:09\n",
    "0000-01-01T00:00:00",
    "",
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate rows for all seven tables, using IDs that do not collide with the sample data."""
    rng = random.Random(seed)
    return {
        "title_basics": _with_duplicates(rng, _generate_basics(rng)),
        "title_akas": _with_duplicates(rng, _generate_akas(rng)),
        "basics_lines": _generate_lines(rng, schemas.BASICS_SCHEMA, 150),
        "akas_lines": _generate_lines(rng, schemas.AKAS_SCHEMA, 600),
        "rating_votes": _with_duplicates(rng, _votes(rng)),
        "rating_messages": _generate_messages(rng),
        "rating_updates": _with_duplicates(rng, _generate_updates(rng)),
    }


def _with_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    return rows + rng.choices(rows, k=len(rows) // 5)


def _random_row(rng: random.Random, *pools: list) -> tuple:
    return tuple(rng.choice(pool) for pool in pools)


def _generate_basics(rng: random.Random) -> list[tuple]:
    pools = (TYPES, NAMES, NAMES, [0, 1, 2019, None], YEARS, YEARS, RUNTIMES, GENRES)
    return [(title_id, *_random_row(rng, *pools)) for title_id in IDS[:50]]


def _generate_akas(rng: random.Random) -> list[tuple]:
    orderings = [1, 1, 2, 3, 3, 0, INT_MAX, INT_MIN, None]
    flags = [0, 0, 0, 1, 2, None]
    attributes = ["display", "", None]
    pools = (
        IDS[5:] + ORPHAN_IDS,
        orderings,
        NAMES,
        REGIONS,
        LANGUAGES,
        attributes,
        attributes,
        flags,
    )
    return [_random_row(rng, *pools) for _ in range(700)]


def _generate_lines(
    rng: random.Random, columns: schemas.StructType, count: int
) -> list[tuple]:
    pools = [
        INTEGER_FIELDS if c.dataType == schemas.INT else ONE_LINE_NAMES for c in columns
    ]
    pools[0] = IDS + ORPHAN_IDS[1:]
    if "titleType" in columns.names:
        pools[1] = ["movie", "movie", "short", "\\N"]
    header = "\t".join(columns.names)
    lines = [
        header.upper(),
        header,
        "",
        " \t ",
        "\t" * 8,
        "\u3000",
        "tt9990001" + "\t" * 25_000,
    ]
    for _ in range(count):
        num_fields = len(columns) + rng.choice([0] * 9 + [-5, -1, 1])
        lines.append("\t".join(_random_row(rng, *pools, ["", "extra"])[:num_fields]))
    locations = [
        ("z-awkward.tsv", line_number) for line_number in range(1, len(lines) - 2)
    ]
    locations += [("z-without-header.tsv", line_number) for line_number in (2, 3, 7)]
    return [
        (n, *location, line)
        for n, (location, line) in enumerate(zip(locations, lines, strict=True))
    ]


def _random_timestamp(rng: random.Random) -> datetime:
    """Return a random timestamp, usually on a 15-minute grid near the US spring DST transition."""
    start = rng.choice([datetime(2024, 3, 9, 20)] * 9 + [datetime(1969, 12, 31, 20)])
    return start + timedelta(
        minutes=15 * rng.randrange(130), seconds=rng.choice([0, 0, 0, 1])
    )


def _votes(rng: random.Random) -> list[tuple]:
    title_ids = IDS[:1] * 30 + IDS + ORPHAN_IDS
    ratings = [*range(1, 11), 0, 11, INT_MAX, None]
    voter_ids = [-(2**63), 2**63 - 1, None, *range(-2, 12), *[1] * 8]
    votes = []
    for event_id in range(-50, 900):
        event_time = _random_timestamp(rng)
        delay = timedelta(
            seconds=rng.choice([0, 0, -60, 86_400, 86_401, 3_000_000, -5_000_000])
        )
        values = _random_row(
            rng, title_ids, ratings, [event_time] * 19 + [None], voter_ids
        )
        votes.append((event_id, *values, event_time + delay))
    return votes


def _generate_messages(rng: random.Random) -> list[tuple]:
    event_ids = ["1", "+1", "2", "-3", str(2**63 - 1)] * 3 + [
        str(2**63),
        "1.0",
        "",
        "4\n",
    ]
    pools = (
        IDS[:12] + ORPHAN_IDS[1:],
        ["7", "10"] * 15 + INTEGER_FIELDS,
        TIME_FIELDS,
        event_ids,
    )
    payloads = ["\t".join(_random_row(rng, *pools)) for _ in range(500)]
    payloads += [
        None,
        "",
        "\t\t\t",
        "\t\t\t\t",
        '{"rating": 7}',
        *rng.choices(payloads, k=100),
    ]
    start = datetime(2024, 4, 1)
    return [
        (n, start + timedelta(hours=rng.randrange(168)), p)
        for n, p in enumerate(payloads)
    ]


def _generate_updates(rng: random.Random) -> list[tuple]:
    avg_ratings = [
        1.0,
        7.5,
        9.9,
        10.0,
        10.0,
        0.9,
        10.1,
        float("nan"),
        float("inf"),
        None,
    ]
    pools = (
        IDS[:1] * 30 + IDS + ORPHAN_IDS,
        avg_ratings,
        [1, 500, INT_MAX, 0, -1, None],
    )
    return [
        (update_id, *_random_row(rng, *pools), _random_timestamp(rng))
        for update_id in range(-20, 500)
    ]
