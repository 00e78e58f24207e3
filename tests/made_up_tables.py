"""Small synthetic test datasets that cover as many edge cases as possible."""

import itertools
import random
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from linkrank.sources.tables import SCHEMAS

MAX_ID = 2**63 - 1
MIN_ID = -(2**63)
BASE_TIME = datetime(2024, 1, 1, tzinfo=timezone.utc)

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "BOOLEAN": pa.bool_(),
    "DATE": pa.date32(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}

_ACCOUNT_IDS = [*range(60), -7, MAX_ID, MIN_ID, 2**53, 2**53 + 1]
_UNKNOWN_IDS = [900, 901, 902]
_ISOLATED_IDS = [800, 801]
_TOPICS = ["games", "Games", "games ", "", "café", "cafe\u0301", None]

# Synthetic input lines, most of them intentionally malformed.
_ADJACENCY_LINES = [
    *["", "", ":", "::", "8:9", "8:9:", "a:1:0.1", " 5:1:0.1", "5７::0.1", "-::0.1"],
    *[
        "70:x:0.1",
        "70:1, 2:0.1",
        "70:1.0:0.1",
        "70:+:0.1",
        "70:1-2:0.1",
        f"70:{2**63}:0.1",
    ],
    *[
        "71::NaN",
        "71::Infinity",
        "71::1e999",
        "71::0,5",
        "71::1d",
        "71::0x1p3",
        "71::.",
        "71::1 ",
    ],
    *[f"{2**63}::0.1", f"{MAX_ID}:{MIN_ID}:.5", f"{MIN_ID}:,:1.", "-1000:1:-2.5E-2"],
    *[
        "007:1,,2,:+1e-3:extra:fields",
        "+7:3:0.25",
        "0" * 30 + "72:+0001,-0:0.125",
        "0::0.01",
    ],
    *["1000:1,1,1000:0.02", "1000:2:0.03", "2000::0.04", "\ufeff73:1:0.1"],
    *["3:4,5:0.5"] * 12,
]
_FOLLOW_LINES = [
    *[
        "",
        "follower,followee",
        "1",
        "1,",
        ",2",
        "1,2,3",
        "1,2,",
        "1\t2",
        "\t1,2",
        "\\N,2",
        "1,2.0",
    ],
    *[
        " 1 , 2 ",
        "01,+2",
        "-3,-3",
        "1 1,2",
        f"{2**63},1",
        f"{MAX_ID},{MIN_ID}",
        "1,\u00a02",
    ],
    *["2,3"] * 12,
]
_RANK_LINES = [
    *[
        "",
        "(1,0.5",
        "1,0.5",
        "(1,0.5)(2,0.5)",
        "(1, 0.5)",
        "(null,0.5)",
        "(1,NaN)",
        "(1,0.5,2)",
    ],
    *[
        "(0,0.0)",
        "(-0,0.3)",
        "(01,2.5E-1)",
        "(90,-0.0)",
        "(91,0.0)",
        f"({MIN_ID},-1)",
        "(,)",
    ],
]


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Write every table in SCHEMAS as Parquet. Tables that are not provided are written empty."""
    for name, ddl in SCHEMAS.items():
        fields = [column.split() for column in ddl.split(", ")]
        schema = pa.schema(
            [(field, _ARROW_TYPES[sql_type]) for field, sql_type in fields]
        )
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(pa.Table.from_pylist(rows, schema), data_dir / f"{name}.parquet")
    return str(data_dir)


def _generate_follows(rng: random.Random) -> list[tuple]:
    all_ids = _ACCOUNT_IDS + _UNKNOWN_IDS
    pairs = [
        (rng.choice(all_ids[:45] + all_ids[58:]), rng.choice(all_ids))
        for _ in range(170)
    ]
    pairs += [
        pair
        for hub in (0, 1)
        for other in range(2, 40)
        for pair in ((other, hub), (hub, other + 5))
    ]
    pairs += [(2, 3)] * 60 + [(_UNKNOWN_IDS[0], 4)] * 20 + [(5, 5), (50, 50)]
    pairs += [(None, 1), (51, None), (None, None)]
    pairs += [(src, dst) for src in range(300, 305) for dst in range(10 + src % 3, 24)]
    pairs += itertools.pairwise([6, *range(400, 412)])
    pairs += [
        (403, 405),
        (7, 500),
        *itertools.pairwise([*range(500, 509), 500]),
        (600, 601),
        (601, 600),
    ]
    boundary_times = [
        BASE_TIME - timedelta(microseconds=1),
        datetime(2023, 10, 1, tzinfo=timezone.utc),
        None,
    ]
    times = boundary_times + [
        BASE_TIME - timedelta(hours=rng.randrange(4000)) for _ in range(12)
    ]
    return [(*pair, rng.choice(times)) for pair in pairs] + [
        (8, 9, BASE_TIME.replace(year=1969))
    ]


def _generate_events(rng: random.Random) -> list[tuple]:
    minute = timedelta(minutes=1)
    hour = timedelta(hours=1)
    microsecond = timedelta(microseconds=1)
    actions = ["follow"] * 8 + ["unfollow"] * 3 + ["FOLLOW", "mute", None]
    ids = [*range(14), 902, MAX_ID, None]
    events = [
        (
            rng.choice(ids),
            rng.choice(ids),
            rng.choice(actions),
            rng.randrange(120) * 6 * hour,
        )
        for _ in range(260)
    ]
    # Bursts with gaps of exactly five minutes and just over. The first burst spans midnight.
    events += [
        (20, 30 + i % 7, "follow", 23 * hour + i * 5 * minute) for i in range(45)
    ]
    events += [
        (21, 30 + i, "follow", i * (5 * minute + microsecond)) for i in range(12)
    ]
    events += [(22, 23, "follow", 300 * hour)] * 14
    # Follow-backs at the same timestamp, after exactly three days, and just outside that window.
    for src, delay in (
        (40, timedelta()),
        (42, 72 * hour),
        (44, 72 * hour + microsecond),
    ):
        events += [
            (src, src + 1, "follow", hour),
            (src + 1, src, "follow", hour + delay),
        ]
    delays = [microsecond] * 6 + [
        24 * hour,
        24 * hour + microsecond,
        400 * hour,
        900 * hour,
    ]
    rows = [
        (
            event_id,
            src,
            dst,
            action,
            BASE_TIME + offset,
            BASE_TIME + offset + rng.choice(delays),
        )
        for event_id, (src, dst, action, offset) in enumerate(events)
    ]
    return rows + rng.sample(rows, 40) + [(-1, 1, 2, "follow", None, BASE_TIME)]


def write_edge_case_tables(data_dir: Path, seed: int = 0) -> str:
    """Write a dataset of edge cases.

    Includes hubs, duplicates, nulls, extreme IDs, cycles, dangling vertices and malformed lines.
    """
    rng = random.Random(seed)
    file_names = ["a.txt", "007", "_hidden", "", "déjà vu/50%+1=?.txt"]
    adjacency_lines = _ADJACENCY_LINES + [
        f"{vertex}:{','.join(str(rng.randrange(45)) for _ in range(vertex % 9))}:{rng.random()}"
        for vertex in range(1, 40)
    ]
    follow_lines = _FOLLOW_LINES + [
        f"{rng.randrange(15)},{rng.randrange(15)}" for _ in range(90)
    ]
    run_dates = [date(2023, 12, day) for day in (4, 11, 25)]
    rank_lines = [
        (run, f"({rng.randrange(40)},0.{rng.randrange(4)})") for run in run_dates * 45
    ]
    rank_lines += [(run, line) for run in run_dates[:2] for line in _RANK_LINES]
    rank_lines += [(date(2023, 12, 18), "(0,1.0)"), (date(2024, 1, 1), "(5,1.0)")]
    chains = [
        *itertools.pairwise([*range(140, 100, -1), 0]),
        *itertools.pairwise([1, 2, 3, 4, 2]),
    ]
    chains += [
        (5, 5),
        (6, 999),
        (7, 6),
        (0, 7),
        (MAX_ID, 0),
        *((n, 120) for n in range(10, 25)),
    ]
    signup_dates = [date(2020, 1, 1), date(2023, 9, 30), None]
    return write_tables(
        data_dir,
        accounts=[
            (
                account_id,
                rng.choice(_TOPICS),
                rng.choice([True, True, False, None]),
                rng.choice(signup_dates),
            )
            for account_id in _ACCOUNT_IDS
            + _ISOLATED_IDS
            + [*range(400, 406), 600, 601]
        ],
        follows=_generate_follows(rng),
        follow_events=_generate_events(rng),
        stored_ranks=[
            (
                vertex,
                rng.choice([None, 0.0, 0.25, 0.25, rng.random()]) if vertex else 0.5,
            )
            for vertex in _ACCOUNT_IDS[:55] + _UNKNOWN_IDS + [500, 501, MIN_ID]
        ],
        account_reviews=[
            (
                account_id,
                rng.choice([True, False, None]),
                BASE_TIME + timedelta(days=rng.randint(-9, 3)),
            )
            for account_id in _ACCOUNT_IDS[20:] + _UNKNOWN_IDS
        ],
        teleport_sets=[
            *[
                ("a", 0),
                ("a", 0),
                ("a", 55),
                ("A", 3),
                ("it's", 900),
                ("it's", 600),
                ("", 800),
            ],
            *[("nobody", None), ("strangers", 777)],
        ],
        adjacency_lines=[(rng.choice(file_names), line) for line in adjacency_lines],
        follow_lines=[(rng.choice(file_names), line) for line in follow_lines],
        rank_lines=rank_lines,
        chain_links=chains,
    )
