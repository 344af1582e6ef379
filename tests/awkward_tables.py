"""Small synthetic tables for testing edge cases.

Covers timestamps on and around every boundary, key skew (one user has a third of the rows), a
heavily duplicated event, out-of-order arrivals, and nulls and look-alike values in text columns.
"""

import random
from pathlib import Path

import pyarrow.parquet as pq

from clicktide import schemas
from tests.support import T0, Event, table

USERS = ["busy"] * 5 + ["7", "07", "7 ", "", "é", "é", "\U0001f600", "Ａ", None]
TYPES = ["click"] * 10 + ["scroll", "Click", "", None]
SECTIONS = {
    "list": "catalog",
    "shoe": "item",
    "cart": "basket",
    "pay": "payment",
    "faq": "help",
    "bare": None,
}
PAGES = [*SECTIONS, *SECTIONS, "unlisted", 'a "quoted"\\\npage', "", None]
PAUSES_MS = [0, 1, 999, 1_000, 4_999, 5_000, 29_999, 30_000, 30_001, 300_000]
DELAYS_MS = [0] * 20 + [4_999, 5_000, 5_001, 12_000, 35_001, 65_000, 700_000]
BROKEN_TIMES_MS = [0, 0, -1, -60_001, 1, T0 // 1_000]
BAD_PAYLOADS = [
    None,
    "",
    "{",
    "[]",
    '{"userId":"7","x":1}',
    '{"userId":[],"timestamp":9}',
    "{}",
]


def generate_edge_case_arrivals(rng: random.Random) -> list[tuple[int, Event]]:
    """Generate (arrival time, event) pairs around midnight, sorted by arrival time."""
    arrivals = []
    for _ in range(70):
        user, page = rng.choice(USERS), rng.choice(PAGES)
        time_ms = (
            T0
            + rng.choice([-3_700_000, -60_000, 3_540_000])
            + 5_000 * rng.randrange(30)
        )
        is_burst = rng.random() < 0.4
        for _ in range(rng.randint(10, 24)):
            time_ms += rng.choice(PAUSES_MS[:4] if is_burst else PAUSES_MS)
            page = "shoe" if is_burst else rng.choice([page, *PAGES])
            event_time_ms = (
                rng.choice(BROKEN_TIMES_MS) if rng.random() < 0.02 else time_ms
            )
            event_id = rng.choice([None, *map(str, range(40))])
            event = Event(user, event_time_ms, rng.choice(TYPES), page, event_id)
            n_copies = 2 if rng.random() < 0.05 else 1
            arrivals += [
                (time_ms + rng.choice(DELAYS_MS), event) for _ in range(n_copies)
            ]
    arrivals += [
        (T0 + 300 * retry, Event("busy", T0, page="cart")) for retry in range(300)
    ]
    return sorted(arrivals, key=lambda arrival: arrival[0])


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> None:
    rng = random.Random(seed)
    arrivals = [
        (seq**2, *arrival)
        for seq, arrival in enumerate(generate_edge_case_arrivals(rng))
    ]

    def make_payload(event: Event) -> str | None:
        variants = [event.payload()] * 30 + [" " + event.payload() + " trailing"]
        return rng.choice([*variants, rng.choice(BAD_PAYLOADS)])

    def perturb_event(event: Event) -> Event:
        shifted = event._replace(time=event.time + rng.choice(PAUSES_MS))
        return rng.choice([event, shifted, event._replace(page=rng.choice(PAGES))])

    backfill = [
        (seq, *perturb_event(rng.choice(arrivals)[2]).fields(), T0)
        for seq in range(300)
    ]
    verdicts = ["human", "automated", "unclear", None]
    tables = {
        "activity_archive": (
            schemas.ARCHIVE_SCHEMA,
            [
                (seq, *event.fields(), received_ms)
                for seq, received_ms, event in arrivals
            ],
        ),
        "activity_topic": (
            schemas.TOPIC_SCHEMA,
            [
                (
                    seq,
                    USERS.index(event.user) % 4,
                    rng.choice(USERS),
                    make_payload(event),
                    received_ms,
                )
                for seq, received_ms, event in arrivals
            ],
        ),
        "activity_backfill": (schemas.BACKFILL_SCHEMA, backfill + backfill[:20]),
        "user_verdicts": (
            schemas.VERDICTS_SCHEMA,
            [
                (n, rng.choice(USERS[:-1]), rng.choice(verdicts), T0 + n % 3)
                for n in range(30)
            ],
        ),
        "site_pages": (schemas.SITE_PAGES_SCHEMA, list(SECTIONS.items())),
        # The same events, with time scaled so that 30 seconds become six hours.
        "events": (
            schemas.SHARED_EVENTS_SCHEMA,
            [
                (
                    (
                        seq % 50,
                        T0 + 720 * (event.time - T0),
                        USERS.index(event.user),
                        event.type,
                        None,
                    )
                    if event.user and event.time not in BROKEN_TIMES_MS
                    else (
                        seq,
                        rng.choice([None, event.time]),
                        rng.choice([None, 1]),
                        event.type,
                        "{}",
                    )
                )
                for seq, _, event in arrivals
            ],
        ),
    }
    for name, (schema, records) in tables.items():
        rng.shuffle(records)
        pq.write_table(table(schema, records), output_dir / f"{name}.parquet")
