"""Small input tables covering the edge cases that the jobs must handle.

All accounts, contacts and malformed lines are synthetic test data.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pyarrow.parquet as pq

from hopspan.sources.tables import SCHEMAS
from tests.support import make_arrow_table

EDGE_CASE_IDS = [
    *(
        "ann",
        "anna",
        "Ann",
        " ann",
        "ann ",
        "",
        " ",
        "1",
        "12",
        "7",
        "007",
        "null",
        "#ann",
    ),
    *("a,b", "a,2", "x:y", 'say "hi"', "back\\slash", "tab\tbed", "long" * 250),
    *("\N{LATIN SMALL LETTER E WITH ACUTE}", "e\N{COMBINING ACUTE ACCENT}"),
    *("\N{SEEDLING}", "\N{FULLWIDTH LATIN SMALL LETTER Z}"),
]
USER_IDS = EDGE_CASE_IDS + [f"user{number}" for number in range(96)]
SERVICE_IDS = ["svc.big", "svc.small", "svc.idle"]

# Daylight saving time starts in New York on this date: 02:00 jumps to 03:00.
DST_TRANSITION = datetime(2025, 3, 9, 1, 30)


def write_tables(data_dir, tables):
    """Write all input tables to ``data_dir`` as Parquet; any missing from ``tables`` are empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def generate_edge_case_tables(seed=1):
    generator = _TableGenerator(seed)
    friendships = generator.friendships()
    return {
        "friendships": friendships,
        "friendship_changes": generator.changes(friendships),
        "alias_links": generator.aliases(),
        "contacts": generator.contacts(),
        "members": generator.members(),
        "service_accounts": [(service, "alerts") for service in SERVICE_IDS],
        "distance_reports": generator.reports(),
        "pair_requests": generator.requests(),
        "watchlists": generator.watchlists(),
        "edge_lines": generator.lines(),
        "lineitem": generator.order_lines(),
        "account_reviews": [
            (v, generator.pick(True, False, None), generator.time())
            for v in USER_IDS[::2]
        ],
        "friend_invites": [
            (
                n,
                generator.pick(*USER_IDS),
                generator.someone(),
                generator.time(),
                generator.pick(True, False, None),
            )
            for n in range(60)
        ],
    }


class _TableGenerator:
    def __init__(self, seed):
        self.random = random.Random(seed)

    def pick(self, *options):
        return self.random.choice(options)

    def someone(self):
        return self.pick(
            *USER_IDS, *USER_IDS[:8], "svc.big", "svc.small", None, None, None
        )

    def time(self):
        return datetime(2025, 1, 1) + timedelta(days=self.random.randrange(95))

    def with_copies(self, rows):
        rows = rows + self.random.sample(rows, len(rows) // 8)
        return self.random.sample(rows, len(rows))

    def friendships(self):
        edges = [(self.someone(), self.someone()) for _ in range(125)]
        edges += [("svc.big", v) for v in USER_IDS[::5]]
        edges += [(src, v) for src in ("twin1", "twin2") for v in USER_IDS[40:49]]
        edges += [(src, v) for src in ("twin3", "twin4") for v in ("ann", "user1")]
        edges += [
            ("loner", "loner"),
            ("half", None),
            (None, None),
            ("line\nbreak", "user3"),
        ]
        return self.with_copies(edges) + [("anna", "ann"), ("ann", "anna")] * 40

    def changes(self, friendships):
        pairs = self.random.sample(friendships, 20) + [
            ("newcomer", "user5"),
            ("user6", "user6"),
        ]
        pairs += [(self.someone(), self.someone()) for _ in range(15)]
        timestamps = [self.time() for _ in range(4)] + [
            datetime(2025, 2, 1),
            datetime(2025, 4, 1),
        ]
        change_types = ("add", "remove") * 4 + ("ADD", "mute", None)
        rows = [
            (
                n,
                *self.random.sample(pair, 2),
                self.pick(*change_types),
                self.pick(*timestamps),
                self.time(),
            )
            for n, pair in enumerate(self.random.choices(pairs, k=90))
        ]
        return self.with_copies(rows)

    def aliases(self):
        edges = [(f"dev-{n}", f"dev-{n + 1}") for n in range(9)] + [("user9", "dev-4")]
        edges += [(self.someone(), self.someone()) for _ in range(35)] + [
            ("loner", "loner")
        ]
        return self.with_copies(edges)

    def contacts(self):
        rows = []
        for n in range(330):
            src = self.pick("svc.big", "user2", *self.random.sample(USER_IDS, 4))
            dst = self.someone()
            if rows and rows[-1][2] is not None and n % 3 == 0:
                src, dst = rows[-1][2], rows[-1][1]
            sent_at = self.pick(
                self.time(), DST_TRANSITION + timedelta(minutes=5 * (n % 12))
            )
            delay = timedelta(hours=self.pick(0, 0, 0, 1, 24, 24.001, 300, -2, -1200))
            rows.append(
                (n, src, dst, "chat", sent_at if n % 17 else None, sent_at + delay)
            )
        return self.with_copies(
            rows + [(-1, "loner", "loner", None, DST_TRANSITION, DST_TRANSITION)]
        )

    def members(self):
        hobbies = ["chess", "Chess", "rowing", "baking", "birding", None]
        rows = [
            (
                user_id,
                self.pick(
                    *["active"] * 8, "closed", "dormant", "Active", "closed ", None
                ),
                self.pick("North", "North", "north", "South", " South", "", None),
                self.pick(1900, 1975, 1990, 2001, None),
                self.pick(
                    None,
                    [],
                    *[self.random.choices(hobbies, k=size) for size in (1, 2, 5)],
                ),
                self.pick(
                    datetime(2019, 5, 1),
                    datetime(2021, 1, 1),
                    datetime(2024, 1, 1),
                    None,
                ),
            )
            for user_id in [*USER_IDS[:-10], "loner", "half", "hermit"]
        ]
        return self.with_copies(rows)

    def reports(self):
        def random_entry():
            neighbor = self.pick(
                *USER_IDS[:10], self.someone(), self.someone(), "stranger"
            )
            distance = self.pick(0, 1, 2, 2, 3, 4, 5, -1, 32767, None)
            return self.pick(*[(neighbor, distance)] * 9, None)

        rows = [
            (
                n,
                self.pick(*USER_IDS[:8], self.someone(), "stranger", None),
                self.pick("stored", "stored", "Stored", "crawler", None),
                self.time(),
                self.pick(
                    None,
                    *[[random_entry() for _ in range(size)] for size in (0, 1, 6, 25)],
                ),
            )
            for n in range(70)
        ]
        return self.with_copies(rows)

    def requests(self):
        pairs = [(self.someone(), self.someone()) for _ in range(150)]
        pairs += [
            ("ann", "ann"),
            ("loner", "loner"),
            ("loner", "ann"),
            ("stranger", "stranger"),
        ]
        pairs += [pair[::-1] for pair in pairs[::4]]
        hop_limits = (None, -1, 0, 1, 2, 3, 4, 5, 6, 2**31 - 1)
        return [
            (n, *pair, self.pick(*hop_limits), self.time())
            for n, pair in enumerate(pairs)
        ]

    def watchlists(self):
        watched_ids = [self.someone() for _ in range(16)] + [
            "loner",
            "stranger",
            "ann",
            "ann",
            None,
        ]
        timestamps = (datetime(2025, 1, 1), datetime(2025, 2, 1), DST_TRANSITION, None)
        rows = [
            (self.pick("spam", "Spam", "fraud"), v, self.pick(*timestamps))
            for v in watched_ids
        ]
        return self.with_copies(rows)

    def lines(self):
        quote_free_ids = [user_id for user_id in USER_IDS if '"' not in user_id]
        templates = ["{}\t{}"] * 6 + ['"{}"\t"{}"', '{}\t"{}"', "{}\t{}\t1", "{}\t{}\t"]
        lines = [
            self.pick(*templates).format(*self.random.choices(quote_free_ids, k=2))
            for _ in range(130)
        ]
        lines += [
            "",
            "  ",
            " \t ",
            "\t",
            "# note",
            "a b",
            "a,b",
            "\tb",
            "a\t",
            '""\tb',
            "a\t\tb",
        ]
        lines += ['"tab\tbed"\tann', '"only\tone"', "loner\tloner", "src\tdst"]
        lines += [f"hub\t{user_id}" for user_id in USER_IDS[30:60]]
        rows = [
            (n, self.pick("one.tsv", "One.tsv"), line)
            for n, line in enumerate(lines, 10)
        ]
        return [(1, "clean.tsv", "src\tdst"), (2, "clean.tsv", ""), *rows]

    def order_lines(self):
        quantities = (44.0, 50.0, 50.0, 43.9, 22.0, float("nan"), None)
        return [
            (
                self.pick(0, *self.random.sample(range(60), 3)),
                self.pick(None, *range(70)),
                quantity,
            )
            for quantity in self.random.choices(quantities, k=200)
        ]
