"""A small synthetic test dataset of edge cases and malformed records.

Timestamps lie within a microsecond of a coarse grid, so ties and exact boundary values are common,
and some fall in a daylight saving gap. Keys are skewed: one lead, one agent and one event id each
account for about a third of their table, and the hot lead has many overlapping versions.
"""

import csv
import io
import json
import random
from datetime import datetime, timedelta

from reachmark.functions.csv_lines import HEADER, MISSING_TOKENS
from reachmark.functions.events import ACCEPT, EVENT_TYPES, INVITE
from reachmark.functions.times import MAX_TIMESTAMP, EPOCH
from reachmark.schemas import EVENT_FIELDS

START = datetime(2024, 1, 24, 2)
CURSOR = datetime(2024, 2, 20, 2)

# The last two ids sort in opposite orders by code point and by UTF-16 code unit.
LEADS = [f"lead-{i}" for i in range(70)] + [" ", "0", "Lead-1", "Ａ", "\U0001f600"]
CAMPAIGNS = [
    "spring",
    "Spring",
    "spring ",
    "café",
    "café",
    'a, "b"',
    "back\\slash",
    "#1",
]
TYPES = [*EVENT_TYPES * 4, *[INVITE, ACCEPT] * 4, None, "", "invite_sent", "GHOSTED "]
SEGMENTS = ["Sales", "sales", "Design", "Unknown", None]
RUNS = [f"run-{i}" for i in range(12)]


class EdgeCaseTableGenerator:
    """Generate the edge-case tables from a random seed."""

    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)

    def all(self) -> dict[str, list]:
        """Return the rows of every table, keyed by table name."""
        dim_lead = self.dim_lead()
        return {
            "event_feed": self.event_feed(),
            "landing_lines": self.landing_lines(),
            "lead_changes": self.lead_changes(),
            "stg_events": self.stg_events(),
            "dead_letters": self.dead_letters(),
            "load_runs": self.load_runs(),
            "load_cursors": [
                ("event_ingestion", CURSOR, CURSOR),
                ("other", MAX_TIMESTAMP, CURSOR),
            ],
            "fct_agent_events": self.facts(dim_lead),
            "dim_lead": dim_lead,
            "dim_campaign": [
                (key, CAMPAIGNS[key], "same name", None) for key in range(5)
            ],
            "dim_agent": [
                (2, "busy", "1+ Year", 3, 2),
                (3, "paused", "<1 Month", 0, 0),
                (4, None, None, None, None),
                (5, "negative", "1+ Year", -1, -1),
                (9, "idle", "1+ Year", 30, 60),
            ],
            "campaign_costs": self.campaign_costs(),
            "agent_restrictions": self.agent_restrictions(),
        }

    def pick(self, *options):
        return self.random.choice(options)

    def hot_or(self, hot_key, other_key):
        return hot_key if self.random.random() < 1 / 3 else other_key

    def time(self) -> datetime:
        offset = timedelta(
            days=self.random.randrange(48), hours=self.pick(-2, 0, 0, 10)
        )
        return START + offset + timedelta(microseconds=self.pick(0, 0, 0, 1, -1))

    def event(self, missing: tuple = (None, "")) -> list:
        fields = [
            self.hot_or("id-0", f"id-{self.random.randrange(1500)}"),
            self.pick(*[self.time()] * 40, EPOCH, EPOCH - timedelta(days=1), CURSOR),
            self.hot_or("test-lead", self.pick(*LEADS)),
            self.pick(*CAMPAIGNS, None, ""),
            self.pick(*TYPES),
        ]
        for i, missing_values in enumerate([missing, missing[:1], missing]):
            if missing_values and self.random.random() < 0.06:
                fields[i] = self.pick(*missing_values)
        return fields

    def with_copies(self, rows: list) -> list:
        rows = rows + self.random.choices(rows, k=len(rows) // 5)
        return self.random.sample(rows, len(rows))

    def event_feed(self) -> list:
        events = self.with_copies([self.event() for _ in range(700)])
        delays = (-3, 0, 0, 0, 0, 4, 5, 20)
        delivered = [
            (
                max(event[1] or START, START).date()
                + timedelta(days=self.pick(*delays)),
                *event,
            )
            for event in events
        ]
        delivered.sort(key=lambda row: row[0])
        rows = [(7 * i - 50, *row) for i, row in enumerate(delivered)]
        return self.random.sample(rows, len(rows))

    def landing_lines(self) -> list:
        bad_times = (
            "2024-02-30 10:00:00",
            "2024-02-01T10:00:00",
            "2024-02-01 24:00:00",
            "soon",
        )
        lines = []
        for _ in range(400):
            fields = self.event(missing=(None, *MISSING_TOKENS, "NA "))
            fields[1] = self.pick(*[fields[1]] * 20, *bad_times)
            buffer = io.StringIO()
            csv.writer(
                buffer, quoting=self.pick(csv.QUOTE_MINIMAL, csv.QUOTE_ALL)
            ).writerow(fields)
            line = buffer.getvalue().removesuffix("\r\n")
            corrupt = (
                line[:-9],
                line + ",extra",
                line.replace(",", ";"),
                f'x"{line}',
                "",
                HEADER,
            )
            lines.append(self.pick(*[line] * 25, *corrupt))
        files = ("a.csv", "b c.csv", "_hidden.csv", "x=1/y%20.csv")
        return [
            (i, self.pick(*files), line)
            for i, line in enumerate(self.with_copies(lines))
        ]

    def lead_changes(self) -> list:
        leads = (*LEADS, "unknown-1", "unknown-2", "", None)
        changes = [
            (
                i,
                self.hot_or("test-lead", self.pick(*leads)),
                self.pick(*SEGMENTS),
                self.pick(*[self.time() + timedelta(days=20)] * 20, None),
            )
            for i in range(400)
        ]
        return self.with_copies(changes)

    def stg_events(self) -> list:
        return [
            (f"id-{i}", *self.event(missing=())[1:], self.pick(*RUNS[2:]), self.time())
            for i in range(1200, 1600)
        ]

    def dead_letters(self) -> list:
        payloads = []
        for _ in range(200):
            record = dict(
                zip(EVENT_FIELDS, self.event(missing=(float("nan"), None, "", 7)))
            )
            record["campaign_id"] = self.pick(
                *CAMPAIGNS, "NaN", ': NaN, "', 3, {"id": "x"}, ""
            )
            text = json.dumps(record, default=str, ensure_ascii=self.pick(True, False))
            corrupt = (
                text[:-1],
                text[:40],
                text + "}",
                text + text,
                f"[{text}]",
                "null",
                "",
            )
            payloads.append(self.pick(*[text] * 20, f" {text}\n", *corrupt))
        reasons = ("Missing lead_id", "Malformed row")
        return [
            (
                f"letter-{i}",
                self.pick(*RUNS[2:]),
                payload,
                self.pick(*reasons),
                self.time(),
            )
            for i, payload in enumerate(self.with_copies(payloads))
        ]

    def load_runs(self) -> list:
        return [
            {
                "run_id": run_id,
                "feed_name": self.pick("event_ingestion", "Event_Ingestion"),
                "start_time": START + timedelta(days=self.pick(0, 1)),
                "end_time": self.pick(
                    self.time(), START - timedelta(seconds=0.5), None
                ),
                "rows_read": self.pick(0, 90),
                "rows_inserted": self.pick(0, 0, 40),
                "rows_rejected": self.pick(0, 0, 5),
                "status": self.pick(
                    "SUCCESS", "SUCCESS", "FAILED", "RUNNING", "success"
                ),
                "error_msg": self.pick(None, "", "two\nlines"),
            }
            for run_id in RUNS[:-1]
        ]

    def campaign_costs(self) -> list:
        rows = [
            (
                i,
                self.hot_or(1, self.pick(0, 2, 3, 88, None)),
                self.pick(*[self.time().date()] * 10, None),
                self.pick(250, 40, 0, -300, None),
                self.pick(0, 90, 500, None, None, None),
            )
            for i in range(150)
        ]
        return self.with_copies(rows)

    def agent_restrictions(self) -> list:
        types = (
            "WARNED",
            "WARNED",
            "RESTRICTED",
            "BANNED",
            "LIFTED",
            "warned",
            "BANNED ",
            None,
        )
        notices = [
            (
                self.hot_or(2, self.pick(1, 4, 6, 8, None)),
                self.pick(*types),
                self.time(),
            )
            for _ in range(60)
        ]
        rows = self.with_copies([*notices, (1, "BANNED", None)])
        return [(i, *notice) for i, notice in enumerate(rows)]

    def dim_lead(self) -> list:
        versions = []
        for lead in ["test-lead", *LEADS[5:]]:
            count = 200 if lead == "test-lead" else self.pick(1, 1, 2, 4)
            starts = sorted({self.time() for _ in range(count)})
            for start, next_start in zip(starts, [*starts[1:], MAX_TIMESTAMP]):
                random_end = start + timedelta(hours=self.pick(-1, 0, 10, 72))
                end = self.pick(next_start, next_start, random_end)
                is_current = self.pick(*[next_start == MAX_TIMESTAMP] * 4, True, False)
                versions.append((lead, self.pick(*SEGMENTS), start, end, is_current))
        self.random.shuffle(versions)
        return [(key, *version) for key, version in enumerate(versions, start=-3)]

    def facts(self, dim_lead: list) -> list:
        hot = [version[0] for version in dim_lead if version[1] == "test-lead"]
        cold = [version[0] for version in dim_lead if version[1] != "test-lead"]
        rows = []
        for i, event_num in enumerate(self.random.sample(range(1400), 1400)):
            event_ts = self.pick(
                *[self.time()] * 60, datetime(2023, 11, 20), datetime(2025, 1, 1)
            )
            rows.append(
                {
                    "event_sk": i * 5000 - 10_000,
                    "event_id": f"id-{event_num}",
                    "date_sk": int(
                        self.pick(*[event_ts] * 30, self.time()).strftime("%Y%m%d")
                    ),
                    "lead_sk": self.hot_or(
                        self.pick(*hot), self.pick(*cold, *[None, 9000] * 4)
                    ),
                    "campaign_sk": self.pick(*list(range(5)) * 3, None, 77),
                    "agent_sk": self.hot_or(2, self.pick(*[1, 3, 4, 5, 6] * 40, 7)),
                    "event_type": self.pick(*TYPES),
                    "event_timestamp": event_ts,
                }
            )
        return rows
