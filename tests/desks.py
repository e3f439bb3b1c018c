"""Builders for small help desk test datasets. All names, remarks and malformed JSON are synthetic."""

import csv
import io
import itertools
import json
import random
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from deskpulse.sources.schemas import SCHEMAS

MONDAY = datetime(2024, 12, 30, 9)
ROSTER = {101: "Agent A", 102: "Agent B", 103: "Agent C", 104: "Agent D"}


def at(seconds: float = 0, *, days: float = 0) -> datetime:
    """Return the timestamp at the given offset from `MONDAY` (09:00)."""
    return MONDAY + timedelta(days=days, seconds=seconds)


def make_party_json(party_id: object, kind: str = "admin") -> str:
    return json.dumps({"id": party_id, "type": kind})


def rated(rating: object, remark: object = None) -> str:
    return json.dumps(
        {"rating": rating, "remark": remark, "created_at": 1735549200},
        ensure_ascii=False,
    )


def make_tags_json(*names: object) -> str:
    return json.dumps([{"type": "tag", "id": "7", "name": name} for name in names])


def make_csv_record(values: Sequence[object]) -> str:
    buffer = io.StringIO()
    csv.writer(buffer).writerow(values)
    return buffer.getvalue().removesuffix("\r\n")


class Desk:
    """Builds the input tables as lists of rows. By default, each added row is loaded later than all previous rows."""

    def __init__(self, roster: Mapping[int, str] = ROSTER) -> None:
        self.tables: dict[str, list[dict]] = {name: [] for name in SCHEMAS}
        self.tables["support_agents"] = [
            {"agent_id": agent_id, "agent_name": name}
            for agent_id, name in roster.items()
        ]
        self._sequence = itertools.count(1)

    def _load(self, table: str, row: dict) -> dict:
        sequence = next(self._sequence)
        load_metadata = {
            "_sdc_sequence": sequence,
            "_sdc_extracted_at": at(sequence),
            "_sdc_batched_at": at(sequence),
        }
        self.tables[table].append({"id": str(1000 + sequence)} | load_metadata | row)
        return self.tables[table][-1]

    def conversation(self, conversation_id: str | None, **overrides: object) -> dict:
        defaults = {
            "id": conversation_id,
            "created_at": MONDAY,
            "assignee": make_party_json(101),
            "state": "closed",
        }
        return self._load("raw_conversations", defaults | overrides)

    def event(
        self,
        conversation_id: str | None,
        kind: str | None,
        event_time: datetime | None,
        **overrides: object,
    ) -> dict:
        row = {
            "conversation_id": conversation_id,
            "part_group": kind,
            "created_at": event_time,
            "author": make_party_json("101"),
        }
        return self._load("raw_parts", row | overrides)

    def message(
        self,
        conversation_id: str | None,
        sender: str,
        event_time: datetime,
        **overrides: object,
    ) -> dict:
        author = make_party_json("c0ffee" if sender == "user" else "101", sender)
        return self.event(
            conversation_id, "Message", event_time, **{"author": author} | overrides
        )

    def work(self, event: dict, *durations: int | None) -> None:
        work_log = self.tables["agent_work_log"]
        for seconds in durations:
            work_log.append(
                {
                    "work_id": len(work_log),
                    "event_id": event["id"],
                    "active_seconds": seconds,
                }
            )

    def opening(self, opens_at: datetime, closes_at: datetime) -> None:
        interval = {
            "local_date": opens_at.date(),
            "opens_at": opens_at,
            "closes_at": closes_at,
        }
        self.tables["business_calendar"].append(interval)

    def export(self, table: str, csv_text: str) -> None:
        self.tables[table].append(
            {"record_id": len(self.tables[table]), "csv_text": csv_text}
        )

    def export_all(self) -> None:
        """Add a CSV record for every raw row."""
        for export_table, raw_table in (
            ("export_conversations", "raw_conversations"),
            ("export_parts", "raw_parts"),
        ):
            for row in self.tables[raw_table]:
                self.export(
                    export_table,
                    make_csv_record(
                        [row.get(name) for name in SCHEMAS[raw_table].names]
                    ),
                )

    def save(self, output_dir: Path) -> str:
        output_dir.mkdir(parents=True, exist_ok=True)
        for name, rows in self.tables.items():
            pq.write_table(
                pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[name])),
                output_dir / f"{name}.parquet",
            )
        return str(output_dir)


# Timestamps cluster around these values to make ties and boundary cases common: midnight, the meeting hour, week
# boundaries, and the DST transitions in Paris and New York.
_BASE_TIMES = [
    datetime(2025, 2, 3) + timedelta(days=day, hours=hour)
    for day in (0, 1, 6, 7, 8, 14, 28, 34, 35, 42, 55, 56)
    for hour in (0, 1, 2, 8, 18)
]
_OFFSETS = [
    0,
    0,
    0,
    -1e-6,
    0.4,
    0.9,
    3,
    9,
    60,
    120,
    300,
    300.5,
    301,
    483,
    1799.999999,
    1800,
    3600,
    86400,
    604800,
]

_AGENTS = [101, 101, 101, 102, 103, 105, 900]
_RATINGS = [1, 2, 3, 4, 5, 5, "4", 2.0, 3.5, 4.5, 0, -1.5, 10, "top", None]
_TAGS = [
    "Billing",
    "Billing",
    "Login",
    "Login",
    "billing",
    " Login",
    "Été",
    "E\u0301te\u0301",
    "💡",
    "\uffee",
    "a,b",
]
_EDGE_CASE_ASSIGNEES = [
    None,
    "",
    "101",
    '{"id": "102"}',
    '{"id": 101',
    "{'id': 101}",
    '{"id": 1.5}',
    "[101]",
    "null",
]
_EDGE_CASE_RATINGS = [
    "",
    "{}",
    '{"rating": 5',
    '{"rating": 4} or so',
    "5",
    '{\n  "rating": 2\n}',
]
_EDGE_CASE_TAGS = [
    None,
    "",
    "[]",
    '{"name": "Billing"}',
    '[{"name": "Login"}',
    '["x", 7, null, [], {"name": "Login"}]',
]
_EDGE_CASE_AUTHORS = [
    None,
    "",
    '{"type": "admin", "id": 102}',
    '{"id": null, "type": "user"}',
    '{"id": "101"}',
    '{"id"',
]
_REMARKS = [
    None,
    "",
    7,
    "Très lent, rien compris",
    "TRE\u0300S rapide !",
    'Dit "bientôt"\r\nl\'été 2x',
    "Très lent",
]


def make_edge_case_desk(seed: int, num_conversations: int = 260) -> Desk:
    """Generate a dataset with frequent ties, nulls, duplicate loads, corrections and malformed values."""
    rng = random.Random(seed)
    desk = Desk(ROSTER | {105: "Agent B"})

    def maybe_replace(default: object, *alternatives: object) -> object:
        return rng.choice(alternatives) if rng.random() < 0.12 else default

    def sample_time(base_time: datetime | None = None) -> datetime:
        return (base_time or rng.choice(_BASE_TIMES)) + timedelta(
            seconds=rng.choice(_OFFSETS)
        )

    def make_load_metadata(base_time: datetime) -> dict:
        delay = timedelta(hours=rng.choice([0, 1, 24, 25, 176, 400]))
        return {
            "_sdc_extracted_at": maybe_replace(sample_time(base_time), None),
            "_sdc_batched_at": sample_time(base_time) + delay,
        }

    def add_version(conversation_id: str, start: datetime) -> None:
        rating = rated(rng.choice(_RATINGS), rng.choice(_REMARKS))
        tag_names = [
            maybe_replace(rng.choice(_TAGS), "", "\t", "\u00a0", None, 5)
            for _ in range(rng.randrange(4))
        ]
        desk.conversation(
            maybe_replace(conversation_id, conversation_id, conversation_id, None),
            created_at=maybe_replace(start, None, sample_time()),
            waiting_since=rng.choice([None, sample_time()]),
            snoozed_until=rng.choice([None, sample_time(), datetime(2030, 1, 1)]),
            state=rng.choice(["open", "closed", "closed", "snoozed", "Closed", None]),
            open=rng.choice([True, False, None]),
            priority=rng.choice(
                ["priority", "not_priority", "not_priority", "Priority", None]
            ),
            assignee=maybe_replace(
                make_party_json(rng.choice(_AGENTS)), *_EDGE_CASE_ASSIGNEES
            ),
            conversation_rating=maybe_replace(
                rng.choice([rating, rating, None]), *_EDGE_CASE_RATINGS
            ),
            tags=maybe_replace(make_tags_json(*tag_names), *_EDGE_CASE_TAGS),
            **make_load_metadata(start),
        )

    def add_event(conversation_id: str, start: datetime, customer_id: str) -> None:
        agent = make_party_json(
            str(rng.choice(_AGENTS)), maybe_replace("admin", "Admin", "team")
        )
        author = rng.choice(
            [
                make_party_json(customer_id, "user"),
                make_party_json(customer_id, "user"),
                agent,
                agent,
                make_party_json("7", "bot"),
            ]
        )
        desk.event(
            maybe_replace(conversation_id, conversation_id, None, "unknown"),
            maybe_replace(
                rng.choice(["Message"] * 4 + ["Assignment", "Assignment", "Close"]),
                None,
                "",
                "message",
            ),
            maybe_replace(sample_time(start), sample_time(sample_time(start)), None),
            id=maybe_replace(
                str(rng.randrange(20 * num_conversations)),
                str(rng.randrange(20 * num_conversations)),
                None,
            ),
            author=maybe_replace(author, *_EDGE_CASE_AUTHORS),
            assigned_to=maybe_replace(
                str(rng.choice(_AGENTS)), None, "pending", make_party_json("102")
            ),
            attachments=maybe_replace(
                "[]", None, '[{"name": "a.png"}]', "[1", '{"a": 1}', "[ ]"
            ),
            **make_load_metadata(start),
        )

    for index in range(num_conversations):
        start, customer_id = sample_time(), f"c{rng.randrange(12)}"
        for _ in range(rng.choice([0, 1, 1, 1, 1, 2, 2, 5])):
            add_version(str(index), start)
        for _ in range(rng.randrange(14)):
            add_event(str(index), start, customer_id)
        add_event("7", start, "c0")

    for table in ("raw_conversations", "raw_parts"):
        desk.tables[table] += rng.choices(desk.tables[table], k=num_conversations // 8)
        rng.shuffle(desk.tables[table])
    desk.export_all()
    for index in range(0, num_conversations, 9):
        add_version(str(index), sample_time())

    for _ in range(40):
        opens_at = sample_time()
        desk.opening(
            opens_at,
            opens_at
            + timedelta(seconds=rng.choice([-60, 0, 0.3, 300, 3600, 30000, 200000])),
        )
    desk.tables["roster_edits"] = [
        {
            "edit_id": index,
            "edited_at": maybe_replace(rng.choice(_BASE_TIMES[:3]), None),
            "edit_kind": maybe_replace(
                rng.choice(["upsert", "upsert", "remove"]), None, "Remove"
            ),
            "agent_id": maybe_replace(rng.choice([*_AGENTS, 901, 902, 903]), None),
            "agent_name": rng.choice(
                ["Agent A", " Agent A", None, "💡" * 100, "x" * 101]
            ),
        }
        for index in range(30)
    ]
    return desk
