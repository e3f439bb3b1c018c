"""Declared schemas of the input tables. The CSV exports use the same column order as the raw tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TEXT = StringType()
_TIME = TimestampNTZType()
_INTEGER = LongType()
_FLAG = BooleanType()

_LOADER_COLUMNS = {
    "_sdc_extracted_at": _TIME,
    "_sdc_received_at": _TIME,
    "_sdc_batched_at": _TIME,
    "_sdc_sequence": _INTEGER,
    "_sdc_table_version": _INTEGER,
}


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    "raw_conversations": _build_schema(
        id=_TEXT,
        type=_TEXT,
        created_at=_TIME,
        updated_at=_TIME,
        waiting_since=_TIME,
        snoozed_until=_TIME,
        state=_TEXT,
        open=_FLAG,
        read=_FLAG,
        priority=_TEXT,
        assignee=_TEXT,
        conversation_rating=_TEXT,
        tags=_TEXT,
        **_LOADER_COLUMNS,
    ),
    "raw_parts": _build_schema(
        id=_TEXT,
        conversation_id=_TEXT,
        type=_TEXT,
        part_group=_TEXT,
        author=_TEXT,
        assigned_to=_TEXT,
        attachments=_TEXT,
        created_at=_TIME,
        updated_at=_TIME,
        notified_at=_TIME,
        conversation_created_at=_TIME,
        conversation_updated_at=_TIME,
        **_LOADER_COLUMNS,
    ),
    "export_conversations": _build_schema(record_id=_INTEGER, csv_text=_TEXT),
    "export_parts": _build_schema(record_id=_INTEGER, csv_text=_TEXT),
    "support_agents": _build_schema(agent_id=_INTEGER, agent_name=_TEXT),
    "roster_edits": _build_schema(
        edit_id=_INTEGER,
        edited_at=_TIME,
        edit_kind=_TEXT,
        agent_id=_INTEGER,
        agent_name=_TEXT,
    ),
    "business_calendar": _build_schema(
        local_date=DateType(), opens_at=_TIME, closes_at=_TIME, slot_label=_TEXT
    ),
    "agent_work_log": _build_schema(
        work_id=_INTEGER,
        event_id=_TEXT,
        agent_id=_INTEGER,
        ended_at=_TIME,
        active_seconds=_INTEGER,
    ),
}

# Expected values of the categorical columns, as documented by the help desk.
DOCUMENTED_VALUES = {
    "state": ["open", "closed", "snoozed"],
    "priority": ["priority", "not_priority"],
    "part_group": ["Message", "Quick Reply", "Assignment", "Close", "Snooze", ""],
    "author_type": ["user", "admin", "bot"],
}
