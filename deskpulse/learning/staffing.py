"""Estimate the agents required for each hour of the week using the Erlang C queueing model."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    ceil,
    col,
    count,
    count_if,
    exp,
    floor,
    greatest,
    lit,
    nullif,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
)

from deskpulse.catalog import job
from deskpulse.functions import fields, times
from deskpulse.functions.columns import ColumnLike, coalesce_zero
from deskpulse.functions.ratios import percent
from deskpulse.learning.forecast import count_hourly_arrivals
from deskpulse.operators import ordered
from deskpulse.operators.joins import join_lookup
from deskpulse.plans import current
from deskpulse.plans.opening_hours import with_business_clock
from deskpulse.sources.tables import HelpDesk
from deskpulse.targets import DEFAULTS, Targets

# Fraction of customers who should receive a first reply within the SLA target.
SERVICE_LEVEL_GOAL = 0.8

# Inactivity gap between two actions that ends an agent's session.
SESSION_GAP_SECONDS = 30 * times.MINUTE

# A timer entry longer than a working day is assumed to have been left running.
MAX_TIMER_SECONDS = 8 * times.HOUR

# Prior weight, in handled contacts, used to smooth each slot's handling time toward the global mean.
HANDLING_TIME_PRIOR = 20


def estimate_work_from_sessions(
    events: DataFrame, break_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Estimate each action's `work_seconds` as the time since the same agent's previous action in any conversation.

    This counts each second of a session once and excludes customer queue time. The first action of a session cannot
    be measured and is omitted.
    """
    actions = events.filter(
        (col("author_type") == fields.AGENT) & col("author_id").isNotNull()
    )
    timeline = actions.select("author_id", *current.EVENT_ORDER)
    lagged = ordered.scan(
        timeline,
        ["author_id"],
        current.EVENT_ORDER,
        before=ordered.previous("created_at"),
    )
    gaps = lagged.select(
        "event_id",
        times.whole_seconds_between("before", "created_at").alias("work_seconds"),
    )
    return gaps.filter(col("work_seconds") < break_seconds)


def extract_work_from_timers(
    work_log: DataFrame, forgotten_seconds: int = MAX_TIMER_SECONDS
) -> DataFrame:
    """Sum timer entries into `work_seconds` per action, dropping duplicates and out-of-range durations."""
    valid_logs = work_log.filter(
        col("event_id").isNotNull()
        & col("active_seconds").between(1, forgotten_seconds)
    )
    deduplicated = valid_logs.select("work_id", "event_id", "active_seconds").distinct()
    return deduplicated.groupBy("event_id").agg(
        F.sum("active_seconds").alias("work_seconds")
    )


def find_contacts(events: DataFrame, event_work: DataFrame) -> DataFrame:
    """Split conversations at close events and return each contact's start time and total agent `work_seconds`.

    `contact` starts at 0 and increments on each reopening. `work_seconds` is null if no work was measured.
    """
    is_close = fields.is_event_type(fields.CLOSE)
    relevant = events.filter(
        is_close | col("author_type").isin(fields.CUSTOMER, fields.AGENT)
    )
    joined = relevant.select(
        "conversation_id", *current.EVENT_ORDER, "part_group"
    ).join(event_work, "event_id", "left")
    contact_events = current.scan_in_event_order(
        joined, contact=ordered.sum_before(is_close.cast("int"))
    )
    return contact_events.groupBy("conversation_id", "contact").agg(
        F.min("created_at").alias("started_at"),
        F.sum("work_seconds").alias("work_seconds"),
    )


def required_staffing(
    load: Column, target_in_handling_times: Column, goal: float
) -> Column:
    """Return the minimum `agents` that meet `goal` for a positive load in erlangs, and the resulting `service_level`.

    Evaluates the inverse Erlang B recurrence over agent counts. The initial value's effect decays within a few
    standard deviations of the load, so only O(sqrt(load)) iterations are needed.
    """
    search_radius = 8 * sqrt(load) + 10
    agent_counts = sequence(
        greatest(floor(load - search_radius), lit(1)), ceil(load + search_radius)
    )

    def make_state(
        inverse_blocking: Column, agents: Column, service_level: Column
    ) -> Column:
        return struct(
            inverse_blocking.alias("inverse"),
            agents.alias("agents"),
            service_level.alias("service_level"),
        )

    def update_state(acc: Column, agents: Column) -> Column:
        inverse = 1 + acc["inverse"] * agents / load
        wait_prob = agents / (inverse * (agents - load) + load)
        level = when(
            agents > load,
            1 - wait_prob * exp((load - agents) * target_in_handling_times),
        ).otherwise(0.0)
        return when(acc["service_level"] >= goal, acc).otherwise(
            make_state(inverse, agents, level)
        )

    return aggregate(
        agent_counts, make_state(lit(1.0), lit(0).cast("long"), lit(0.0)), update_state
    ).dropFields("inverse")


def measure_demand(
    conversations: DataFrame, contacts: DataFrame, calendar: DataFrame, time_zone: str
) -> DataFrame:
    """Compute business-hours coverage, arrival and reopening rates, and handling time per local weekday and hour.

    The handling time is null if no work was measured in any slot.
    """

    def get_slot_columns(timestamp: ColumnLike) -> list[Column]:
        local_time = times.to_local_time(timestamp, time_zone)
        return [times.iso_weekday(local_time), times.hour_of_day(local_time)]

    hours = count_hourly_arrivals(conversations).withColumn(
        "hour_end", col("hour_start") + times.seconds(times.HOUR)
    )
    slots = (
        with_business_clock(hours, calendar, start="hour_start", end="hour_end")
        .groupBy(*get_slot_columns("hour_start"))
        .agg(
            (
                avg(col("end.open_seconds") - col("start.open_seconds")) / times.HOUR
            ).alias("open_share"),
            avg("actual").alias("arrivals_per_hour"),
            count("*").alias("hours"),
        )
    )
    is_reopening = col("contact") > 0
    work_by_slot = (
        join_lookup(contacts, conversations, "conversation_id", how="inner")
        .groupBy(
            *get_slot_columns(
                when(is_reopening, col("started_at")).otherwise(col("created_at"))
            )
        )
        .agg(
            count_if(is_reopening).alias("reopenings"),
            count("work_seconds").alias("handled"),
            F.sum("work_seconds").alias("work"),
        )
    )

    all_slots = Window.partitionBy()
    global_mean = try_divide(
        nullif(F.sum("work").over(all_slots), lit(0)), F.sum("handled").over(all_slots)
    )
    prior_work = global_mean * HANDLING_TIME_PRIOR
    demand = slots.join(
        work_by_slot, ["day_of_week_iso", "hour_of_day"], "left"
    ).fillna(0)
    return demand.select(
        *slots.drop("hours").columns,
        (col("reopenings") / col("hours")).alias("reopenings_per_hour"),
        ((col("work") + prior_work) / (col("handled") + HANDLING_TIME_PRIOR)).alias(
            "handling_seconds"
        ),
    )


def plan_staff(
    demand: DataFrame, targets: Targets = DEFAULTS, goal: float = SERVICE_LEVEL_GOAL
) -> DataFrame:
    """Add the offered load, required agents, expected service level and occupancy to each slot."""
    handling_time = col("handling_seconds")
    load = col("load_erlangs")
    contacts_per_second = (
        col("arrivals_per_hour") + col("reopenings_per_hour")
    ) / times.HOUR
    return (
        demand.withColumn("load_erlangs", contacts_per_second * handling_time)
        .withColumn(
            "team",
            when(
                load > 0,
                required_staffing(load, targets.sla_seconds / handling_time, goal),
            ),
        )
        .select(
            *demand.columns,
            load,
            coalesce_zero("team.agents").alias("agents_needed"),
            (col("team.service_level") * 100).alias("expected_sla_pct"),
            percent(load, "team.agents").alias("occupancy_pct"),
        )
    )


def _build_staffing_plan(
    desk: HelpDesk,
    events: DataFrame,
    event_work: DataFrame,
    targets: Targets,
    goal: float,
) -> DataFrame:
    conversations = current.get_dated_team_conversations(desk)
    contacts = find_contacts(events, event_work)
    return plan_staff(
        measure_demand(conversations, contacts, desk.calendar, targets.time_zone),
        targets,
        goal,
    )


@job
def staffing_plan(
    spark: SparkSession,
    data_dir: str,
    targets: Targets = DEFAULTS,
    goal: float = SERVICE_LEVEL_GOAL,
    break_seconds: int = SESSION_GAP_SECONDS,
) -> DataFrame:
    """Estimate the agents needed per local weekday and hour to answer a fraction `goal` of customers within the SLA."""
    desk = HelpDesk(spark, data_dir)
    events = current.events(
        desk.events, "part_group", fields.author_type(), fields.author_id()
    )
    return _build_staffing_plan(
        desk, events, estimate_work_from_sessions(events, break_seconds), targets, goal
    )


@job
def timed_staffing_plan(
    spark: SparkSession,
    data_dir: str,
    targets: Targets = DEFAULTS,
    goal: float = SERVICE_LEVEL_GOAL,
    forgotten_seconds: int = MAX_TIMER_SECONDS,
) -> DataFrame:
    """Build the staffing plan using handling times from the work timer, which excludes idle time between actions."""
    desk = HelpDesk(spark, data_dir)
    events = current.events(desk.events, "part_group", fields.author_type())
    return _build_staffing_plan(
        desk,
        events,
        extract_work_from_timers(desk.work_log, forgotten_seconds),
        targets,
        goal,
    )
