"""SLA compliance variants: business hours, priority tiers, alternative targets, bots and first responders."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_part,
    inline,
    lit,
    struct,
    when,
)

from deskpulse.catalog import job
from deskpulse.functions import fields, times
from deskpulse.functions.columns import is_true, named
from deskpulse.functions.fields import AGENT, BOT, CUSTOMER
from deskpulse.functions.ratios import percent
from deskpulse.operators import ordered
from deskpulse.operators.joins import flag_team, with_authoring_agent
from deskpulse.operators.quantiles import summarize
from deskpulse.plans import current, default
from deskpulse.plans.opening_hours import with_business_clock
from deskpulse.sources.tables import HelpDesk
from deskpulse.targets import DEFAULTS, Targets

CANDIDATE_TARGET_SECONDS = (60, 120, 300, 600, 900, 1800, 3600, 14400, 86400)


def compute_business_hours_wait(
    facts: DataFrame, calendar: DataFrame, targets: Targets = DEFAULTS
) -> DataFrame:
    """Compute business-hours first response time for each team conversation with a positive `frt_seconds`."""
    responses = facts.filter(col("is_support") & (col("frt_seconds") > 0))
    business_seconds = col("answered.open_seconds") - col("asked.open_seconds")
    return with_business_clock(
        responses, calendar, asked="first_user_at", answered="first_admin_at"
    ).select(
        "conversation_id",
        "frt_seconds",
        business_seconds.alias("business_seconds"),
        col("asked.is_open").alias("asked_in_hours"),
        "sla_met",
        (business_seconds <= targets.sla_seconds).alias("business_sla_met"),
    )


def compute_business_hours_sla(
    facts: DataFrame, calendar: DataFrame, targets: Targets = DEFAULTS
) -> DataFrame:
    """Compute weekly SLA compliance per agent in calendar and business hours. Team totals have a null `agent_id`."""
    team_facts = default.get_dated_team_facts(facts)
    enriched = with_business_clock(
        team_facts, calendar, asked="first_user_at", answered="first_admin_at"
    )
    has_valid_frt = col("frt_seconds") > 0
    business_seconds = when(
        has_valid_frt, col("answered.open_seconds") - col("asked.open_seconds")
    )
    counts = default.counts()
    totals = {
        "conversations": counts["conversations"],
        "replied": counts["replied"],
        "asked_out_of_hours": count_if(has_valid_frt & ~col("asked.is_open")),
        "within_sla": counts["within_sla"],
        "within_business_sla": count_if(business_seconds <= targets.sla_seconds),
    }
    keys = ["week_start", "agent_id"]
    return summarize(
        enriched,
        keys,
        totals,
        business_seconds,
        subtotals=[keys, ["week_start"]],
        fine_grained=True,
    ).select(
        *keys,
        *totals,
        percent("within_sla", "replied").alias("sla_pct"),
        percent("within_business_sla", "replied").alias("business_sla_pct"),
        col("median").alias("median_business_seconds"),
    )


def compute_sla_by_tier(facts: DataFrame, targets: Targets = DEFAULTS) -> DataFrame:
    """Compute weekly SLA compliance for the priority and standard tiers, each against its own target."""
    is_priority = fields.is_priority()
    tiered = default.get_dated_team_facts(facts).withColumns(
        {
            "tier": when(is_priority, "priority").otherwise("standard"),
            "target_seconds": when(is_priority, targets.priority_sla_seconds).otherwise(
                targets.sla_seconds
            ),
        }
    )
    keys = ["week_start", "tier", "target_seconds"]
    totals = {
        "conversations": count("*"),
        "replied": count_if("has_reply"),
        "within_target": count_if(
            default.positive_response_seconds() <= col("target_seconds")
        ),
    }
    return summarize(
        tiered, keys, totals, default.positive_response_seconds(), fine_grained=True
    ).select(
        *keys,
        *totals,
        percent("within_target", "replied").alias("sla_pct"),
        col("median").alias("median_frt_seconds"),
    )


def sweep_targets(
    facts: DataFrame,
    targets: Targets = DEFAULTS,
    thresholds: Sequence[int] = CANDIDATE_TARGET_SECONDS,
) -> DataFrame:
    """Compute weekly SLA compliance for each candidate threshold. Rows are exploded only after aggregation."""
    threshold_counts = [
        struct(
            lit(seconds).alias("threshold_seconds"),
            count_if(col("frt_seconds").between(1, seconds)).alias("within_threshold"),
        )
        for seconds in thresholds
    ]
    weekly_counts = (
        default.get_dated_team_facts(facts)
        .groupBy("week_start")
        .agg(
            count_if("has_reply").alias("replied"),
            array(*threshold_counts).alias("outcomes"),
        )
    )
    return (
        weekly_counts.select("week_start", "replied", inline("outcomes"))
        .select("week_start", "threshold_seconds", "replied", "within_threshold")
        .withColumn("sla_pct", percent("within_threshold", "replied"))
        .withColumn("meets_goal", is_true(col("sla_pct") >= targets.sla_goal_pct))
    )


def compute_sla_by_arrival_hour(
    facts: DataFrame, targets: Targets = DEFAULTS
) -> DataFrame:
    """Compute the team's SLA compliance by local weekday and hour of the first customer message.

    Both `late` and still `unanswered` conversations count as SLA misses.
    """
    local_time = times.to_local_time("first_user_at", targets.time_zone)
    inbound = facts.filter(col("is_support") & col("first_user_at").isNotNull())
    slots = inbound.drop("hour_of_day").select(
        "*", times.iso_weekday(local_time), times.hour_of_day(local_time)
    )
    keys = ["day_of_week_iso", "hour_of_day"]
    miss_counts = {
        "late": count_if(col("frt_seconds") > targets.sla_seconds),
        "unanswered": count_if(~col("has_reply")),
    }
    misses = col("late") + col("unanswered")
    return summarize(
        slots,
        keys,
        default.counts() | miss_counts,
        default.positive_response_seconds(),
        fine_grained=True,
    ).select(
        *keys,
        "conversations",
        "replied",
        "within_sla",
        *miss_counts,
        percent("within_sla", "replied").alias("sla_pct"),
        col("median").alias("median_frt_seconds"),
        percent(misses, F.sum(misses).over(Window.partitionBy())).alias(
            "share_of_misses_pct"
        ),
    )


def compute_year_to_date_progress(
    facts: DataFrame, targets: Targets = DEFAULTS
) -> DataFrame:
    """Compute the team's ISO year-to-date counts and rates for each week, and flag whether they meet the goals."""
    weekly_counts = (
        default.get_dated_team_facts(facts)
        .groupBy("week_start")
        .agg(*named(default.counts()))
    )
    year = date_part(lit("YEAROFWEEK"), "week_start")
    ytd_window = Window.partitionBy(year).orderBy("week_start")
    running_totals = {
        name: F.sum(name).over(ytd_window) for name in default.COUNT_COLUMNS
    }
    csat = percent("positive", "rated")
    sla = percent("within_sla", "replied")
    return weekly_counts.select(
        year.alias("year"), "week_start", *named(running_totals)
    ).withColumns(
        {
            "positive_pct": csat,
            "sla_pct": sla,
            "meets_csat_goal": csat >= targets.csat_goal_pct,
            "meets_sla_goal": sla >= targets.sla_goal_pct,
        }
    )


def compute_first_response_times(messages: DataFrame) -> DataFrame:
    """Compute seconds to the first human reply and to any first reply, per conversation with a customer message.

    A reply must fall in a later second than the customer's first message, which excludes earlier greetings.
    """
    is_customer_message = fields.sent_by(CUSTOMER)
    windowed = current.scan_in_event_order(
        messages.filter(fields.sent_by(CUSTOMER, AGENT, BOT)),
        asked_at=ordered.min_before(when(is_customer_message, col("created_at"))),
    )
    return (
        windowed.withColumn(
            "wait", times.whole_seconds_between("asked_at", "created_at")
        )
        .filter(is_customer_message | (col("wait") > 0))
        .groupBy("conversation_id")
        .agg(
            F.min(when(fields.sent_by(AGENT), col("wait"))).alias("human_wait"),
            F.min(when(~is_customer_message, col("wait"))).alias("any_wait"),
        )
    )


def compute_sla_with_bots(
    conversations: DataFrame, messages: DataFrame, targets: Targets = DEFAULTS
) -> DataFrame:
    """Compute weekly SLA compliance both for human replies only and including bot replies."""
    weekly_counts = (
        conversations.join(compute_first_response_times(messages), "conversation_id")
        .groupBy("week_start")
        .agg(
            count("*").alias("asked"),
            count("human_wait").alias("human_answered"),
            count("any_wait").alias("any_answered"),
            count_if(col("human_wait") <= targets.sla_seconds).alias("human_within"),
            count_if(col("any_wait") <= targets.sla_seconds).alias("any_within"),
        )
    )
    return weekly_counts.withColumns(
        {
            "human_sla_pct": percent("human_within", "human_answered"),
            "any_sla_pct": percent("any_within", "any_answered"),
        }
    )


def compute_first_responder_metrics(
    conversations: DataFrame,
    messages: DataFrame,
    roster: DataFrame,
    targets: Targets = DEFAULTS,
) -> DataFrame:
    """Aggregate response metrics by creation week and the roster agent who sent the first reply."""
    first_reply = F.min(
        when(fields.sent_by(AGENT), struct(*current.EVENT_ORDER, "author_id"))
    )
    replies = (
        messages.groupBy("conversation_id")
        .agg(
            current.first_message_time(CUSTOMER).alias("asked_at"),
            first_reply.alias("reply"),
        )
        .select(
            "conversation_id",
            "reply.author_id",
            times.whole_seconds_between("asked_at", "reply.created_at").alias(
                "frt_seconds"
            ),
        )
    )
    agent_replies = with_authoring_agent(replies, roster).join(
        conversations, "conversation_id"
    )
    keys = ["week_start", "agent_id"]
    totals = {
        "first_replies": count("*"),
        "passed_on": count_if(~col("assignee_id").eqNullSafe(col("agent_id"))),
        "within_sla": count_if(
            default.positive_response_seconds() <= targets.sla_seconds
        ),
    }
    return summarize(
        agent_replies,
        keys,
        totals,
        default.positive_response_seconds(),
        fine_grained=True,
    ).select(
        *keys,
        *totals,
        percent("within_sla", "first_replies").alias("sla_pct"),
        col("median").alias("median_frt_seconds"),
    )


def classify_outcomes(
    conversations: DataFrame, messages: DataFrame, roster: DataFrame
) -> DataFrame:
    """Count conversations by week, team flag and first response outcome."""
    message_times = messages.groupBy("conversation_id").agg(
        current.first_message_time(CUSTOMER).alias("asked_at"),
        current.first_message_time(AGENT).alias("answered_at"),
        current.last_message_time(BOT).alias("last_bot_at"),
    )
    asked_at = col("asked_at")
    answered_at = col("answered_at")
    outcome = (
        when(asked_at < answered_at, "answered")
        .when(answered_at.isNotNull(), "agent_first")
        .when(asked_at.isNull(), "abandoned")
        .when(col("last_bot_at") > asked_at, "bot_only")
        .otherwise("unanswered")
    )
    counts = (
        flag_team(conversations, roster)
        .join(message_times, "conversation_id", "left")
        .groupBy("week_start", "is_support", outcome.alias("outcome"))
        .agg(count("*").alias("conversations"))
    )
    group_total = F.sum("conversations").over(
        Window.partitionBy("week_start", "is_support")
    )
    return counts.withColumn("share_pct", percent("conversations", group_total))


@job
def business_hours_response(
    spark: SparkSession, data_dir: str, targets: Targets = DEFAULTS
) -> DataFrame:
    """Report first response times excluding nights, weekends and holidays, and whether they meet the SLA."""
    desk = HelpDesk(spark, data_dir)
    return compute_business_hours_wait(
        default.load_facts(desk, targets), desk.calendar, targets
    )


@job
def business_hours_weekly_sla(
    spark: SparkSession, data_dir: str, targets: Targets = DEFAULTS
) -> DataFrame:
    """Report weekly SLA compliance in business and calendar hours for the team and each agent."""
    desk = HelpDesk(spark, data_dir)
    return compute_business_hours_sla(
        default.load_facts(desk, targets), desk.calendar, targets
    )


@job
def sla_by_priority(
    spark: SparkSession, data_dir: str, targets: Targets = DEFAULTS
) -> DataFrame:
    """Report weekly SLA compliance with a stricter target for priority conversations."""
    return compute_sla_by_tier(
        default.conversation_facts(spark, data_dir, targets), targets
    )


@job
def sla_threshold_sweep(
    spark: SparkSession, data_dir: str, targets: Targets = DEFAULTS
) -> DataFrame:
    """Report weekly SLA compliance for candidate thresholds from one minute to one day."""
    return sweep_targets(default.conversation_facts(spark, data_dir, targets), targets)


@job
def sla_by_asking_hour(
    spark: SparkSession, data_dir: str, targets: Targets = DEFAULTS
) -> DataFrame:
    """Report first response times and SLA misses by arrival weekday and hour."""
    return compute_sla_by_arrival_hour(
        default.conversation_facts(spark, data_dir, targets), targets
    )


@job
def year_to_date_goals(
    spark: SparkSession, data_dir: str, targets: Targets = DEFAULTS
) -> DataFrame:
    """Compare year-to-date CSAT and SLA compliance with the goals rather than with the previous week."""
    return compute_year_to_date_progress(
        default.conversation_facts(spark, data_dir, targets), targets
    )


@job
def bot_inclusive_sla(
    spark: SparkSession, data_dir: str, targets: Targets = DEFAULTS
) -> DataFrame:
    """Report the team's weekly SLA compliance with and without counting bot replies as first responses."""
    desk = HelpDesk(spark, data_dir)
    return compute_sla_with_bots(
        current.get_dated_team_conversations(desk),
        current.messages(desk.events),
        targets,
    )


@job
def first_responder_kpis(
    spark: SparkSession, data_dir: str, targets: Targets = DEFAULTS
) -> DataFrame:
    """Report response times and handoff counts, attributed to the agent who replied first."""
    desk = HelpDesk(spark, data_dir)
    conversations = current.get_dated_conversations(
        desk.conversations, fields.assignee_id()
    )
    messages = current.messages(desk.events, fields.author_id())
    return compute_first_responder_metrics(
        conversations, messages, desk.roster, targets
    )


@job
def conversation_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count outcomes, including those the SLA excludes: abandoned, bot-only, agent-initiated and unanswered."""
    desk = HelpDesk(spark, data_dir)
    conversations = current.get_dated_conversations(
        desk.conversations, fields.assignee_id()
    )
    return classify_outcomes(conversations, current.messages(desk.events), desk.roster)
