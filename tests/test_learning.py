"""Validate fitted models against brute-force implementations and holdout data."""

import math
import random
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, collect_list, lit

from deskpulse import HelpDesk
from deskpulse.functions import fields
from deskpulse.learning import adjusted_ratings, forecast, risks, staffing, themes
from deskpulse.plans import current
from tests.checks import assert_rows_equal, run_sql_definition, evaluate, settings
from tests.desks import Desk, at, make_party_json, rated

TOPIC = "coalesce(tag_names[1], '')"


@pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir"])
def test_raking_matches_row_level_reference(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    columns = f"agent_id, {TOPIC}, week_start, rating"
    rows = run_sql_definition(
        "team_conversations", data_dir, columns, "week_start NOTNULL"
    ).fetchall()
    rated_rows = [row for row in rows if row[3] is not None]
    weights = np.ones(len(rated_rows))
    for margin in [0, 1] * 20:
        target_totals, weighted_totals = Counter(row[margin] for row in rows), Counter()
        for row, weight in zip(rated_rows, weights, strict=True):
            weighted_totals[row[margin]] += weight
        weights *= [
            target_totals[row[margin]] / weighted_totals[row[margin]]
            for row in rated_rows
        ]

    scores_by_week = defaultdict(list)
    for (_, _, week, rating), weight in zip(rated_rows, weights, strict=True):
        scores_by_week[week].append((100.0 * (rating >= 4), weight))
    expected = []
    for week, pairs in scores_by_week.items():
        scores, week_weights = zip(*pairs, strict=True)
        expected.append(
            (
                week,
                len(scores),
                sum(week_weights),
                np.mean(scores),
                np.average(scores, weights=week_weights),
            )
        )
    assert_rows_equal(
        adjusted_ratings.csat_nonresponse_weighting(spark, data_dir), expected
    )


@pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir"])
def test_rating_effects_match_dense_ridge_regression(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    columns = f"agent_id::VARCHAR, {TOPIC}, rating"
    rows = run_sql_definition(
        "team_conversations", data_dir, columns, "rating BETWEEN 1 AND 5"
    ).fetchall()
    levels_by_row = [{("agent", agent), ("topic", topic)} for agent, topic, _ in rows]
    levels = sorted(set.union(*levels_by_row))
    design = np.array(
        [[level in row_levels for level in levels] for row_levels in levels_by_row],
        float,
    )
    ratings = np.array([rating for _, _, rating in rows])
    effects = np.linalg.solve(
        design.T @ design + 10 * np.eye(len(levels)),
        design.T @ (ratings - ratings.mean()),
    )

    expected = [
        (
            *level,
            int(indicator.sum()),
            ratings @ indicator / indicator.sum(),
            ratings.mean() + effect,
        )
        for level, indicator, effect in zip(levels, design.T, effects, strict=True)
    ]
    assert_rows_equal(
        adjusted_ratings.agent_topic_rating_effects(spark, data_dir), expected
    )


@pytest.mark.parametrize(
    ("model", "name", "least_auc"),
    [
        (risks.sla_miss_model, "sla_miss", 0.65),
        (risks.dissatisfaction_model, "dissatisfaction", 0.63),
    ],
)
def test_risk_models_meet_minimum_holdout_auc(
    spark, data_root, warehouse, model, name, least_auc
):
    scores = model(spark, str(data_root / "sf0.1"), warehouse.root).collect()
    positives, negatives = (
        np.array([risk for _, _, label, risk in scores if label is target])
        for target in (True, False)
    )
    auc = (np.sign(positives[:, None] - negatives).mean() + 1) / 2

    assert auc >= least_auc
    assert warehouse.read(f"{name}_quality").first().roc_auc == pytest.approx(auc)
    assert len({row.week_start for row in scores}) == 4
    assert all(0 < row.risk < 1 for row in scores)


def make_ratings_desk(train_ratings, holdout_ratings):
    builder = Desk()
    for i in range(80):
        ratings, created_at = (
            (train_ratings, at()) if i < 60 else (holdout_ratings, at(days=28))
        )
        agent = make_party_json(101 + i % 2)
        rating = rated(ratings[i % 2])
        builder.conversation(
            str(i), created_at=created_at, assignee=agent, conversation_rating=rating
        )
    return builder


def test_risk_scores_are_independent_of_holdout_labels_and_partitioning(
    spark, tmp_path
):
    def compute_scores(name, holdout_ratings):
        data_dir = make_ratings_desk([1, 5], holdout_ratings).save(tmp_path / name)
        return dict(
            risks.dissatisfaction_model(spark, data_dir)
            .select("conversation_id", "risk")
            .collect()
        )

    baseline = compute_scores("first", [1, 5])
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert compute_scores("second", [None, 1]) == baseline
    assert len(baseline) == 20
    assert baseline["60"] > 0.5 > baseline["61"]


def test_single_class_training_data_yields_neutral_scores(spark, tmp_path):
    scores_df = risks.dissatisfaction_model(
        spark, make_ratings_desk([5, 4], [1, 5]).save(tmp_path)
    )
    assert_rows_equal(scores_df.select("risk"), [(0.5,)] * 20)


def test_forecast_outperforms_mean_baseline(spark, data_root, warehouse):
    hours = forecast.hourly_volume_forecast(
        spark, str(data_root / "sf0.1"), warehouse.root
    ).collect()
    errors = warehouse.read("volume_forecast_errors").first()

    assert len(hours) == errors.hours == 336
    assert errors.mean_absolute_error == pytest.approx(
        np.mean([abs(row.forecast - row.actual) for row in hours])
    )
    assert errors.mean_absolute_error <= 0.6 * errors.baseline_absolute_error


def make_monday_volume_desk(volumes):
    builder = Desk()
    for week, volume in enumerate(volumes):
        for i in range(volume):
            builder.conversation(f"{week}-{i}", created_at=at(days=7 * week))
    return builder


@pytest.mark.parametrize(
    ("volumes", "expected"), [([3, 3, 1, 9], 3.0), ([3, 3, 0, 1], 3.0), ([4, 9], 0.0)]
)
def test_forecast_excludes_holdout_weeks_from_training(
    spark, tmp_path, volumes, expected
):
    hours = sorted(
        forecast.hourly_volume_forecast(
            spark, make_monday_volume_desk(volumes).save(tmp_path)
        ).collect()
    )
    assert [row.forecast for row in hours] == ([0.0] * 9 + [expected] + [0.0] * 158) * 2
    assert [row.actual for row in hours[9::168]] == volumes[-2:]


def test_outlook_adjusts_for_dst_and_holidays(spark, tmp_path):
    holiday_weeks = (3, 12)
    builder = make_monday_volume_desk(
        [0 if week in holiday_weeks else 50 for week in range(12)]
    )
    for week in set(range(15)) - set(holiday_weeks):
        builder.opening(at(days=7 * week), at(3600, days=7 * week))
    outlook_df = forecast.hourly_volume_outlook(spark, builder.save(tmp_path)).filter(
        "forecast > 0"
    )
    dst_adjusted_hour = at(days=7 * 13) - timedelta(hours=1)
    assert_rows_equal(outlook_df, [(at(days=7 * 12), 25.0), (dst_adjusted_hour, 50.0)])


def erlang_service_level(agents, load, target):
    terms = np.array(
        [k * math.log(load) - math.lgamma(k + 1) for k in range(agents + 1)]
    )
    terms = np.exp(terms - terms.max())
    queue_term = terms[-1] * agents / (agents - load)
    return 1 - queue_term / (terms[:-1].sum() + queue_term) * math.exp(
        (load - agents) * target
    )


def test_required_staffing_matches_erlang_c_formula(spark):
    loads = [0.01, 0.9, 1.0, 7.3, 95.0, 400.5, 250_000.0]
    results = evaluate(
        spark,
        staffing.required_staffing(col("load"), lit(0.05), 0.8),
        "load double",
        loads,
    )
    for load, (agents, service_level) in zip(loads, results, strict=True):
        assert (
            0.8
            <= service_level
            == pytest.approx(erlang_service_level(agents, load, 0.05))
        )
        assert agents - 1 <= load or erlang_service_level(agents - 1, load, 0.05) < 0.8


def make_single_agent_desk(queue_seconds):
    """Build a desk where one agent spends 360 seconds on each Monday conversation and 150 on a later reopening."""
    builder = make_monday_volume_desk([30, 10])
    for week, volume in enumerate([30, 10]):
        builder.event("elsewhere", "Snooze", at(queue_seconds, days=7 * week))
        for i in range(volume):
            key = f"{week}-{i}"
            start = queue_seconds + 360 * i
            builder.message(key, "user", at(days=7 * week))
            builder.work(
                builder.message(key, "admin", at(start + 340, days=7 * week)), 300, 40
            )
            builder.work(
                builder.event(key, "Close", at(start + 360, days=7 * week)),
                20,
                -5,
                None,
                200_000,
            )
    builder.message("0-0", "user", at(days=1))
    builder.event("elsewhere", "Snooze", at(queue_seconds, days=1))
    builder.work(builder.message("0-0", "admin", at(queue_seconds + 150, days=1)), 150)
    builder.tables["agent_work_log"] *= 2
    builder.opening(at(), at(1800))
    return builder


def test_session_work_does_not_double_count_concurrent_chats(spark, tmp_path):
    builder = Desk()
    for key, second in (("1", 0), ("2", 100), ("1", 1899), ("2", 3699), ("1", 3700)):
        builder.message(key, "admin", at(second))
    builder.message("1", "admin", at(50), author=make_party_json("102"))
    events_df = current.events(
        HelpDesk(spark, builder.save(tmp_path)).events,
        fields.author_type(),
        fields.author_id(),
    )
    assert_rows_equal(
        staffing.estimate_work_from_sessions(events_df).select("work_seconds"),
        [(100,), (1799,), (1,)],
    )


@pytest.mark.parametrize(
    ("job", "queue_seconds"),
    [
        (staffing.staffing_plan, 10),
        (staffing.staffing_plan, 10_800),
        (staffing.timed_staffing_plan, 10),
    ],
)
def test_staffing_plan_is_independent_of_queue_time(
    spark, tmp_path, job, queue_seconds
):
    slots = job(spark, make_single_agent_desk(queue_seconds).save(tmp_path)).collect()
    prior_work = staffing.HANDLING_TIME_PRIOR * (40 * 360 + 150) / 41
    monday_aht = (40 * 360 + prior_work) / (40 + staffing.HANDLING_TIME_PRIOR)
    tuesday_aht = (150 + prior_work) / (1 + staffing.HANDLING_TIME_PRIOR)

    def plan_slot(contacts_per_hour, aht, agents):
        load = contacts_per_hour * aht / 3600
        return (
            aht,
            load,
            agents,
            100 * erlang_service_level(agents, load, 300 / aht),
            100 * load / agents,
        )

    expected = [
        (1, 10, 0.25, 20.0, 0.0, *plan_slot(20, monday_aht, 3)),
        (2, 10, 0.0, 0.0, 0.5, *plan_slot(0.5, tuesday_aht, 1)),
    ]
    assert len(slots) == 168
    assert_rows_equal([slot for slot in slots if slot.agents_needed], expected)


def test_detects_themes_across_wording_variants(spark, tmp_path):
    # Synthetic remarks: a negative or positive phrase, sometimes with an extra word. One has both after a long prefix.
    rng, builder = random.Random(5), Desk()
    phrases = {"attente trop longue": 1, "réponse claire précise": 5}
    for i in range(120):
        phrase, rating = list(phrases.items())[i % 2]
        extra_word = rng.choice(
            ["", "", "", "vraiment", "".join(rng.choices("bcdfgh", k=8))]
        )
        remark = f"{phrase.upper() if i % 5 else phrase} {extra_word}!"
        builder.conversation(str(i), conversation_rating=rated(rating, remark))
    mixed_remark = "bla, " * 5000 + ". ".join(phrases)
    builder.conversation(
        "both", created_at=at(days=7), conversation_rating=rated(None, mixed_remark)
    )
    builder.conversation("wordless", conversation_rating=rated(3, "?! 42"))

    first_week = at().date()
    second_week = at(days=7).date()
    expected = [
        (first_week, phrase, 60, 60, float(rating))
        for phrase, rating in phrases.items()
    ]
    expected += [
        (second_week, theme, 1, 0, None) for theme in [*phrases, themes.OTHER_THEME]
    ]
    assert_rows_equal(
        themes.remark_themes(spark, builder.save(tmp_path)).drop("theme_id"), expected
    )


@pytest.mark.parametrize(("count", "remarks"), [(2, 100), (60, 4)])
def test_detects_all_themes_without_exact_duplicates(spark, tmp_path, count, remarks):
    rng, builder = random.Random(5), Desk()

    def generate_word():
        return "".join(rng.choices("bcdfghklmn", k=9))

    phrases = [f"problème {generate_word()} {generate_word()}" for _ in range(count)]
    for i, phrase in enumerate(phrases * remarks):
        builder.conversation(
            str(i),
            conversation_rating=rated(2, f"Bonjour, {phrase} {generate_word()}. Merci"),
        )
    themes_df = themes.remark_themes(spark, builder.save(tmp_path)).select(
        "theme", "remarks"
    )
    assert_rows_equal(themes_df, [(phrase, remarks) for phrase in phrases])


def test_theme_is_preserved_when_one_remark_is_duplicated(spark, tmp_path):
    # Synthetic remarks: one of two phrases plus a unique word. The first remark appears three times.
    rng, builder = random.Random(5), Desk()

    def generate_word():
        return "".join(rng.choices("bcdfghklmn", k=9))

    phrases = [f"problème {generate_word()} {generate_word()}" for _ in range(2)]
    variants = [f"{phrase} {generate_word()}" for phrase in phrases * 100]
    for i, variant in enumerate(variants + variants[:1] * 2):
        builder.conversation(
            str(i), conversation_rating=rated(2, f"Bonjour, {variant}. Merci")
        )
    themes_df = themes.remark_themes(spark, builder.save(tmp_path)).select(
        "theme", "remarks"
    )
    # The duplicated remark forms a separate theme because its extra word recurs and outweighs the shared phrase.
    assert_rows_equal(
        themes_df, [(phrases[0], 99), (variants[0], 3), (phrases[1], 100)]
    )


@pytest.mark.parametrize("vocabulary", [15, 300])
def test_clause_clusters_match_all_pairs_comparison(spark, monkeypatch, vocabulary):
    # A small slice size forces the large-input code path. Integer weights produce cosine similarities of exactly 0.5.
    monkeypatch.setattr(themes, "_POSTINGS_PER_SLICE", 5)
    rng, clauses = random.Random(5), []
    for i in range(300):
        word_ids = rng.sample(range(vocabulary), rng.randint(2, 6))
        vector = {
            f"word{word_id}": float(rng.choice([1, 1, 1, 2, 3])) for word_id in word_ids
        }
        clauses.append((str(i), rng.choice([1, 1, 1, 2, 3, 9]), str(i), vector))
    clauses.sort(key=lambda clause: (-clause[1], len(clause[3]), clause[2]))

    def dot(left, right):
        return sum(weight * right.get(word, 0) for word, weight in left.items())

    def cosine_similarity(left, right):
        return dot(left, right) / math.sqrt(dot(left, left) * dot(right, right))

    expected = {key: frozenset([key]) for key, *_ in clauses}
    for key, mentions, _, vector in clauses:
        neighbors = [
            name
            for name, *_, other in clauses
            if cosine_similarity(vector, other) >= 0.5
        ]
        parent = next(
            (
                name
                for name in neighbors
                if name != key or mentions >= themes.MIN_SUPPORT
            ),
            key,
        )
        merged = expected[key] | expected[parent]
        expected |= dict.fromkeys(merged, merged)

    vectors_df = spark.createDataFrame(
        clauses,
        "clause_id string, mentions long, name string, vector map<string, double>",
    )
    clusters = (
        themes.cluster(vectors_df)
        .groupBy("group")
        .agg(collect_list("clause_id"))
        .collect()
    )
    assert sorted(sorted(keys) for _, keys in clusters) == sorted(
        map(sorted, set(expected.values()))
    )
