"""Test models against brute-force NumPy implementations or by accuracy on held-out days."""

from collections import Counter, defaultdict
from datetime import timedelta
from operator import itemgetter

import numpy as np
import pytest
from pyspark.sql import functions as F

from reachmark.functions.events import ACCEPT, EVENT_TYPES, INVITE, REPLY, STATES
from reachmark.models import clusters as clustering
from reachmark.models import conversion, effects
from reachmark.models.baselines import robust_baseline
from reachmark.models.clusters import FEATURES, cluster_agents
from reachmark.models.forecast import forecast_acceptances
from reachmark.models.limits import estimate_safe_limits
from reachmark.queries import models
from reachmark.schemas import AGENT_RESTRICTIONS, DIM_AGENT, FACT
from reachmark.sources.warehouse import read_table, read_tables
from tests.building import ts, event, facts, create_df, write_tables
from tests.comparing import assert_matches_sql, assert_same_rows, collect_sorted_rows

START = ts("2024-01-01")


def day(offset):
    return START + timedelta(days=offset)


def area_under_curve(labels, probabilities):
    pairwise_diffs = probabilities[labels][:, None] - probabilities[~labels]
    return np.mean(pairwise_diffs > 0) + np.mean(pairwise_diffs == 0) / 2


def log_loss(labels, probabilities):
    return -np.mean(np.log(np.where(labels, probabilities, 1 - probabilities)))


@pytest.mark.parametrize(
    "query, examples",
    [
        (models.acceptance_model, conversion.invite_examples),
        (models.reply_model, conversion.message_examples),
    ],
)
def test_conversion_models_beat_baseline_on_holdout(
    spark, large_sample_dir, query, examples
):
    _, _, labels, probabilities = map(
        np.array, zip(*query(spark, large_sample_dir).collect())
    )
    examples_df = examples(
        *read_tables(spark, large_sample_dir, "fct_agent_events", "dim_lead")
    )
    training_df = examples_df.where(
        F.col("touched_at").cast("date") < models.TRAIN_BEFORE
    )
    base_rate = training_df.agg(F.avg(F.col("succeeded").cast("int"))).first()[0]
    assert area_under_curve(labels, probabilities) > 0.67
    assert log_loss(labels, probabilities) < 0.95 * log_loss(labels, base_rate)


def test_holdout_labels_do_not_leak_into_predictions(spark, awkward_rows, tmp_path):
    new_leads = [
        (lead_sk, f"new-{lead_sk}", "unseen", START, START, True)
        for lead_sk in range(5000, 5020)
    ]
    existing_rows = awkward_rows["fct_agent_events"]

    def score_new_leads(dataset_name, training_rows, *event_types):
        holdout_events = [
            event(event_type, "2024-02-10", lead_sk=lead_sk, campaign_sk=None)
            for lead_sk, *_ in new_leads
            for event_type in event_types
        ]
        fact_rows = training_rows + [
            {**row, "event_sk": 10**9 + row["event_sk"]}
            for row in facts(*holdout_events)
        ]
        dim_lead = awkward_rows["dim_lead"] + new_leads
        data_dir = write_tables(
            tmp_path / dataset_name, fct_agent_events=fact_rows, dim_lead=dim_lead
        )
        predictions_df = models.acceptance_model(spark, data_dir).where(
            "lead_id LIKE 'new-%'"
        )
        (outcome,) = set(collect_sorted_rows(predictions_df, "accepted", "probability"))
        return outcome

    ignored = score_new_leads("a", existing_rows, INVITE)
    accepted = score_new_leads("b", existing_rows, INVITE, ACCEPT)
    assert (ignored[0], accepted[0]) == (False, True)
    assert 0 < ignored[1] == pytest.approx(accepted[1])
    assert score_new_leads("untrained", [], INVITE) == (False, pytest.approx(0.5))


@pytest.mark.parametrize("tables", ["sample_dir", "large_sample_dir"])
def test_forecast_beats_last_week_baseline(spark, request, tables):
    forecast_df = models.acceptance_forecast(spark, request.getfixturevalue(tables))
    actual, last_week, forecast = np.array(
        collect_sorted_rows(forecast_df, "actual", "last_week", "forecast")
    ).T
    assert forecast.min() >= 0
    assert np.linalg.norm(forecast - actual) < 0.9 * np.linalg.norm(last_week - actual)


def test_forecast_ignores_future_data(spark, awkward_dir):
    fact_df = read_table(spark, awkward_dir, "fct_agent_events")
    start_date = models.FORECAST_START
    history_df = fact_df.where(F.col("event_timestamp").cast("date") < start_date)
    actual_df, expected_df = (
        forecast_acceptances(df, start_date).drop("actual")
        for df in (fact_df, history_df)
    )
    assert_same_rows(actual_df.collect(), expected_df.collect())


def test_reply_probabilities_match_markov_chain_solution(
    spread_spark, awkward_dir, awkward_rows
):
    lead_id_by_sk = {
        lead_sk: lead_id for lead_sk, lead_id, *_ in awkward_rows["dim_lead"]
    }
    state_sequences = defaultdict(list)
    sort_key = itemgetter("event_timestamp", "event_id")
    for fact in sorted(awkward_rows["fct_agent_events"], key=sort_key):
        if fact["lead_sk"] in lead_id_by_sk and fact["event_type"] in EVENT_TYPES:
            state = EVENT_TYPES.index(fact["event_type"])
            state_sequences[fact["campaign_sk"], lead_id_by_sk[fact["lead_sk"]]].append(
                state
            )
    transition_counts = defaultdict(lambda: np.zeros((5, 6)))
    for (campaign_sk, _), states in state_sequences.items():
        np.add.at(transition_counts[campaign_sk], (states, [*states[1:], 5]), 1)

    expected = []
    reply_index = EVENT_TYPES.index(REPLY)
    for campaign_sk, counts in transition_counts.items():
        visit_counts = counts.sum(axis=1)
        transition_matrix = counts[:, :5] / np.maximum(visit_counts, 1)[:, None]
        transition_matrix[reply_index] = 0
        probabilities = np.linalg.solve(
            np.eye(5) - transition_matrix, np.eye(5)[reply_index]
        )
        states = zip(STATES, map(int, visit_counts), probabilities)
        expected += [
            (campaign_sk, state, visits, probability)
            for state, visits, probability in states
            if visits
        ]
    assert_same_rows(
        models.lifecycle_reply_chance(spread_spark, awkward_dir).collect(), expected
    )


def test_unreachable_reply_state_has_exactly_zero_probability(spark, sample_dir):
    rows = models.lifecycle_reply_chance(spark, sample_dir).collect()
    campaigns_with_replies = {
        row.campaign_sk for row in rows if row.lead_state == "REPLIED"
    }
    assert {
        row.reply_chance
        for row in rows
        if row.campaign_sk not in campaigns_with_replies
    } == {0.0}
    assert all(0 <= row.reply_chance <= 1 for row in rows)


def test_effects_match_sql_when_campaigns_exceed_broadcast_limit(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(effects, "FEW_CAMPAIGNS", 0)
    result_df = models.agent_campaign_effects(spark, awkward_dir)
    assert_matches_sql(result_df, models.AGENT_CAMPAIGN_EFFECTS_SQL, awkward_dir)


def test_outlier_scores_are_squared_mahalanobis_distances(
    spark, awkward_dir, awkward_rows
):
    agent_day_counts = defaultdict(Counter)
    for fact in awkward_rows["fct_agent_events"]:
        agent_day_counts[fact["agent_sk"], fact["date_sk"]][fact["event_type"]] += 1
    vectors = np.log1p(
        [
            [counts[event_type] for event_type in EVENT_TYPES]
            for counts in agent_day_counts.values()
        ]
    )
    centred = vectors - vectors.mean(axis=0)
    precision = np.linalg.inv(np.cov(vectors.T, bias=True) + 0.001 * np.eye(5))
    scores = np.einsum("ij,jk,ik->i", centred, precision, centred)
    expected = [
        (*key, score, score > 20.515) for key, score in zip(agent_day_counts, scores)
    ]
    assert_same_rows(models.agent_day_outliers(spark, awkward_dir).collect(), expected)


def assert_clusters_converged(rows, clusters):
    """Assert convergence and return the ratio of within-cluster to total sum of squares."""
    rows = sorted(rows)
    features = np.array([[row[name] for name in FEATURES] for row in rows])
    scaled = (features - features.mean(axis=0)) / np.where(
        np.ptp(features, axis=0) > 0, features.std(axis=0), np.inf
    )
    labels = np.array([row.cluster_no for row in rows])
    assert list(dict.fromkeys(labels)) == list(range(1, clusters + 1))
    centroids = np.array(
        [scaled[labels == i + 1].mean(axis=0) for i in range(clusters)]
    )
    distances = np.linalg.norm(scaled[:, None] - centroids, axis=2)
    assert list(distances.argmin(axis=1) + 1) == list(labels)
    assert [row.distance for row in rows] == pytest.approx(
        distances.min(axis=1), abs=1e-9
    )
    return (distances.min(axis=1) ** 2).sum() / max((scaled**2).sum(), 1)


def test_clusters_explain_most_variance(spark, large_sample_dir):
    rows = models.agent_behavior_clusters(spark, large_sample_dir).collect()
    assert assert_clusters_converged(rows, clusters=4) < 0.5


@pytest.mark.parametrize(
    "paces, clusters", [([3] * 3, 1), ([1, 2, 2, 1, 9], 3), ([1, 300, 301, 302] * 3, 4)]
)
def test_cluster_count_is_capped_by_distinct_feature_vectors(spark, paces, clusters):
    sender_sks = [
        agent_sk
        for agent_sk, invite_count in enumerate(paces)
        for _ in range(invite_count)
    ]
    fact_df = create_df(
        spark,
        FACT,
        facts(*[event(INVITE, START, agent_sk=agent_sk) for agent_sk in sender_sks]),
    )
    assert_clusters_converged(cluster_agents(fact_df).collect(), clusters)


def test_large_outlier_does_not_mask_smaller_outlier(spark):
    daily_invites = [5] * 10 + [20, 200]
    events = [
        event(INVITE, day(offset))
        for offset, count in enumerate(daily_invites)
        for _ in range(count)
    ]
    baseline_df = robust_baseline(create_df(spark, FACT, facts(*events)))
    assert collect_sorted_rows(baseline_df) == [(1, 12, 2, 2, 5.0, 5, 0.0)]


def test_limit_decreases_only_on_acceptance_drop_and_increases_only_on_safe_history(
    spark,
):
    drop_days_by_agent = {
        1: (11, 12, 13, 31, 32, 33),
        2: (),
        3: (),
        4: (),
        5: range(50),
    }
    events = []
    for offset in range(100):
        invites = 28 if offset % 10 == 0 else 12
        for agent_sk, drop_days in drop_days_by_agent.items():
            event_types = [INVITE] * invites + [ACCEPT] * (
                0 if offset in drop_days else invites // 4
            )
            events += [
                event(event_type, day(offset), agent_sk=agent_sk)
                for event_type in event_types
            ]
    stored_limits = {1: 30, 2: 20, 3: 0, 4: 30, 5: 30, 6: None}
    agents_df = create_df(
        spark,
        DIM_AGENT,
        [(agent_sk, "", "", limit) for agent_sk, limit in stored_limits.items()],
    )
    limits_df = estimate_safe_limits(
        create_df(spark, FACT, facts(*events)),
        agents_df,
        create_df(spark, AGENT_RESTRICTIONS, []),
    )
    assert collect_sorted_rows(
        limits_df, "agent_sk", "safe_invite_limit", "invite_basis"
    ) == [
        (1, 12, "LEARNED"),
        (2, 28, "LEARNED"),
        (3, 0, "PAUSED"),
        (4, 30, "STORED"),
        (5, 15, "CAUTIOUS"),
        (6, 15, "STORED"),
    ]


def test_limits_are_learned_from_observed_volumes_and_restrictions(spark):
    events, burst_days = [], (30, 70)
    for offset in range(120):
        is_post_burst = any(0 < offset - burst_day <= 3 for burst_day in burst_days)
        invites_sent = 100 if offset in burst_days else 40
        counts_by_agent = {
            1: (80, 20),
            2: (invites_sent, 0 if is_post_burst else invites_sent // 4),
            3: (invites_sent, invites_sent // 4),
        }
        for agent_sk, (invites, accepts) in counts_by_agent.items():
            event_types = [INVITE] * invites + [ACCEPT] * accepts
            events += [
                event(event_type, day(offset), agent_sk=agent_sk)
                for event_type in event_types
            ]
    agents_df = create_df(
        spark, DIM_AGENT, [(1, "", "", 30), (2, "", "", 100), (3, "", "", 100)]
    )
    restriction_rows = [
        (1, 3, "RESTRICTED", day(31)),
        (2, 3, "LIFTED", day(33)),
        (3, 1, "LIFTED", day(9)),
    ]
    fact_df = create_df(spark, FACT, facts(*events))
    restrictions_df = create_df(spark, AGENT_RESTRICTIONS, restriction_rows)
    limits_df = estimate_safe_limits(fact_df, agents_df, restrictions_df)
    assert collect_sorted_rows(limits_df, "agent_sk", "safe_invite_limit") == [
        (1, 80),
        (2, 40),
        (3, 40),
    ]


def test_safe_limit_is_learned_despite_frequent_bursts_with_warnings(spark):
    daily_invites = [30 if offset % 4 == 0 else 10 for offset in range(80)]
    events = [
        event(INVITE, day(offset))
        for offset, count in enumerate(daily_invites)
        for _ in range(count)
    ]
    restriction_rows = [
        (offset, 1, "WARNED", day(offset + 1)) for offset in range(0, 80, 4)
    ]
    fact_df = create_df(spark, FACT, facts(*events))
    agents_df = create_df(spark, DIM_AGENT, [(1, "", "", 30)])
    limits_df = estimate_safe_limits(
        fact_df, agents_df, create_df(spark, AGENT_RESTRICTIONS, restriction_rows)
    )
    assert collect_sorted_rows(limits_df, "safe_invite_limit", "invite_basis") == [
        (10, "LEARNED")
    ]


def test_forecast_retains_weekly_seasonality_from_older_history(spark):
    monday_events = [
        event(ACCEPT, day(7 * week)) for week in range(10) for _ in range(200)
    ]
    forecast_df = forecast_acceptances(
        create_df(spark, FACT, facts(*monday_events)), day(7 * 19).date()
    )
    monday, *other_days = (
        value
        for _, value in collect_sorted_rows(forecast_df, "forecast_date", "forecast")
    )
    assert monday > 5 * max(other_days)


def test_clusters_converge_with_low_initial_iteration_limit(spark, monkeypatch):
    monkeypatch.setattr(clustering, "_FIRST_ITERATIONS", 1)
    invite_counts = np.random.default_rng(0).integers(1, 60, 200)
    sender_sks = [
        agent_sk
        for agent_sk, invite_count in enumerate(invite_counts)
        for _ in range(invite_count)
    ]
    fact_df = create_df(
        spark,
        FACT,
        facts(*[event(INVITE, START, agent_sk=agent_sk) for agent_sk in sender_sks]),
    )
    assert_clusters_converged(cluster_agents(fact_df).collect(), clusters=4)


def test_high_cardinality_feature_values_do_not_collide(spark, folder):
    examples_df = spark.range(600_000).selectExpr(
        "'L' AS lead_id",
        "NULL AS touched_at",
        "id % 2 = 0 AS succeeded",
        "id % 150000 AS agent_sk",
    )
    conversion.train(examples_df, folder)
    predictions_df = (
        conversion.predict(examples_df, folder)
        .select("succeeded", "probability")
        .distinct()
    )
    (_, negative_score), (_, positive_score) = collect_sorted_rows(predictions_df)
    assert negative_score < 0.5 < positive_score
