"""Recommendation profiles, scaling, centroids, rules and similar-member search."""

from __future__ import annotations

import numpy as np
import pytest

from telcolens.plans.context import JobContext
from telcolens.plans.subscriptions import BASE_SUBSCRIPTIONS_SQL
from telcolens.plans.reco import backtest, profiles, similar
from tests.sql_compare import assert_same, run_sql


def test_profiles_scaling_and_p80(spark, sf001):
    assert_same(profiles.reco_profiles_job(spark, sf001), sf001, profiles.RECO_PROFILES_SQL, key=["member_id"])
    assert_same(profiles.reco_scaled_features_job(spark, sf001), sf001, profiles.RECO_SCALED_FEATURES_SQL, key=["member_id"], rel=1e-7)
    assert_same(profiles.ltv_p80_job(spark, sf001), sf001, profiles.LTV_P80_SQL)


def test_p80_approx_rank_error(spark, sf001):
    est = profiles.ltv_p80_approx_job(spark, sf001).first()[0]
    ltv = np.sort(run_sql(sf001, profiles.RECO_PROFILES_SQL)["ltv"].astype(float).to_numpy())
    n = len(ltv)
    lo = np.searchsorted(ltv, est, side="left") / n
    hi = np.searchsorted(ltv, est, side="right") / n
    assert lo - 0.01 <= 0.8 <= hi + 0.01


def test_region_pool(spark, sf001):
    assert_same(similar.region_pool_job(spark, sf001), sf001, similar.REGION_POOL_SQL, key=["member_id"])


def test_similar_members_brute_force(spark, sf001):
    ctx = JobContext.open(spark, sf001)
    got = similar.similar_members(ctx).collect()
    cands = similar.candidates(ctx)
    pool = similar.region_pool(cands)
    scaled = {r.member_id: (r.region, np.array(r.features)) for r in
              profiles.standardise(cands, similar.SIMILARITY_FEATURES, by=["region"], fit_on=pool).collect()}
    pool_ids = {r.member_id for r in pool.select("member_id").collect()}
    by_member = {}
    for r in got:
        by_member.setdefault(r.member_id, []).append(r)
    assert set(by_member) <= set(scaled)
    for mid in list(scaled)[:200]:
        region, v = scaled[mid]
        cand = []
        for other in pool_ids:
            if other == mid or scaled[other][0] != region:
                continue
            w = scaled[other][1]
            d = np.linalg.norm(v) * np.linalg.norm(w)
            cand.append((-(0.0 if d == 0 else float(v @ w / d)), other))
        cand.sort()
        expect = [o for _, o in cand[:10]]
        rows = sorted(by_member.get(mid, []), key=lambda r: r.rank)
        assert [r.neighbour_id for r in rows] == expect


def test_similar_members_lsh_recall(spark, sf001):
    ctx = JobContext.open(spark, sf001)
    exact = {(r.member_id, r.neighbour_id): r.similarity for r in similar.similar_members(ctx).collect()}
    approx = similar.similar_members_lsh(ctx).collect()
    per_member = {}
    for r in approx:
        per_member.setdefault(r.member_id, []).append(r)
        assert r.member_id != r.neighbour_id
    assert all(len(v) <= 10 for v in per_member.values())
    hits = sum((r.member_id, r.neighbour_id) in exact for r in approx)
    assert hits >= 0.9 * len(exact)
    for r in approx:
        if (r.member_id, r.neighbour_id) in exact:
            assert r.similarity == pytest.approx(exact[(r.member_id, r.neighbour_id)], abs=1e-12)


def test_votes_and_similar_top3(spark, sf001):
    ctx = JobContext.open(spark, sf001)
    neighbour_frame = similar.similar_members(ctx).checkpoint(eager=True)
    neighbours = neighbour_frame.collect()
    plans = {r.member_id: r.product_id for r in similar.current_plan(ctx).collect()}
    expect = {}
    for r in neighbours:
        p = plans.get(r.neighbour_id)
        if p is None or p == plans.get(r.member_id):
            continue
        expect[(r.member_id, p)] = expect.get((r.member_id, p), 0) + 1
    vote_frame = similar.neighbour_votes(ctx, neighbour_frame)
    votes = vote_frame.collect()
    assert {(r.member_id, r.product_id): r.votes for r in votes} == expect
    top = similar.similar_reco_top3(ctx, vote_frame).collect()
    names = {r.product_id: r.product_name for r in ctx.table("products").collect()}
    info = {r.member_id: r for r in similar.candidates(ctx).collect()}
    cfg = similar.DEFAULT_RULES
    best = {}
    for (m, p), v in expect.items():
        name = names[p]
        score = v * 10
        for word, lo, hi in cfg.age_bands:
            if word in name and lo <= info[m].age <= hi:
                score += 20
                break
        if info[m].household_type >= 3 and "Family" in name:
            score += 15
        best.setdefault(m, []).append((-score, p))
    got = {}
    for r in top:
        got.setdefault(r.member_id, []).append((r.rank, r.product_id, r.score))
    for m, cands in best.items():
        cands.sort()
        want = [(i + 1, p, -s) for i, (s, p) in enumerate(cands[:3])]
        assert sorted(got[m]) == want


def test_backtest(spark, sf001):
    """Plans at the cutoff, votes and later changes worked out once more from the subscription periods."""
    ctx = JobContext.open(spark, sf001)
    neighbours = similar.similar_members(ctx).checkpoint(eager=True)
    rows = {r.member_id: r for r in backtest.judged_members(ctx, neighbours).collect()}
    periods = run_sql(sf001, BASE_SUBSCRIPTIONS_SQL)
    cutoff, end = np.datetime64("2024-10-01"), np.datetime64("2024-12-30")
    held = periods[(periods.started_at <= cutoff) & ~(periods.end_at <= cutoff)].sort_values(["started_at", "subscription_id"])
    own = held.groupby("member_id")["product_id"].last()
    taken = {}
    for p in periods[(periods.started_at > cutoff) & (periods.started_at <= end)].itertuples():
        if own.get(p.member_id) != p.product_id:
            taken.setdefault(p.member_id, set()).add(p.product_id)
    voted = {}
    for r in neighbours.collect():
        plan = own.get(r.neighbour_id)
        if plan is not None and plan != own.get(r.member_id):
            voted.setdefault(r.member_id, set()).add(plan)
    assert set(rows) == set(taken) & set(voted) and rows
    counts = own.value_counts().reset_index().sort_values(["count", "product_id"], ascending=[False, True])["product_id"].tolist()
    for m, r in rows.items():
        assert set(r.taken) == taken[m] and set(r.similar_members) <= voted[m] and len(r.similar_members) == min(3, len(voted[m]))
        assert r.most_popular == [p for p in counts if p != own.get(m)][:3]
    result = {r.method: r for r in backtest.recommendation_backtest_job(spark, sf001).collect()}
    for method in ("similar_members", "most_popular"):
        hits = sum(bool(set(r[method]) & set(r.taken)) for r in rows.values())
        assert (result[method].members, result[method].hits) == (len(rows), hits) and result[method].hit_rate == hits / len(rows)
