"""Physical plans: no Python functions of single columns, limited top-k, pruned scans."""

from __future__ import annotations

import re

import pytest

from lexitrend.plans import event_queries, text_queries

LAZY_TEXT = [
    "tokenize_lines", "cooccurrence_counts", "bigram_counts", "skipgram_counts", "top_cooccurring_words_k10",
    "top_next_words_alpha", "top_words_within_distance3", "document_top_next_words", "document_top_cooccurring_words",
]
LAZY_EVENTS = [
    "parse_event_lines", "event_reject_summary", "watchlist_mentions", "state_actor_rows", "weekly_top10_places",
    "weekly_peak_place", "weekly_top5_leaders_unfiltered", "event_week_labels", "weekly_intense_places",
]
RANKED = {"top_cooccurring_words_k10", "top_next_words_alpha", "top_words_within_distance3", "document_top_next_words",
          "document_top_cooccurring_words", "weekly_top10_places", "weekly_peak_place", "weekly_top5_leaders_unfiltered"}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY_TEXT + LAZY_EVENTS)
def test_plan_shape(spark, tiny, name):
    mod = text_queries if name in LAZY_TEXT else event_queries
    plan = _plan(getattr(mod, name)(spark, tiny))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    if name in RANKED:
        assert "WindowGroupLimit" in plan


@pytest.mark.parametrize("name", ["cooccurrence_counts", "cooccurrence_counts_alpha"])
def test_same_line_pairs_are_summed_before_any_shuffle(spark, tiny, name):
    """Only the lines' words move between tasks, not the pairs made of them."""
    plan = _plan(getattr(text_queries, name)(spark, tiny))
    assert plan.count("Exchange ") == 1 and "Aggregate" not in plan


@pytest.mark.parametrize("name", ["top_cooccurring_words_k10", "document_top_cooccurring_words"])
def test_same_line_neighbours_are_ranked_without_shuffling_pairs(spark, tiny, name):
    plan = _plan(getattr(text_queries, name)(spark, tiny))
    assert plan.count("Exchange ") == 2 and "Aggregate" not in plan


def test_document_scan_skips_unused_columns(spark, tiny):
    plan = _plan(text_queries.document_top_next_words(spark, tiny))
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan


def test_event_scan_reads_only_the_value(spark, tiny):
    plan = _plan(event_queries.weekly_top10_places(spark, tiny))
    assert "ReadSchema: struct<value:string>" in plan


def test_bounded_error_top_k_sorts_and_shuffles_twice(spark, tiny):
    """One sort and one shuffle for the group partials, one of each for the survivors."""
    plan = _plan(text_queries.approx_top_cooccurring_words(spark, tiny))
    assert len(re.findall(r"^\W*Sort \[", plan, re.M)) == 2
    assert plan.count("Exchange ") == 2
