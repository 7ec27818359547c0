"""Physical plan shape of the main jobs: joins, shuffles, pushdown and no Python evaluation."""

from __future__ import annotations

import re

from trendlake.operators import reports
from trendlake.plans import queries
from trendlake.sources import tables


def executed_plan(df) -> str:
    """The final adaptive plan after running ``df``, without the initial plan."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def test_enrichment_broadcasts_lookups_and_shares_the_window_shuffle(spark, small):
    plan = executed_plan(queries.enriched_rows(spark, small))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert "ReusedExchange" in plan
    day_exchanges = re.findall(r"Exchange hashpartitioning\(region#\d+, trending_date#\d+, \d+\)", plan)
    assert len(day_exchanges) == 1
    assert not re.findall(r"Exchange hashpartitioning\([^)]*category_title", plan)
    for python in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python not in plan


def test_reports_on_the_written_table_prune_partitions_and_columns(spark, small, work_dir):
    tables.replace_table(queries.enriched_rows(spark, small), work_dir, "enriched_trending")
    enriched = tables.read_table(spark, work_dir, "enriched_trending")
    top = reports.top_trending_by_region(enriched)
    plan = top._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*year#\d+ >= 2024|PartitionFilters: \[[^\]]*year#\d+ > 2024", plan)
    assert "PushedFilters: [IsNotNull(trending_date)" in plan or "GreaterThanOrEqual(trending_date" in plan
    read_schema = re.search(r"ReadSchema: struct<([^>\n]*)", plan).group(1)
    assert "description" not in read_schema and "tags_array" not in read_schema
    analysis = reports.engagement_analysis(enriched)
    assert re.search(r"PartitionFilters: \[[^\]]*year#\d+ >= 2024",
                     analysis._jdf.queryExecution().executedPlan().toString())


def test_reports_without_ranks_or_channel_counts_do_not_compute_them(spark, small):
    for report in (queries.category_trends, queries.content_type_mix, queries.engagement_correlation):
        plan = report(spark, small)._jdf.queryExecution().optimizedPlan().toString()
        assert "channel_trending_count" not in plan and "trending_rank" not in plan


def test_top_k_uses_a_window_group_limit(spark, small):
    plan = executed_plan(queries.channel_leaderboard(spark, small))
    assert "WindowGroupLimit" in plan


def test_deduplication_combines_on_the_map_side(spark, small):
    plan = queries.clean_rows(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "partial_min(struct(" in plan


def test_jobs_that_use_clean_rows_several_times_deduplicate_them_once(spark, work_dir):
    from rows import raw_rows

    rows = [{"video_id": video, "trending_date": f"24.{day}.01"} for video in "abc" for day in (15, 16)]
    raw_rows(spark, *rows).write.parquet(f"{work_dir}/trend_rows.parquet")
    for job in (queries.tag_pairs, queries.forecast_next_day_views):
        plan = job(spark, work_dir)._jdf.queryExecution().optimizedPlan().toString()
        assert "min(struct(" not in plan, job.__name__
