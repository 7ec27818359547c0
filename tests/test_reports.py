"""Reports checked against brute-force versions, and the order of the sorted reports."""

from __future__ import annotations

import math

import numpy as np
import pytest

from trendlake.operators import reports
from trendlake.plans import queries


@pytest.fixture(scope="module")
def enriched_pdf(spark, small):
    cols = ["region", "year", "month", "category_title", "channel_title", "views", "trending_date",
            "engagement_rate", "tag_count", "title_length", "publish_hour", "days_to_trend"]
    return queries.enrich_trending(spark, small).select(cols).toPandas()


def test_correlation_equals_pearson_of_complete_pairs(spark, small, enriched_pdf):
    got = {r.region: r for r in queries.engagement_correlation(spark, small).collect()}
    for region, group in enriched_pdf.groupby("region"):
        for other in ("tag_count", "title_length", "publish_hour", "days_to_trend"):
            pairs = group[["engagement_rate", other]].dropna().astype(float)
            value = getattr(got[region], f"corr_{other}")
            if len(pairs) < 2 or pairs.std().min() == 0:
                assert value is None
            else:
                expected = float(np.corrcoef(pairs["engagement_rate"], pairs[other])[0, 1])
                assert value == pytest.approx(expected, rel=1e-9, abs=1e-12)


def test_approximate_channels_within_error(spark, small, enriched_pdf):
    exact = enriched_pdf.groupby(["year", "month", "region", "category_title"], dropna=False)["channel_title"].nunique()
    got = queries.approx_unique_channels(spark, small).toPandas()
    assert len(got) == len(exact)
    merged = got.set_index(["year", "month", "region", "category_title"])
    within_5 = 0
    for key, n in exact.items():
        est = merged.loc[tuple(None if (isinstance(k, float) and math.isnan(k)) else k for k in key), "approx_channels"]
        est = float(np.asarray(est).ravel()[0])
        assert abs(est - n) <= 0.1 * n
        within_5 += abs(est - n) <= 0.05 * n
    assert within_5 >= 0.95 * len(exact)


def test_approximate_quantiles_within_rank_error(spark, small, enriched_pdf):
    rows = enriched_pdf.dropna(subset=["trending_date"])
    got = {(r.region, r.year, r.month): r for r in queries.approx_views_quantiles(spark, small).collect()}
    for (region, year, month), group in rows.groupby(["region", "year", "month"]):
        views = np.sort(group["views"].to_numpy())
        n = len(views)
        r = got[(region, int(year), int(month))]
        assert r.row_count == n
        for q, value in ((0.5, r.median_views), (0.9, r.p90_views)):
            exact_pos = math.ceil(q * n)
            positions = np.nonzero(views == value)[0] + 1
            assert len(positions) and min(abs(positions - exact_pos)) <= max(1, 0.01 * n)


def _sorted(rows, key):
    return rows == sorted(rows, key=key)


def test_sorted_reports_come_in_report_order(spark, small):
    enriched = queries.enrich_trending(spark, small)
    top = reports.top_trending_by_region(enriched).collect()
    assert top and _sorted(top, key=lambda r: (r.region, -r.trending_date.toordinal(), r.trending_rank))

    def nulls_last(v, descending=False):
        if v is None:
            return (1, 0)
        return (0, -v if descending else v)

    analysis = reports.engagement_analysis(enriched).collect()
    assert _sorted(analysis, key=lambda r: (nulls_last(r.region and 0), r.region or "",
                                            nulls_last(r.avg_engagement_rate, True), r.category_title is None,
                                            r.category_title or ""))
    trends = reports.category_trends(enriched).collect()
    assert _sorted(trends, key=lambda r: (nulls_last(r.year, True), nulls_last(r.month, True), r.region or "",
                                          -r.trending_video_count, r.category_title is None,
                                          r.category_title or ""))
    shares = {}
    for r in trends:
        shares.setdefault((r.year, r.month, r.region), []).append(r.category_share_pct)
    assert all(abs(sum(v) - 100) <= 0.05 * len(v) + 1e-9 for v in shares.values())
