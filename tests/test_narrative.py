"""Sentences of the site report."""

import re

from shiftcast.plans import forecast_jobs, run_jobs, trend_jobs


def test_every_site_has_its_history_and_tracking_sentence(spark, sf0001):
    rows = run_jobs.narrative_report(spark, sf0001).collect()
    texts = {(r.site, r.section): r.text for r in rows}
    assert len(texts) == len(rows) and all(text and text.endswith(".") for text in texts.values())

    moved = {r.site: r["count"] for r in trend_jobs.notable_trends(spark, sf0001).groupBy("site").count().collect()}
    for site in {r.site for r in trend_jobs.block_trends(spark, sf0001).select("site").distinct().collect()}:
        start = f"{moved[site]} weekday" if site in moved else "No weekday block"
        assert texts[site, "history"].startswith(start)

    tracked = forecast_jobs.actual_tracking(spark, sf0001).collect()
    assert tracked
    for r in tracked:
        text = texts[r.site, "tracking"]
        assert text.startswith(f"At {r.ts:%H:%M} the site had received ")
        gap = re.search(r"([+-][\d,.]+)%", text)
        assert (gap is None) == (r.gap_pct is None)
        assert gap is None or abs(float(gap[1].replace(",", "")) - r.gap_pct) <= 0.0501
