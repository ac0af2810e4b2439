"""Counts kept current by changes alone equal counts made anew."""

from pyspark.sql import functions as F

from tidewater import jobs


def test_last_counts_equal_the_product(spark, tiny):
    rows = jobs.figures_changed_by_feed_day(spark, tiny).collect()
    assert rows and len({r[:3] for r in rows}) == len(rows)
    product = {(r.country_code, r.publication_year): (r.works, r.open_access_works)
               for r in jobs.works_by_country_year(spark, tiny).collect()}
    cells = {}
    for r in sorted(rows, key=lambda r: r.fetch_date):
        before, after = (r.works_before, r.open_access_before), (r.works_after, r.open_access_after)
        assert before != after and min(after) >= 0
        assert cells.get((r.country_code, r.publication_year), before) == before
        cells[r.country_code, r.publication_year] = after
    assert all(product.get(cell, (0, 0)) == last for cell, last in cells.items())
    store = jobs._full_store(spark, tiny)
    recorded = len(store.entries("feed_changes"))
    assert recorded and jobs.figures_changed_by_feed_day(spark, tiny).where(F.col("works_after") < 0).count() == 0
    assert len(store.entries("feed_changes")) == recorded  # nothing is worked out twice
