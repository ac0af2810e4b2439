import json

import pytest

from tidewater.plans import research

# Feed records below are made up for the test; the author fields stand in for
# the personal data that landing must drop.
FULL = {
    "id": "W88", "doi": "10.5555/kelp", "title": " Kelp\u00a0fibres  at sea", "publication_date": "2025-02-28",
    "publication_year": 2025, "type": "preprint", "language": "pt", "is_retracted": False, "is_xpac": None,
    "primary_topic": {"id": "T9", "display_name": "Marine fibres", "score": 0.375, "subfield": {"id": "subfields/2507"}},
    "sustainable_development_goals": [{"id": "sdg/14", "score": 0.75}, {"id": "sdg/12"}],
    "open_access": {"is_oa": False, "oa_status": "closed"}, "cited_by_count": 41, "fwci": 0.5,
    "authorships": [
        {"institutions": [{"id": "I70", "country_code": "PT"}, {"id": "I12", "country_code": "BR"}],
         "author": {"display_name": "Invented Name", "orcid": "0000"}, "raw_author_name": "I. Name"},
        {"institutions": []}, {"institutions": [{"id": None, "country_code": "CL"}, {"id": "I70", "country_code": "PT"}]}],
    "created_date": "2025-03-01", "updated_date": "2025-03-30T01:15:00.25-03",
}


def land(spark, records):
    rows = [("2026-10-01", r if isinstance(r, str) else json.dumps(r)) for r in records]
    return research.land_feed_records(spark.createDataFrame(rows, "fetch_date string, record string"))


def test_landing_flattens_and_drops_people(spark):
    landed = land(spark, [FULL])
    row = landed.first()
    assert row.title == " Kelp\u00a0fibres  at sea" and row.topic_score == 0.375
    assert row.institution_ids == ["I70", "I12"] and row.country_codes == ["PT", "BR", "CL"]
    assert row.sdg_ids == ["sdg/14", "sdg/12"]
    assert row.created_date == "2025-03-01T00:00:00.000000"
    assert row.updated_date == "2025-03-30T04:15:00.250000"
    text = " ".join(landed.columns)
    for personal in ["author", "orcid", "raw", "display_name", "affiliation"]:
        assert personal not in text


def test_sparse_record_gets_nulls_and_empty_lists(spark):
    row = land(spark, [{"id": "W2", "title": None}]).first()
    assert row.id == "W2" and row.doi is None and row.topic_id is None and row.is_oa is None
    assert row.sdg_ids == [] and row.institution_ids == [] and row.country_codes == []
    assert row.created_date is None


def test_record_without_id_fails(spark):
    with pytest.raises(Exception, match="without id"):
        land(spark, [{"title": "no id"}]).collect()


@pytest.mark.parametrize("zone", ["UTC", "Europe/Berlin"])
def test_type_feed_parses_dates(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        check_dates(spark)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def check_dates(spark):
    typed = research.type_feed(land(spark, [FULL, {"id": "W3", "updated_date": "2026-03-29T02:30:00"}]))
    rows = {r.id: r for r in typed.collect()}
    assert str(rows["W88"].updated_date) == "2025-03-30 04:15:00.250000"
    assert str(rows["W3"].updated_date) == "2026-03-29 02:30:00"
    assert rows["W88"].source == "api" and rows["W88"].in_scope and rows["W88"].is_xpac is False
