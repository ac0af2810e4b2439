import datetime as dt

from tidewater import schemas
from tidewater.plans import research
from tidewater.plans import sustainability as sus

AS_OF = dt.date(2026, 10, 6)


def works(spark, rows):
    full = []
    for r in rows:
        row = {c: None for c in schemas.WORKS.names}
        row.update(source="snapshot", **r)
        full.append(row)
    return spark.createDataFrame(full, schemas.WORKS)


def test_stage_flags(spark):
    dates = [dt.date(2026, 9, 20), dt.date(2026, 12, 1), dt.date(2030, 1, 1), None]
    df = works(spark, [dict(id=f"W{i}", publication_date=d, publication_year=d.year if d else None)
                       for i, d in enumerate(dates)])
    got = {r.work_id: (r.is_future_dated, r.is_beyond_current_year, r.is_xpac, r.cited_by_count, r.has_sdg)
           for r in research.stage_works(df, AS_OF).collect()}
    assert [got[f"W{i}"][:2] for i in range(4)] == [(False, False), (True, False), (True, True), (False, False)]
    assert got["W0"][2:] == (False, 0, False)


def test_countable_works(spark):
    df = works(spark, [
        dict(id="W1", publication_year=2024), dict(id="W2", publication_year=2024, is_xpac=True),
        dict(id="W3", publication_year=2024, is_retracted=True), dict(id="W4", publication_year=2030),
        dict(id="W5", publication_year=None)])
    got = [r.work_id for r in research.countable_works(research.stage_works(df, AS_OF)).collect()]
    assert got == ["W1"]


def test_works_by_country_year_golden(spark):
    df = works(spark, [
        dict(id="W1", publication_year=2024, is_oa=True, sdg_ids=["sdg/1"], cited_by_count=4,
             fwci=1.5, country_codes=["DE"]),
        dict(id="W2", publication_year=2024, is_oa=False, sdg_ids=[], cited_by_count=0, fwci=None,
             country_codes=["DE", "NL"]),
        dict(id="W3", publication_year=2024, country_codes=[])])
    counted = research.countable_works(research.stage_works(df, AS_OF))
    got = {r.country_code: r for r in
           research.works_by_country_year(research.work_countries(counted)).collect()}
    assert set(got) == {"DE", "NL"}
    de, nl = got["DE"], got["NL"]
    assert (de.works, de.open_access_share, de.sdg_tagged_share, de.citations, de.mean_fwci) == (2, 0.5, 0.5, 4, 1.5)
    assert (nl.works, nl.open_access_share, nl.sdg_tagged_share, nl.mean_fwci) == (1, 0.0, 0.0, None)


def test_topic_trends_share_leaves_out_topicless_works(spark):
    df = works(spark, [dict(id=f"W{i}", publication_year=2024, topic_id=t, topic_name=n)
                       for i, (t, n) in enumerate([("T1", "A"), ("T1", "B"), ("T2", "A"), (None, None)])])
    got = {r.topic_id: (r.topic_name, r.works, r.share_of_year)
           for r in research.topic_trends(research.countable_works(research.stage_works(df, AS_OF))).collect()}
    assert got == {"T1": ("B", 2, 0.6667), "T2": ("A", 1, 0.3333)}


def history(spark, rows):
    full = [(f, y, p, c, s, None, a, kg, None, 1, None, None) for f, y, p, c, s, a, kg in rows]
    return spark.createDataFrame(full, schemas.HISTORY)


CODES = [("Germany", "DE"), ("Czechia", "CZ"), ("United Kingdom", "GB"), ("Serbia", "RS")]


def test_reporting_coverage_states(spark):
    # Serbia skips 2012, the United Kingdom leaves after 2011, Czechia starts in 2013; a row without code gives no cell.
    reports = {"Serbia": {2011: ["s1", "s2"], 2013: ["s1"]}, "United Kingdom": {2011: ["g"]}, "Czechia": {2013: ["c", "d", "e"]},
               "Germany": {2012: ["k"]}, "Nowhere": {2010: ["n"]}}
    rows = [(f, y, p, c, "1", "x", 2.5) for c, years in reports.items() for y, fs in years.items() for f in fs
            for p in ("CO", "NH3")]
    exits = spark.createDataFrame([("GB", 2011, "withdrew")], schemas.REPORTING_EXITS)
    staged = sus.stage_air_releases(history(spark, rows), spark.createDataFrame(CODES, schemas.COUNTRY_CODES))
    got = {}
    for r in sus.reporting_coverage(staged, exits).orderBy("reporting_year").collect():
        got.setdefault(r.country_code, []).append((r.status, r.facilities))
    assert got == {"RS": [("reported", 2), ("missing", 0), ("reported", 1)],
                   "GB": [("reported", 1), ("left", 0), ("left", 0)],
                   "CZ": [("not yet reporting", 0), ("not yet reporting", 0), ("reported", 3)],
                   "DE": [("not yet reporting", 0), ("reported", 1), ("missing", 0)]}


def test_chemical_sector_sums_and_counts(spark):
    rows = [("F1", 2020, sus.CO2, "Germany", "4", sus.POLYMER_ACTIVITY, 2000.0),
            ("F1", 2020, sus.NMVOC, "Germany", "4", sus.POLYMER_ACTIVITY, 500.0),
            ("F2", 2020, sus.CO2, "Germany", "4", "4(b)", 1000.0),
            ("F2", 2020, "CONFIDENTIAL", "Germany", "4", "4(b)", None),
            ("F3", 2020, sus.CO2, "Germany", "3", "3(a)", 9000.0),
            ("F4", 2020, "Methane", "Atlantis", "4", "4(b)", 1.0)]
    codes = spark.createDataFrame(CODES, schemas.COUNTRY_CODES)
    staged = sus.stage_air_releases(history(spark, rows), codes)
    got = {r.country_code: r for r in sus.chemical_sector_by_country_year(staged).collect()}
    de = got["DE"]
    assert (de.chemical_facilities, de.polymer_facilities, de.chemical_co2_tonnes, de.polymer_co2_tonnes,
            de.polymer_nmvoc_tonnes, de.confidential_values) == (2, 1, 3.0, 2.0, 0.5, 1)
    none = got[None]
    assert (none.chemical_facilities, none.chemical_co2_tonnes, none.polymer_co2_tonnes) == (1, None, None)


def test_chemical_product_with_a_hot_country_matches_plain_sums(spark):
    import random
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        country = "Germany" if i % 3 == 0 else rng.choice(["Czechia", "Serbia", "United Kingdom"])
        pollutant = rng.choice([sus.CO2, sus.NMVOC, "Methane"])
        activity = rng.choice([sus.POLYMER_ACTIVITY, "4(b)"])
        kg = None if i % 17 == 0 else float(rng.randint(1, 10_000))
        rows.append((f"F{i % 400}", 2000 + i % 5, f"{pollutant}#{i}" if pollutant == "Methane" else pollutant,
                     country, "4", activity, kg))
    # One row per key, as a release guarantees.
    seen, unique = set(), []
    for r in rows:
        if (r[0], r[1], r[2]) not in seen:
            seen.add((r[0], r[1], r[2]))
            unique.append(r)
    codes = spark.createDataFrame(CODES, schemas.COUNTRY_CODES)
    got = {(r.country_code, r.reporting_year): r for r in
           sus.chemical_sector_by_country_year(sus.stage_air_releases(history(spark, unique), codes)).collect()}
    code = dict(CODES)
    expected = {}
    for f, y, p, c, _, a, kg in unique:
        e = expected.setdefault((code[c], y), {"fac": set(), "poly": set(), "co2": None, "conf": 0})
        e["fac"].add(f)
        if a == sus.POLYMER_ACTIVITY:
            e["poly"].add(f)
        if p == sus.CO2 and kg is not None:
            e["co2"] = (e["co2"] or 0.0) + kg / 1000.0
        e["conf"] += kg is None
    assert set(got) == set(expected)
    for k, e in expected.items():
        r = got[k]
        assert (r.chemical_facilities, r.polymer_facilities, r.confidential_values) == \
            (len(e["fac"]), len(e["poly"]), e["conf"])
        assert (r.chemical_co2_tonnes is None) == (e["co2"] is None)
        if e["co2"] is not None:
            assert abs(r.chemical_co2_tonnes - e["co2"]) < 1e-6
