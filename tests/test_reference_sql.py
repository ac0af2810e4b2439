"""Each job with reference SQL must return the same rows as that SQL run by DuckDB."""

import datetime as dt

import duckdb
import pytest

from tidewater import jobs, reference_sql

TABLES = ["work_snapshot", "api_records", "deleted_works", "air_release_rows", "release_folders",
          "country_codes", "reporting_exits", "run_limits", "pipeline_runs", "table_writes",
          "lineage_nodes", "lineage_edges"]
SQL = reference_sql.all_sql()


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


@pytest.fixture(scope="module")
def duck(tiny):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tiny}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, tiny, duck, name):
    expected = [_norm(r) for r in duck.execute(SQL[name]).fetchall()]
    columns = [d[0] for d in duck.description]
    df = getattr(jobs, name)(spark, tiny)
    assert df.columns == columns
    got = [_norm(tuple(r)) for r in df.collect()]
    assert sorted(got, key=_key) == sorted(expected, key=_key)




def test_jobs_match_reference_sql_on_odd_tables(spark, data_root):
    """The same comparison over the small tables with NULLs, repeats and repeated keys."""
    odd = f"{data_root}/odd"
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{odd}/{t}.parquet')")
    mismatched = []
    for name in sorted(SQL):
        expected = sorted((_norm(r) for r in con.execute(SQL[name]).fetchall()), key=_key)
        got = sorted((_norm(tuple(r)) for r in getattr(jobs, name)(spark, odd).collect()), key=_key)
        if got != expected:
            mismatched.append(name)
    assert mismatched == []
