import os
import tempfile

from tidewater import schemas
from tidewater.sources.files import read_seed_csv, read_tombstones_csv


def test_tombstone_csv_round_trip(spark, tiny):
    out = os.path.join(tempfile.mkdtemp(prefix="tw-test-"), "deleted")
    src = spark.read.parquet(f"{tiny}/deleted_works.parquet")
    src.write.option("header", True).option("compression", "gzip").csv(out)
    back = read_tombstones_csv(spark, out)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, src.select("work_id", "deleted_date").collect()))


def test_seed_csv_keeps_declared_types_and_quotes(spark):
    folder = tempfile.mkdtemp(prefix="tw-test-")
    with open(os.path.join(folder, "exits.csv"), "w", encoding="utf-8") as fh:
        fh.write('country_code,last_reporting_year,reason\nGB,2019,"Left, then ""reported"" elsewhere\nsince"\n')
    row = read_seed_csv(spark, folder, schemas.REPORTING_EXITS).first()
    assert (row.country_code, row.last_reporting_year) == ("GB", 2019)
    assert row.reason == 'Left, then "reported" elsewhere\nsince'
