"""Jobs whose result plain SQL states, checked against DuckDB on the same tables."""

import pytest

from compare import assert_same_rows, duck_rows, rows_of
from keyforge.plans import records as rec

CASES = [
    (rec.dedup_redeliveries, rec.DEDUP_REDELIVERIES_SQL, ["record_log"]),
    (rec.offset_gaps, rec.OFFSET_GAPS_SQL, ["record_log"]),
    (rec.late_records, rec.LATE_RECORDS_SQL, ["record_log"]),
    (rec.group_offsets_latest, rec.GROUP_OFFSETS_LATEST_SQL, ["group_offsets"]),
    (rec.consumer_lag, rec.CONSUMER_LAG_SQL, ["group_offsets", "record_log"]),
    (rec.oversize_records, rec.OVERSIZE_RECORDS_SQL, ["record_log"]),
    (rec.partition_skew, rec.PARTITION_SKEW_SQL, ["record_log"]),
]


@pytest.mark.parametrize("job,sql,names", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["tables", "odd_tables"])
def test_job_matches_sql(spark, request, which, job, sql, names):
    d = request.getfixturevalue(which)
    assert_same_rows(rows_of(job(spark, d)), duck_rows(sql, d, names))
