"""Each deterministic job against its DuckDB statement, on a small scale and
on the odd tables (NULLs, repeated rows, repeated keys)."""

import os

import pytest

from commentlab.plans import  table_reports, text_reports

from .oracle import assert_same


ANSI_CASES = [
    (text_reports.text_terms, text_reports.BODY_TERMS_SQL),
    (text_reports.term_bag_sizes, text_reports.TERM_BAG_SIZES_SQL),
    (text_reports.term_occurrences, text_reports.TERM_OCCURRENCES_SQL),
    (table_reports.label_targets, table_reports.BOTH_TARGETS_SQL),
]


@pytest.mark.parametrize("job,sql", ANSI_CASES, ids=[c[0].__name__ for c in ANSI_CASES])
def test_jobs_do_not_depend_on_ansi_mode(spark, data_root, job, sql):
    root = os.path.join(data_root, "odd")
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false" if before == "true" else "true")
    try:
        assert_same(job(spark, root), root, sql)
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
