"""The jobs against their SQL, and the plans that they run."""

import re

import duckdb
import pytest

from guestkeep.cli import main
from guestkeep.llm import queries
from tests.support import assert_same_rows

TABLES = ("documents", "embeddings", "pages")
SQL_BY_QUERY = {
    queries.exact_copies: queries.EXACT_DUPLICATES_SQL,
    queries.near_copies: queries.NEAR_DUPLICATES_SQL,
    queries.texts_without_templates: queries.TEXTS_WITHOUT_TEMPLATES_SQL,
    queries.archived_pages: queries.ARCHIVED_PAGES_SQL,
    queries.nearest_embeddings: queries.NEAREST_EMBEDDINGS_SQL,
    queries.url_verdicts: queries.URL_VERDICTS_SQL,
}
JVM_ONLY_QUERIES = (
    queries.exact_copies,
    queries.texts_without_templates,
    queries.source_mix,
)
JOBS = [job for jobs in queries.JOBS.values() for job in jobs]


@pytest.mark.parametrize("job", SQL_BY_QUERY)
def test_against_sql(spark, medium, side_by_side, job):
    def check(job):
        with duckdb.connect() as connection:
            for table in TABLES:
                connection.read_parquet(f"{medium}/{table}.parquet").create_view(table)
            found = job(spark, medium)
            wanted = connection.sql(SQL_BY_QUERY[job])
            assert found.columns == wanted.columns
            assert_same_rows(found.collect(), wanted.fetchall())

    side_by_side(check)


@pytest.mark.parametrize("job", JOBS)
def test_plans(spark, small, as_if_large, executed_plans, side_by_side, job):
    def plans_of(job):
        spark.sparkContext.setLocalProperty("tested_job", job.__name__)
        job(spark, small).collect()
        return "\n".join(executed_plans[job.__name__])

    plans = side_by_side(plans_of)
    assert not re.search(
        r"CartesianProduct|NestedLoopJoin|BatchEvalPython|Sort .*\n.*Exchange SinglePartition",
        plans,
    )
    assert job not in JVM_ONLY_QUERIES or not re.search(
        "Python|Pandas|Arrow|ExistingRDD", plans
    )
    assert (
        job not in (queries.token_counts, queries.url_verdicts) or "Join" not in plans
    )


def test_the_command_line_saves_a_result(spark, small, tmp_path):
    assert (
        main(
            ["token_counts", "--data-dir", small, "--save-result", str(tmp_path)],
            queries.JOBS,
        )
        == 0
    )
    assert (
        spark.read.parquet(f"{tmp_path}/token_counts").count()
        == queries.read_table(spark, small, TABLES[0]).count()
    )
