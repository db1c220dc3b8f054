"""Publishing the trusted pair as catalog tables, and refreshing it again."""

from snapflow.plans import zones
from tests.conftest import data_dir, same_rows


def test_two_refreshes_publish_the_same_tables(spark, tmp):
    d = data_dir("odd")
    first = zones.refresh_tables(spark, d, f"{tmp}/a")
    first_revs = spark.table("satisfaction_survey_revisions")
    first_rows = spark.createDataFrame(first.collect(), first.schema)
    first_rev_rows = spark.createDataFrame(first_revs.collect(), first_revs.schema)
    second = zones.refresh_tables(spark, d, f"{tmp}/b")
    assert same_rows(second, first_rows)
    assert same_rows(spark.table("satisfaction_survey"), first_rows)
    assert same_rows(spark.table("satisfaction_survey_revisions"), first_rev_rows)
