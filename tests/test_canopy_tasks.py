"""Tests for canopy assignment when the row-centre pair count requires more tasks than the row count alone."""

from pyspark.sql.functions import spark_partition_id

from quern.models import canopies
from tests.support import rows


def test_task_count_scales_with_pair_count_without_changing_canopies(
    spark, monkeypatch
):
    features_expr = "array((int(id % 10) AS position, 3D AS value), (10 AS position, 1D AS value)) AS features"
    vectors_df = spark.range(0, 300, numPartitions=1).selectExpr("id", features_expr)
    centres = canopies.canopy_centres(vectors_df, "id", 0.5)
    expected = rows(canopies.canopy_members(vectors_df, centres, "id", 0.95))
    assert len(expected) == 3000

    monkeypatch.setattr(canopies, "PAIRS_PER_TASK", 100)
    members_df = canopies.canopy_members(
        vectors_df, canopies.canopy_centres(vectors_df, "id", 0.5), "id", 0.95
    )
    assert rows(members_df) == expected
    assert (
        max(
            pair_count
            for _, pair_count in rows(members_df.groupBy(spark_partition_id()).count())
        )
        < 300
    )
