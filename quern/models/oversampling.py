"""Binary class balancing by interpolating between nearest neighbours (SMOTE; Chawla et al., 2002)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, explode, least, lit, pmod, sequence

from quern.functions.arrays import interpolate, is_sparse
from quern.functions.draws import SEED, row_hash, uniform
from quern.models.neighbours import nearest_neighbours
from quern.operators.lookup import Lookup
from quern.operators.ordering import add_row_numbers
from quern.runtime import materialize, get_parallelism

SAMPLES_PER_BLOCK = 2048


def oversample_minority(
    df: DataFrame,
    key: str,
    features: str,
    label: str,
    by: str | None = None,
    k: int = 5,
    seed: int = SEED,
) -> DataFrame:
    """Generate enough synthetic minority-class rows to balance a boolean ``label``.

    Returns ``(sample_no, label, base_id, neighbour_id, gap, features)``. Each row is interpolated a fraction ``gap`` of
    the way from a random minority row to one of its ``k`` nearest neighbours in the same class. No rows are generated
    if the minority class has ``k`` rows or fewer. If ``by`` names an integer column, such as a fold, each group is
    balanced independently.
    """
    labelled_df = df.select(
        (col(by) if by else lit(0)).alias("_part"),
        key,
        col(label).cast("boolean"),
        features,
    )
    class_counts_df = labelled_df.groupBy("_part").agg(
        count_if(label).alias("yes"), count_if(~col(label)).alias("no")
    )
    imbalance_df = class_counts_df.selectExpr(
        "int(_part)", "yes < no", "least(yes, no)", "abs(yes - no)"
    )
    sampling_plan = Lookup.of(
        imbalance_df.toDF("_part", label, "_members", "_lacking").filter(
            col("_members") > k
        )
    )
    minority_df = materialize(
        sampling_plan.join(labelled_df, ["_part", label]).select("_part", key, features)
    )
    neighbours_df = nearest_neighbours(
        minority_df, minority_df, key, features, k, by="_part", exclude_self=True
    )
    pairs_df = add_row_numbers(
        neighbours_df, [key, "rank"], ["_part"], name="_pair"
    ).select(
        "_part",
        "_pair",
        col(key).alias("base_id"),
        col("neighbour").alias("neighbour_id"),
    )

    samples_df = _generate_sample_ids(sampling_plan.table).select(
        "_part",
        col("id").alias("sample_no"),
        label,
        (pmod(row_hash("pair", seed, "_part", "id"), col("_members") * k) + 1).alias(
            "_pair"
        ),
        uniform("gap", seed, "_part", "id").alias("gap"),
    )
    samples_df = Lookup.of(pairs_df).join(samples_df, ["_part", "_pair"])
    for endpoint in ("base", "neighbour"):
        feature_lookup = Lookup.of(
            minority_df.select(
                "_part",
                col(key).alias(f"{endpoint}_id"),
                col(features).alias(f"_{endpoint}"),
            )
        )
        samples_df = feature_lookup.join(samples_df, ["_part", f"{endpoint}_id"])
    interpolated = interpolate(
        col("_base"), col("_neighbour"), col("gap"), is_sparse(df, features)
    )
    group_cols = [col("_part").alias(by)] if by else []
    return samples_df.select(
        *group_cols,
        "sample_no",
        label,
        "base_id",
        "neighbour_id",
        "gap",
        interpolated.alias(features),
    )


def _generate_sample_ids(plan_df: DataFrame) -> DataFrame:
    """Explode each group into one row per ``id`` from 1 to ``_lacking``.

    IDs are generated in blocks so that a large group is distributed across tasks.
    """
    block_starts = sequence(lit(1), "_lacking", lit(SAMPLES_PER_BLOCK))
    blocks_df = plan_df.filter("_lacking > 0").withColumn(
        "_first", explode(block_starts)
    )
    ids = sequence("_first", least("_lacking", col("_first") + SAMPLES_PER_BLOCK - 1))
    return blocks_df.repartition(
        get_parallelism(plan_df.sparkSession), "_part", "_first"
    ).withColumn("id", explode(ids))
