import numpy as np
from pyspark.sql import functions as F

from tabulens.operators.block_search import candidates, stored_blocks


def test_returns_k_candidates_per_query_when_queries_saturate_cores(spark, examples):
    num_rows = 20 * max(4, spark.sparkContext.defaultParallelism)
    df = examples(
        np.random.default_rng(21).normal(size=(num_rows, 3)), np.zeros(num_rows, int)
    )
    point_blocks = stored_blocks(df.repartition(4).withColumn("cell", F.lit(0)))
    actual = candidates(df, point_blocks, num_rows, k=5, block_rows=20).toPandas()
    assert actual["row_id"].value_counts().tolist() == [5] * num_rows
