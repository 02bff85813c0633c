"""Behavioural customer groups, by k-means on recency, frequency and value."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, greatest, lit, log1p, stddev_pop

from tillhouse.session import run_concurrently

MEASURES = ("recency_days", "valid_orders", "lifetime_value")
CUSTOMERS_PER_TASK = 500_000
MIN_TASKS = 4
# k-means can settle in a poor optimum, so it is started from each of these and the best is kept.
SEEDS = (1, 2, 3)


def cluster_customers(customers: DataFrame, clusters: int = 4) -> DataFrame:
    """Add a ``cluster_id`` from the standardised logarithms of the three measures.

    Seeding samples by partition and position, so both are fixed by the customer ids. The same
    customers then always give the same grouping, whatever the cluster's size or the row order.
    """
    logs = [log1p(greatest(col(name), lit(0))) for name in MEASURES]
    count, means, spreads = customers.agg(
        F.count("*"), array(*map(avg, logs)), array(*map(stddev_pop, logs))
    ).first()
    if not any(spreads):
        return customers.withColumn("cluster_id", lit(0))

    # The last digits of a floating-point sum depend on the order of its terms.
    coordinates = [
        (log - round(mean, 9)) / (round(spread, 9) or 1.0)
        for log, mean, spread in zip(logs, means, spreads)
    ]
    points = customers.withColumn("features", array_to_vector(array(coordinates)))
    tasks = max(MIN_TASKS, count // CUSTOMERS_PER_TASK)
    arranged = points.repartition(tasks, "customer_id").sortWithinPartitions(
        "customer_id"
    )

    def fit(seed: int) -> KMeansModel:
        # The block solver fails when there are fewer distinct points than clusters.
        return KMeans(k=clusters, seed=seed, maxIter=50, tol=5e-3, solver="row").fit(
            arranged
        )

    models = run_concurrently(customers.sparkSession, SEEDS, fit)
    best = min(models, key=lambda model: round(model.summary.trainingCost / count, 9))
    return best.setPredictionCol("cluster_id").transform(points).drop("features")
