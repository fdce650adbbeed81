"""Graph jobs on the network of actors linked by shared titles."""

from pyspark.sql import DataFrame, SparkSession

from reelshelf.operators import cast_graph
from reelshelf.sources.store import Store
from reelshelf.sources.workspace import leaves_only_its_result


@leaves_only_its_result
def cast_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group actors into connected components based on shared titles."""
    return cast_graph.components(Store.read(spark, data_dir))


@leaves_only_its_result
def actor_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score actors by their centrality in the cast graph, rather than by title count alone."""
    return cast_graph.influence(Store.read(spark, data_dir))


@leaves_only_its_result
def actor_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each actor's degrees of separation from the most-credited actor."""
    return cast_graph.distances(Store.read(spark, data_dir))
