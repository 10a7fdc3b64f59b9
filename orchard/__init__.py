"""orchard: table, text, graph, clustering and model analytics on Spark DataFrames.

Every public function takes Spark DataFrames (or a SparkSession and paths) and
returns lazy DataFrames or fitted MLlib models; the work runs on the cluster.
"""

__version__ = "0.1.0"
