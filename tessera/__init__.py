"""tessera: batch and streaming data jobs on Spark DataFrames.

Four kinds of work are covered, each as small DataFrame-to-DataFrame operators that compose into
jobs:

* word counts over lines of text (``tessera.operators.text``),
* an unnormalised fixed-iteration page rank over crawled link lists (``tessera.operators.graph``),
* Gaussian anomaly detection with an F1-tuned density threshold (``tessera.operators.gaussian``,
  ``tessera.operators.threshold``),
* rating-based recommendation with matrix factorisation (``tessera.operators.ratings``,
  ``tessera.operators.factors``).

``tessera.sources`` reads and writes the tables and delimited text formats, ``tessera.functions``
holds the column expressions shared by the operators, ``tessera.plans`` binds operators to a
folder of input tables as runnable jobs, and ``tessera.streaming`` runs the incremental versions.
The caller owns the SparkSession.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
