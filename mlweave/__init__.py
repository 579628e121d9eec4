"""mlweave: statistics and machine learning on Spark DataFrames and streams.

Every public function takes DataFrames (or a folder of Parquet tables) and
returns DataFrames, so the work stays inside Spark's optimiser and executors.
Only model-sized values (weights, centres, a few scalars) ever reach the
driver.
"""

__version__ = "0.1.0"
