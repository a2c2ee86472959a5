"""isospark: isolation-forest anomaly detection as Spark DataFrame jobs.

The package turns raw delimited lines (or any numeric DataFrame) into feature
points, samples them per tree, grows isolation trees on executors, scores every
row against a broadcast forest, and reports rankings, bands and detection
metrics. Every operator is a function from DataFrame to DataFrame; the modules
under ``plans`` compose them into whole jobs that read a folder of tables.
"""

__version__ = "0.1.0"
