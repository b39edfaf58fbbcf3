"""Ready-to-run jobs: each takes a SparkSession and the folder holding the
feed tables, runs its load or report, and returns the result DataFrame."""
