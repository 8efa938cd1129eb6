"""riskframe: credit-risk analytics on Spark.

Profiles loan applications and their history, cleans the history, rolls it up
into per-client features, reports default rates, trains and evaluates boosted
trees, and scores and ranks applicants by probability of default. Every job is
a DataFrame plan (or an MLlib pipeline) that Spark partitions and shuffles;
only small fitted state (a cap, quantile edges, vocabularies, trees) ever
reaches the driver.
"""

__version__ = "0.1.0"
