"""tessera: Spark-native jobs for word frequencies, airline punctuality reports,
bulk grading of recorded test runs, response-time analysis and chat delivery.

Every job is a function from DataFrames to DataFrames, built only from Spark's
DataFrame API so that Catalyst plans, prunes and pushes down the work.
"""

__all__ = ["session"]
