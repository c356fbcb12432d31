"""reelrank: rating analytics and collaborative-filtering recommendations on Spark.

The package turns raw ``::``-delimited rating and catalog files, a ratings log,
saved factor models and recommendation requests into typed tables, model
leaderboards and ranked, titled recommendations. Everything is expressed as
DataFrame / SQL / ``pyspark.ml`` work so that Catalyst plans it and the cluster
runs it; Python runs inside tasks only where a vectorised numpy kernel beats a
relational formulation (blocked top-k scoring, small linear solves).
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
