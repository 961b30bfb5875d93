"""lakeshow: a layered (bronze, silver, gold) analytics library for a TV-show catalogue on Spark.

Raw show, episode and cast objects landed from a REST API are refined into clean, query-ready
tables and ranked reports. Every step is a DataFrame transformation that Catalyst plans and
Spark distributes; the few Python pieces (HTTP fetch, Unicode folding) run inside Arrow batches.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
