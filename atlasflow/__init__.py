"""atlasflow: a Spark-native migration-statistics warehouse.

Raw API payloads, CSV lines and survey microdata are extracted, cleaned,
harmonised and loaded into a dimensional warehouse; published views and
comparative analyses are then answered over it.  Every step is a lazy
DataFrame transformation, so Catalyst and AQE plan the work and it scales
with the cluster.
"""

__version__ = "0.1.0"
