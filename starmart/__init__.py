"""starmart: an order data mart on Spark.

Raw marketplace exports are staged, cleaned and modelled into a star schema
(date, product category, status and customer dimensions around an order fact)
and reported by day. Every step is a DataFrame transform of built-in Spark
expressions.
"""

__version__ = "0.1.0"
