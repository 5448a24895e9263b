"""marketlens: marketplace analytics on Apache Spark.

The library turns nine raw marketplace inputs (orders, buyers, items, products,
sellers, payments, reviews, category translations and geolocation samples)
into one fanned-out master table and answers revenue, customer, product,
seller, delivery and review questions over it.  Every step is a Spark
DataFrame transformation, so the same code runs on a laptop and on a cluster.
"""

__version__ = "0.1.0"
