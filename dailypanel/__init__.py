"""Spark analytics for daily, location-keyed surveillance count feeds.

The library ingests a raw feed, profiles and cleans it, rolls it up by
month, quarter and year, derives risk, growth, ranking and peak marts, and
stores, exports and audits the results. Operators are lazy
``DataFrame -> DataFrame`` functions built from built-in Spark expressions;
``dailypanel.plans`` composes them into jobs.
"""

__version__ = "0.1.0"
