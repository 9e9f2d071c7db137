"""Spark analytics for money-transfer event logs.

A *corridor* is a pair of countries, a *lane* is a corridor with a payout method, and *ATV* is the average
transaction value. A *paid* row is a completed transfer with a valid amount.
"""

__version__ = "0.1.0"
