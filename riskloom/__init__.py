"""riskloom: card-transaction risk analytics as Spark DataFrame jobs.

Transactions arrive as a raw topic; the library validates and parses them,
derives per-card trailing-window velocity features, joins point-in-time card
and merchant profiles, trains and applies boosted-tree fraud models, evaluates
and compares models, adapts decision thresholds from feedback and watches for
drift, data-quality problems and service-level breaches.  Every job is a
function from DataFrames to a DataFrame so that Catalyst plans the work.
"""

__version__ = "0.1.0"
