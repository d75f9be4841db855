"""fundcheck: source-to-target validation of payment extracts on Spark.

Two extracts of the same payments -- the source as delivered and the target
after an upstream step that writes a funding code into the third segment of
``AccountFunding`` -- are paired on a composite key and checked against a rule
catalog.  Every job is a DataFrame plan: one keyed pairing feeds all rules, and
counts are taken from per-key aggregates so duplicated or hot keys never
multiply rows before they are reduced.
"""

__version__ = "0.1.0"
