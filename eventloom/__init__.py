"""eventloom: correlate events from separate sources into combined records on Spark.

An order is created, shipped and invoiced; each step arrives on its own keyed log.
eventloom answers which events belong together, in two ways:

* time-bounded interval joins on the correlation key (every combination of an
  order, a shipment within 60 s and an invoice within 60 s of that pair), and
* multi-source session aggregation (one combined record per key and session of
  activity with a 60 s inactivity gap), with changelogs, replay and stitching of
  partial sessions from daily runs.

Everything is a ``DataFrame -> DataFrame`` function that runs on executors; the
same operators serve batch tables and Structured Streaming where Spark allows.
"""

from eventloom.session import build_session, work_root

__all__ = ["build_session", "work_root"]
