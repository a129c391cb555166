"""vigil: rule-driven alarming over network-probe measurements on Spark.

Probe agents upload batches of PING, DNS, HTTP and TRACE results. vigil turns
alarm templates and a versioned rule store into threshold rules, matches every
result against the rules in force when it arrived, and decides when to notify
with time windows, count windows and per-key timers. Every operator is a
``DataFrame -> DataFrame`` function; the jobs in :mod:`vigil.plans` compose
them over batch tables or Structured Streaming sources.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
