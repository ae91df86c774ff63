"""End-to-end jobs (``jobs``) and the per-query entry points over a folder of input
tables, grouped by domain: ``prices``, ``history``, ``loads``, ``vendor``,
``sessions``."""
