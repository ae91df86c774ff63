"""DataFrame transformations, grouped by domain: ``indicators`` (staging, features,
mart), ``serving`` (read-side reports), ``quality`` (checks and gates), ``merge``
(upserts), ``history`` (type-2 versions), ``loads`` (batch files), ``vendor``
(vendor downloads) and ``sessions`` (session rollups)."""
