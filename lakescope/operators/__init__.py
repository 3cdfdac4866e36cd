"""DataFrame operators: inventory, statistics, log replay, reconciliation, upsert, joins."""
