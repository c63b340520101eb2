"""fleetscope: Spark jobs that analyse exported telemetry of a fleet of database servers.

The package answers five questions over snapshots of many servers at once:
which files were slow between two times (file I/O latency), where memory goes
and what changed (memory distribution tree), who blocks whom (blocking chains),
who holds temporary space, and which statistics a routine depends on (catalog
dependencies and statistics maintenance).

Every telemetry row carries the snapshot key K = (server_id, collected_at);
catalog rows carry C = (server_id, database_name).  All operators are plain
functions from DataFrames to DataFrames built on Spark SQL expressions, so
Catalyst plans them and they scale with the cluster.
"""

__version__ = "0.1.0"
