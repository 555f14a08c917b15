"""skytrace: ingest and analyse aircraft-tracking snapshots with PySpark.

Receiver feeds publish one JSON snapshot of the aircraft they see every few
seconds.  skytrace plans the expected files, checks what landed, decodes and
validates the bodies, unnests them into one row per observation, stores them
as Parquet partitioned by day, and answers traffic questions over that table.

Every step is a DataFrame plan: rows stay on the executors and only schemas
and small results reach the Spark driver.
"""

from skytrace.session import build_session, workspace_root

__all__ = ["build_session", "workspace_root"]
