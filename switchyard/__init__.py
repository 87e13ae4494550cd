"""switchyard: Spark-native event-stream analytics for transit and balance-risk data.

The library decodes keyed broker messages and change feeds, keeps latest-value
tables and running counts, joins streams, and builds the transit status board,
route tables and ridership estimates. Every job is a DataFrame plan, so the same
code runs in batch over landed topic tables and in Structured Streaming.
"""

from switchyard.session import build_session, checkpoint_root

__all__ = ["build_session", "checkpoint_root"]
