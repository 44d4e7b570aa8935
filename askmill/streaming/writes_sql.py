"""DuckDB SQL equivalent of the validation stream's final result.

Streams that generate ids have no SQL equivalent because the ids depend on arrival order.
"""

from askmill.plans.feeds_sql import PARSED_FEED

STREAM_RECORD_VALIDATION = f"WITH {PARSED_FEED} SELECT seq, target, status FROM records"
